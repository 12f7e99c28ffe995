"""Delivered files into tables, and market reports, on small rows made up for these tests."""

import datetime as dt
import io
import zipfile
from windcast.plans.landing import load_archive_files, load_market_files
from windcast.schemas import FILES, GENERATION, MARKET_DATASETS
from windcast.sources.sinks import ForecastTable, MonthTable


def archive(stations):
    """A zipped document with two time steps and, per station, the text of its PPPP and FF values."""
    marks = "".join(
        f'<k:Placemark><k:name>{name}</k:name><k:ExtendedData><d:Forecast d:elementName="PPPP"><d:value>{pppp}</d:value></d:Forecast>'
        f'<d:Forecast d:elementName="FF"><d:value>{ff}</d:value></d:Forecast></k:ExtendedData><k:Point><k:coordinates>8,54,3</k:coordinates></k:Point></k:Placemark>'
        for name, pppp, ff in stations
    )
    text = (
        '<k:kml xmlns:k="http://www.opengis.net/kml/2.2" xmlns:d="https://opendata.dwd.de/weather/lib/pointforecast_dwd_extension_V1_0.xsd"><k:Document>'
        f"<d:TimeStep>2021-03-01T01:00:00.000Z</d:TimeStep><d:TimeStep>2021-03-01T02:00:00.000Z</d:TimeStep>{marks}</k:Document></k:kml>"
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("forecast.kml", text)
    return out.getvalue()


def files(spark, *rows):
    """File rows from (region, name, hour of arrival, content)."""
    return spark.createDataFrame([(f"in/{r}/{h}/{n}", r, n, dt.datetime(2021, 3, 1, h), c) for r, n, h, c in rows], FILES)


def test_archives_load_once_and_later_deliveries_win(spark, scratch):
    new, old = "MOSMIX_S_2021030100_240.kmz", "MOSMIX_S_2021022823_240.kmz"
    landing = files(
        spark,
        ("a", new, 1, archive([("K1", "\n 1.0\t2.0", "3 -"), ("K2", "5 6", "7 8")])),
        ("a", new, 2, archive([("K1", "10 20", "30 40")])),
        ("b", old, 1, b"not a zip file: a loaded run is not unpacked"),
    )
    loaded = spark.createDataFrame([(dt.datetime(2021, 2, 28, 23),)], "time_of_prediction timestamp_ntz")
    table = ForecastTable(spark, f"{scratch}/forecasts")
    rows = load_archive_files(landing, loaded, table, f"{scratch}/stations")
    got = {(r["stationid"], r["forecast_timestamp"].hour): (r["pppp"], r["ff"]) for r in rows.collect()}
    assert got == {("K1", 1): (10, 30), ("K1", 2): (20, 40), ("K2", 1): (5, 7), ("K2", 2): (6, 8)}
    assert rows.count() == table.read().count() == 4
    assert load_archive_files(landing, loaded, table, f"{scratch}/stations").count() == 0
    assert table.read().count() == 4 and spark.read.parquet(f"{scratch}/stations").count() == 2


def test_market_files_replace_their_month(spark, scratch):
    def prices(month, *values):
        lines = [f"2021\t{month}\t1\t2021-0{month}-01 00:00:00.000\tPT60M\tX\tBZN\t  Zöne \tDE_LU\t{v}\tEUR\t2021-04-01 00:00:00" for v in values]
        return "\r\n".join(["header", *lines, ""]).encode("utf-16")

    tables = {n: MonthTable(spark, f"{scratch}/{n}", m["schema"]) for n, m in MARKET_DATASETS.items()}
    first = files(spark, ("a", "2021_1_DayAheadPrices.csv", 1, prices(1, 5)), ("a", "2021_2_DayAheadPrices.csv", 1, prices(2, 6, 6)))
    assert sorted(r["value"] for r in load_market_files(first, tables).collect()) == [5, 6, 6]
    again = files(spark, ("a", "2021_2_DayAheadPrices.csv", 1, prices(2, 6, 6)), ("a", "2021_2_DayAheadPrices.csv", 3, prices(2, 7, "")))
    rows = load_market_files(again, tables).collect()
    assert sorted((r["month"], r["value"] or 0) for r in rows) == [(1, 5), (2, 0), (2, 7)]
    assert {(r["dataset"], r["areaname"], r["productiontype"]) for r in rows} == {("DayAheadPrices", "Zöne ", None)}


def generation(spark, rows):
    """Market rows from (time, area, value)."""
    return spark.createDataFrame([(t.year, t.month, t.day, t, "PT15M", "X", "CTA", "n", area, "Wind Onshore", v, None, t) for t, area, v in rows], GENERATION)
