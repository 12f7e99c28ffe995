"""Round trips of the file sources on small files the tests write themselves."""

import os
import zipfile
from windcast.sources.files import read_capacity_file, read_market_file
from windcast.schemas import GENERATION, ELEMENTS


def test_market_file_utf16(spark, scratch):
    # Made-up market rows: CRLF endings, leading blanks, an umlaut and an empty number.
    header = "\t".join(f.name for f in GENERATION.fields)
    rows = [
        "2020\t5\t1\t2020-05-01 00:00:00.000\tPT15M\t10YDE\tCTA\t  Übertragungszone Nord \tDE_50HzT\tWind Onshore\t123.5\t\t2020-05-01 01:00:00.000",
        "2020\t5\t1\t2020-05-01 00:15:00.000\tPT15M\t10YDE\tCTA\tZone\t DE_50HzT\tWind Onshore\t-4.25\t1.0\t2020-05-01 01:00:00.000",
    ]
    path = os.path.join(scratch, "2020_5_AggregatedGenerationPerType.csv")
    with open(path, "wb") as f:
        f.write(("\r\n".join([header] + rows) + "\r\n").encode("utf-16"))
    df = read_market_file(spark, path, "generation").orderBy("datetime").collect()
    assert len(df) == 2
    assert df[0]["areaname"] == "Übertragungszone Nord "
    assert df[0]["actualconsumption"] is None and df[0]["actualgenerationoutput"] == 123.5
    assert df[1]["mapcode"] == "DE_50HzT" and df[1]["actualgenerationoutput"] == -4.25
    assert df[1]["updatetime"].hour == 1


def test_capacity_file(spark, scratch):
    path = os.path.join(scratch, "capacity.csv")
    with open(path, "w") as f:
        f.write("datum;50HzT;AMP;TBW;TEN\n2019-10-01;1;2;3;4\n2020-01-01;5;;7;8\n2020-04-01;9;10;11;12\n2020-07-01;1;1;1;1\n")
    rows = read_capacity_file(spark, path).orderBy("datum").collect()
    assert len(rows) == 4 and rows[1]["cap_amp"] is None and rows[2]["cap_ten"] == 12.0


KML = """<?xml version="1.0" encoding="UTF-8"?>
<kml:kml xmlns:kml="http://www.opengis.net/kml/2.2" xmlns:dwd="https://opendata.dwd.de/weather/lib/pointforecast_dwd_extension_V1_0.xsd">
<kml:Document>
<kml:ExtendedData><dwd:ProductDefinition><dwd:ForecastTimeSteps>
<dwd:TimeStep>2020-05-06T11:00:00.000Z</dwd:TimeStep><dwd:TimeStep>2020-05-06T12:00:00.000Z</dwd:TimeStep>
</dwd:ForecastTimeSteps></dwd:ProductDefinition></kml:ExtendedData>
<kml:Placemark><kml:name>01001</kml:name><kml:ExtendedData>
{forecasts}
</kml:ExtendedData><kml:Point><kml:coordinates>8.6,50.0,10.0</kml:coordinates></kml:Point></kml:Placemark>
</kml:Document></kml:kml>"""


def _write_kmz(landing, run, steps):
    # Made-up archive with two time steps for one station.
    values = "\n".join(
        f'<dwd:Forecast dwd:elementName="{e}"><dwd:value>  1.00  2.00</dwd:value></dwd:Forecast>' for e in ELEMENTS
    )
    kml = KML.format(forecasts=values).replace(
        "<dwd:TimeStep>2020-05-06T11:00:00.000Z</dwd:TimeStep><dwd:TimeStep>2020-05-06T12:00:00.000Z</dwd:TimeStep>",
        "".join(f"<dwd:TimeStep>{s}</dwd:TimeStep>" for s in steps),
    )
    with zipfile.ZipFile(os.path.join(landing, f"MOSMIX_S_{run}_240.kmz"), "w") as z:
        z.writestr(f"MOSMIX_S_{run}_240.kml", kml)
