"""Hand-built rows with odd cases: nulls, NaN, repeats, case and leading zeros, decimal limits."""

import datetime as dt

from windcast.plans import forecasts
from windcast.schemas import ELEMENTS, FORECASTS, SELECTED_STATIONS


def forecast_rows(spark, rows):
    """Rows of (valid, run, stationid, ff, pppp) with the other elements null."""
    full = []
    for valid, run, sid, ff, pppp in rows:
        values = {e: None for e in ELEMENTS}
        values.update(ff=ff, pppp=pppp, ttt=288.15, td=283.15, dd=90.0)
        full.append((valid, run, sid, *[values[e] for e in ELEMENTS]))
    return spark.createDataFrame(full, FORECASTS)


T0 = dt.datetime(2020, 5, 1, 0)
H = dt.timedelta(hours=1)


def test_next_hour_rows_with_odd_cases(spark):
    rows = [
        (T0 + H, T0, "01001", 10.0, 101325.0),
        (T0 + H, T0, "01001", 10.0, 101325.0),          # exact repeat: counts once
        (T0 + H, T0, "1001", 10.0, 101325.0),           # no leading zero: another station
        (T0 + H, T0, "p0000", 10.0, 101325.0),          # case differs from the selected "P0000"
        (T0 + 2 * H, T0, "01001", 10.0, 101325.0),      # lead 2
        (T0 + H + dt.timedelta(minutes=59), T0, "01001", 10.0, 101325.0),  # lead 1 by whole hours
        (T0 + 2 * H, T0 + H, "01001", float("nan"), 101325.0),  # NaN wind speed
    ]
    stations = spark.createDataFrame([("01001",), ("P0000",)], SELECTED_STATIONS)
    out = forecasts.next_hour_forecasts(forecast_rows(spark, rows), stations).collect()
    assert len(out) == 3 and {r["stationid"] for r in out} == {"01001"}
    assert any(r["ff"] is None for r in out)
    vw = forecasts.weather_vw_series(forecast_rows(spark, rows), stations).collect()
    nan_row = [r for r in vw if r["timestamp"] == T0 + H]
    assert nan_row and nan_row[0]["vw"] == 0.0


def test_capacity_as_of_skips_missing_values(spark):
    from windcast.plans.market import capacity_as_of

    d1, d2, d3 = dt.datetime(2019, 10, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 4, 1)
    records = [
        {"datum": d1, "cap_50hzt": 10.0, "cap_amp": 5.0, "cap_tbw": None, "cap_ten": 1.0},
        {"datum": d2, "cap_50hzt": None, "cap_amp": 6.0, "cap_tbw": None, "cap_ten": 2.0},
        {"datum": d3, "cap_50hzt": 20.0, "cap_amp": 4.0, "cap_tbw": None, "cap_ten": 3.0},
    ]
    times = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1),), (dt.datetime(2020, 2, 1),), (d3,)], "datetime timestamp_ntz"
    )
    got = {(r["datetime"], r["zone"]): (r["capacity"], r["capacity_share"])
           for r in capacity_as_of(times, records).collect()}
    assert got[(dt.datetime(2019, 1, 1), "50HzT")] == (None, None)          # before every record
    assert got[(dt.datetime(2020, 2, 1), "50HzT")] == (10.0, 0.5)           # latest record has no value
    assert got[(dt.datetime(2020, 2, 1), "AMP")] == (6.0, 1.0)
    assert got[(d3, "AMP")] == (4.0, 4.0 / 6.0)                             # record at the time applies
    assert got[(d3, "TBW")] == (None, None)                                 # zone without any value
