"""Physical plans: no Python in the hot path, filters reach the Parquet scan, columns are pruned."""

import pytest

from windcast import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

QUERIES = [
    "next_hour_forecasts", "air_density_features", "usable_wind_power", "weather_direction_series",
    "day_ahead_forecast_error", "capacity_as_of", "latest_run_forecasts", "decode_forecast_archives",
    "forecast_key_duplicates", "market_key_conflicts", "quarter_hour_grid", "interpolate_wind_direction",
    "direction_sectors", "serving_timeline",
]


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_newest_run_filter_is_pushed_down(spark, small_dir):
    text = plan(jobs.latest_run_forecasts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(time_of_prediction), EqualTo(time_of_prediction" in text


def test_scan_reads_only_used_columns(spark, small_dir):
    text = plan(jobs.next_hour_forecasts(spark, small_dir))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "forecast_timestamp" in line]
    assert scans and all("tx:" not in s and "sund1" not in s for s in scans)


def test_market_filters_are_pushed_down(spark, small_dir):
    from windcast.plans import market
    from windcast.sources.tables import read_table

    text = plan(market.zone_generation_series(read_table(spark, small_dir, "market_generation")))
    assert "EqualTo(resolutioncode,PT15M)" in text and "EqualTo(productiontype,Wind Onshore)" in text
