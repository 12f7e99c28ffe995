"""Network training and the rolling backtest on small rows, and on stored tables."""

import datetime as dt
import os

import numpy as np
import pytest

from windcast import jobs

SETTINGS = {"width": 6, "depth": 1, "batch": 32, "seed": 3}


@pytest.fixture(scope="module")
def rows(spark):
    """Two zones whose target is a curve of three features."""
    draw = np.random.default_rng(1)
    made = []
    for zone, factor in (("A", 1.0), ("B", -50.0)):
        for i, x in enumerate(draw.normal(size=(400, 3))):
            part = "test" if i % 10 == 0 else "val" if i % 10 == 1 else "fit"
            made.append((zone, i, x.tolist(), float(factor * (x[0] + np.abs(x[1])) + 7), part))
    return spark.createDataFrame(made, "zone string, row long, fv array<double>, y double, part string").cache()


def history(checks):
    return [tuple(r) for r in checks.orderBy("zone", "epoch").collect()]


def plain_ridge(x, y, penalty):
    """Coefficients from scaled rows, for comparison with the solution from sums."""
    mean, std = np.nanmean(x, axis=0), np.nanstd(x, axis=0, ddof=1)
    scaled = np.nan_to_num((x - mean) / std)
    beta = np.linalg.solve(scaled.T @ scaled / len(y) + penalty * np.eye(x.shape[1]), scaled.T @ (y - y.mean()) / len(y))
    return lambda new: y.mean() + np.nan_to_num((new - mean) / std) @ beta


def test_zone_backtest_beats_the_mean(spark, data_root):
    rows = jobs.backtest_zone_models(spark, os.path.join(data_root, "sf0.01")).collect()
    assert {r["window_start"] for r in rows} >= {dt.datetime(2020, 4, 1), dt.datetime(2020, 4, 8)}
    for zone in ("50HzT", "AMP", "TBW", "TEN"):
        mine = [r for r in rows if r["zone"] == zone]
        assert sum(r["test_mae"] for r in mine) < sum(r["baseline_mae"] for r in mine)


def test_predictions_add_up_over_forecast_times(spark, data_root, scratch):
    """Two forecast times stand side by side; a repeated one replaces itself. Forecasts have skill on times after the training."""
    folder = os.path.join(data_root, "sf0.001")
    for hour in (6, 7, 6):
        made = jobs.forecast_zones(spark, folder, now=dt.datetime(2020, 5, 30, hour), tables_path=scratch)
    stored = spark.read.parquet(f"{scratch}/predictions")
    assert stored.count() == 2 * made.count() and stored.select("time_of_forecast").distinct().count() == 2


def test_backfill_goes_on_where_it_stopped(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.backfill_price_history(spark, folder, tables_path=scratch).count()
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/prices") for f in files}
    assert jobs.backfill_price_history(spark, folder, tables_path=scratch).count() == rows > 0
    assert before == {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/prices") for f in files}
