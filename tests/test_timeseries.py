"""Time-series operators against brute-force versions, including chunk boundaries."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from windcast.operators import timeseries as ts
from windcast.operators.reshape import unique_rows


def grid_of(spark, series, chunk_rows):
    rows = [(k, i, v) for k, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "s string, _pos long, v double")
    n = max(len(v) for v in series.values())
    return ts.dense_grid(df, df.select("s"), "s", n, ["v"], chunk_rows=chunk_rows)


def collect(df, col="v"):
    out = {}
    for r in df.orderBy("s", ts.POS).collect():
        out.setdefault(r["s"], []).append(r[col])
    return out


def test_tasks_grow_with_the_grid(spark, monkeypatch):
    monkeypatch.setattr(ts, "TASK_ROWS", 100)
    grid = grid_of(spark, {f"s{i}": [None] * 99 + [1.0] for i in range(60)}, 25)
    filled = ts.forward_fill(grid, "s", "v")
    assert grid.rdd.getNumPartitions() == filled.rdd.getNumPartitions() == 60
    assert filled.where("v = 1").count() == 60


def brute_interpolate(vals, limit):
    return pd.Series(vals, dtype="float64").interpolate(method="linear", limit=limit, limit_area="inside").tolist()


@pytest.mark.parametrize("chunk_rows", [4, 8, 4096])
def test_interpolate_matches_pandas(spark, chunk_rows):
    series = {
        "example": [None, 0.0] + [None] * 7 + [8.0, None],
        "long_gap": [1.0] + [None] * 12 + [14.0, 15.0, None, None, 18.0],
        "empty": [None] * 6,
    }
    got = collect(ts.interpolate_linear(grid_of(spark, series, chunk_rows), "s", "v", 4))
    for k, vals in series.items():
        want = [None if pd.isna(x) else x for x in brute_interpolate(vals, 4)]
        want += [None] * (len(got[k]) - len(want))
        assert got[k] == pytest.approx(want, nan_ok=True) if any(w is not None for w in want) else got[k] == want
    assert got["example"][:11] == pytest.approx([None, 0, 1, 2, 3, 4, None, None, None, 8, None], nan_ok=True) or \
        got["example"][:11] == [None, 0.0, 1.0, 2.0, 3.0, 4.0, None, None, None, 8.0, None]


@pytest.mark.parametrize("chunk_rows", [4, 4096])
def test_forward_fill(spark, chunk_rows):
    series = {"a": [None, 1.0, None, None, None, None, None, 2.0, None, None]}
    got = collect(ts.forward_fill(grid_of(spark, series, chunk_rows), "s", "v"))
    assert got["a"] == [None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 2.0]


def brute_circular(vals):
    out = list(vals)
    for i in range(0, len(vals) - 4, 4):
        a, b = vals[i], vals[i + 4]
        if a is None or b is None:
            continue
        d = ((((a - b) % 360) + 540) % 360) - 180
        for k in (1, 2, 3):
            out[i + k] = a - k * d / 4
    return out


@pytest.mark.parametrize("chunk_rows", [4, 8, 4096])
def test_interpolate_circular(spark, chunk_rows):
    vals = [350.0, None, None, None, 10.0, 7.0, None, None, 90.0, None, None, None, 180.0, None, None, None, None, 5.0]
    got = collect(ts.interpolate_circular(grid_of(spark, {"x": vals}, chunk_rows), "s", "v"))
    assert got["x"] == pytest.approx(brute_circular(vals), nan_ok=True) or got["x"] == brute_circular(vals)
    assert got["x"][1:4] == [355.0, 360.0, 365.0]


def test_time_positions_are_exact_ranks(spark):
    times = [f"2020-0{m}-{d:02d} {h:02d}:00:00" for m in (3, 4, 5) for d in (1, 15, 28) for h in (0, 12)]
    df = spark.createDataFrame([(t,) for t in times + times[:5]], "t string").select(F.to_timestamp_ntz("t").alias("ts"))
    ranked = ts.time_positions(df, "ts", chunk_seconds=7 * 86400).orderBy("ts").collect()
    assert [r[ts.POS] for r in ranked] == list(range(len(times)))


def test_unique_rows_fails_on_conflict(spark):
    ok = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, None), (2, None)], "k int, v double")
    assert sorted(tuple(r) for r in unique_rows(ok, ["k"], "v").collect()) == [(1, 2.0), (2, None)]
    bad = spark.createDataFrame([(1, 2.0), (1, 3.0)], "k int, v double")
    with pytest.raises(Exception):
        unique_rows(bad, ["k"], "v").collect()
    mixed = spark.createDataFrame([(1, 2.0), (1, None)], "k int, v double")
    with pytest.raises(Exception):
        unique_rows(mixed, ["k"], "v").collect()
