"""Column functions against worked values."""

import math

import pytest
from pyspark.sql import functions as F

from windcast.functions import angles, numeric, physics
from windcast.functions.timekeys import candidate_runs, reporting_month
import datetime as dt


def one(spark, row, schema, *cols):
    return spark.createDataFrame([row], schema).select(*cols).first()


def test_physics_worked_point(spark):
    r = one(spark, (101325.0, 288.15, 283.15, 10.0), "pppp double, ttt double, td double, ff double",
            physics.saturation_pressure().alias("e"), physics.relative_humidity().alias("phi"),
            physics.moist_gas_constant().alias("rf"), physics.air_density().alias("rho"),
            physics.wind_power_density().alias("vw"))
    assert r.e == pytest.approx(17.016720, abs=1e-6)
    assert r.phi == pytest.approx(0.926765, abs=1e-6)
    assert r.rf == pytest.approx(287.074890, abs=1e-6)
    assert r.rho == pytest.approx(1.224906, abs=1e-6)
    assert r.vw == pytest.approx(612.453027, abs=1e-6)


@pytest.mark.parametrize("ff,pppp,train,serve", [
    (3.0, 101325.0, 0.0, 0.0),
    (32.0, 101325.0, 0.0, 0.0),
    (None, 101325.0, 0.0, 0.0),
    (float("nan"), 101325.0, 0.0, 0.0),
    (10.0, None, 0.0, None),
    (10.0, float("nan"), 0.0, None),
])
def test_usable_wind_power_edges(spark, ff, pppp, train, serve):
    r = one(spark, (pppp, 288.15, 283.15, ff), "pppp double, ttt double, td double, ff double",
            physics.usable_wind_power(fill_null=True).alias("t"), physics.usable_wind_power(fill_null=False).alias("s"))
    assert r.t == train
    assert r.s == serve


def test_lead_hours_drops_minutes(spark):
    rows = [("2020-05-01 00:00:00", "2020-05-01 01:59:00"), ("2020-05-01 00:00:00", "2020-05-02 01:00:00")]
    df = spark.createDataFrame(rows, "r string, v string").select(
        F.to_timestamp_ntz("r").alias("time_of_prediction"), F.to_timestamp_ntz("v").alias("forecast_timestamp"))
    assert [x[0] for x in df.select(physics.lead_hours()).collect()] == [1, 25]


@pytest.mark.parametrize("a,b,expected", [
    (90.0, 180.0, [112.5, 135.0, 157.5]),
    (350.0, 10.0, [355.0, 360.0, 365.0]),
    (10.0, 350.0, [5.0, 0.0, -5.0]),
    (0.0, 180.0, [45.0, 90.0, 135.0]),
])
def test_angle_steps(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    got = df.select(*[angles.angle_step("a", "b", F.lit(k)) for k in (1, 2, 3)]).first()
    assert list(got) == pytest.approx(expected)


def test_direction_sectors(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 44.0, 45.0, 135.0, 225.0, 315.0, None]], "dd double")
    got = [r[0] for r in df.select(angles.direction_sector("dd")).collect()]
    assert got == [0, 0, 1, 2, 3, 0, None]
    assert df.select(angles.one_hot(angles.direction_sector("dd"), 0)).collect()[-1][0] == 0


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (0.285,)], "x double")
    assert [r[0] for r in df.select(numeric.round_half_even("x", 2)).collect()] == [0.12, 1.0, 0.28]


def test_mask_infinite(spark):
    df = spark.createDataFrame([(math.inf,), (-math.inf,), (float("nan"),), (1.5,)], "x double")
    assert [r[0] for r in df.select(numeric.mask_infinite("x")).collect()] == [None, None, None, 1.5]


def test_reporting_month():
    assert reporting_month(dt.date(2020, 1, 2)) == (2019, 12)
    assert reporting_month(dt.date(2020, 1, 3)) == (2020, 1)
    assert reporting_month(dt.date(2020, 5, 1)) == (2020, 4)


def test_candidate_runs():
    runs = candidate_runs(dt.datetime(2020, 5, 30, 7, 10), 3, 11)
    assert runs[0] == dt.datetime(2020, 5, 30, 4) and runs[-1] == dt.datetime(2020, 5, 29, 20)
    assert len(runs) == 9
