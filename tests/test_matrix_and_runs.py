"""CSV matrices of any width, the newest run in any time zone, division by zero, archive spelling."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from windcast.functions import physics
from windcast.operators.joins import newest_run, of_run
from windcast.operators.reshape import matrix_lines


def test_matrix_lines_fill_missing_values(spark):
    rows = [("t1", "b", 2.0), ("t1", "d", None), ("t2", "a", 1.5), ("t2", 'c,"x"', 3.0), ("t3", "d", 4.0)]
    lines = matrix_lines(spark.createDataFrame(rows, "t string, k string, v double"), "t", "k", "v")
    assert [r["line"] for r in lines.collect()] == ['t,a,b,"c,""x""",d', "t1,,2.0,,", "t2,1.5,,3.0,", "t3,,,,4.0"]


def test_matrix_lines_have_no_width_limit(spark):
    wide = spark.range(10_500).select(F.lit("t1").alias("t"), F.format_string("s%06d", "id").alias("k"), F.col("id").cast("double").alias("v"))
    header, line = [r["line"] for r in matrix_lines(wide, "t", "k", "v").collect()]
    assert header.count(",") == 10_500 and line.endswith(",10499.0")


def test_newest_run_does_not_follow_the_local_time_zone(spark):
    df = spark.sql("select timestamp_ntz'2020-05-30 00:00:00' as time_of_prediction union all select timestamp_ntz'2020-05-29 22:00:00'")
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Europe/Berlin"
    time.tzset()
    try:
        assert [r[0] for r in of_run(df, newest_run(df)).collect()] == [dt.datetime(2020, 5, 30)]
    finally:
        os.environ.pop("TZ")
        if before is not None:
            os.environ["TZ"] = before
        time.tzset()


def test_zero_pressure_gives_null(spark):
    df = spark.createDataFrame([(0.0, 288.15, 283.15), (101325.0, 288.15, 283.15)], "pppp double, ttt double, td double")
    low, usual = [r[0] for r in df.select(physics.air_density()).collect()]
    assert low is None and usual is not None
