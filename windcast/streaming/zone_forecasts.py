"""Zone forecasts for each forecast run as the stream loads it.

The zone models are trained once; every run the forecast stream loads is
scored right after it is written (while it still holds its whole horizon):
its serving matrix is next-hour history plus the run itself, scaled with the zones' training statistics.  Forecasts are stamped with the
run time and written to a predictions table partitioned by run, so a
replayed batch replaces, never duplicates, its forecasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcast.plans.forecasts import HISTORY_AFTER
from windcast.plans.serving import forecast_zones, serving_features, serving_vw_grid
from windcast.sources.sinks import ForecastTable, overwrite_partitions


def score_runs(table: ForecastTable, stations: DataFrame, models: dict, stats: DataFrame,
               runs: dict[str, dt.datetime], predictions_path: str, history_after: dt.datetime = HISTORY_AFTER) -> None:
    """Score the given runs of the forecast table and replace their forecasts."""
    forecasts = table.read()
    for rid, rtime in sorted(runs.items()):
        grid = serving_vw_grid(forecasts, stations, history_after=history_after, run=rtime)
        scored = forecast_zones(serving_features(grid, stats), models, now=rtime).withColumn("run", F.lit(rid))
        overwrite_partitions(scored, predictions_path, ["run"])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("run")
