"""Joins: size-checked broadcasts, station restriction, newest run, as-of, anti joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.functions.timekeys import ntz

# Dimension-style sides at or below this many rows are broadcast; larger ones
# take a shuffle join (with adaptive skew handling).
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join with ``small`` broadcast when its row count is proven below ``max_rows``.

    Above the bound the join falls back to a shuffle join, so a side that
    grows with the data never exhausts executor memory.
    """
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        return big.join(small, on, how)
    side = F.broadcast(small) if is_small(small, max_rows) else small
    return big.join(side, on, how)


def restrict_stations(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Forecast rows of the selected stations (exact text match of stationid).

    A semi join never repeats a forecast row, even if the station list does.
    """
    return join_small(forecasts, stations.select("stationid"), "stationid", "left_semi")


def newest_run(forecasts: DataFrame):
    """Greatest time_of_prediction over the whole table (a scalar), or None."""
    return forecasts.agg(F.max("time_of_prediction").alias("m")).first()["m"]


def of_run(forecasts: DataFrame, run) -> DataFrame:
    """Rows of one run; a literal comparison prunes run partitions and row groups."""
    if run is None:
        return forecasts.limit(0)
    return forecasts.where(F.col("time_of_prediction") == ntz(run))


def pending_runs(candidates: DataFrame, loaded: DataFrame, on: str = "time_of_prediction") -> DataFrame:
    """Candidate runs with no row in ``loaded``."""
    return candidates.join(loaded.select(on).distinct(), on, "left_anti")
