"""Market series: zone generation, day-ahead forecast error, capacities, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windcast.functions.timekeys import ntz
from windcast.operators import timeseries as ts
from windcast.operators.filters import select_market_series
from windcast.operators.joins import is_small
from windcast.operators.reshape import unique_rows
from windcast.schemas import ZONES

# Capacity records kept for training: the latest few rows of the capacity file.
CAPACITY_RECORDS = 3


def zone_series(market: DataFrame, value: str) -> DataFrame:
    """Quarter-hourly onshore wind per German control area, one row per (datetime, mapcode).

    Exact repeats count once; a key whose rows differ in value fails the job.
    """
    rows = select_market_series(market, value)
    return unique_rows(rows, ["datetime", "mapcode"], value, what=value)


def zone_generation_series(generation: DataFrame) -> DataFrame:
    return zone_series(generation, "actualgenerationoutput")


def zone_generation_forecast_series(wind_solar: DataFrame) -> DataFrame:
    return zone_series(wind_solar, "aggregatedgenerationforecast")


def day_ahead_forecast_error(generation: DataFrame, wind_solar: DataFrame) -> DataFrame:
    """Error of the published day-ahead onshore wind forecast against actual generation."""
    actual = zone_generation_series(generation)
    forecast = zone_generation_forecast_series(wind_solar)
    pairs = actual.join(forecast, ["datetime", "mapcode"]).where(
        F.col("actualgenerationoutput").isNotNull() & F.col("aggregatedgenerationforecast").isNotNull()
    )
    err = F.col("aggregatedgenerationforecast") - F.col("actualgenerationoutput")
    return pairs.groupBy("mapcode").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(err).alias("bias"),
    )


def latest_capacity_records(capacity: DataFrame, n: int = CAPACITY_RECORDS) -> list[dict]:
    """The ``n`` capacity rows with the greatest datum, as plain records.

    The limit bounds what is collected, however long the table is.
    """
    rows = capacity.orderBy(F.col("datum").desc()).limit(n).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["datum"])]


def capacity_as_of(times: DataFrame, records: list[dict], time_col: str = "datetime") -> DataFrame:
    """Per time and zone, the capacity of the latest record at or before the time with a value.

    The few capacity records travel inside the expression as literal arrays,
    so the as-of lookup is a per-row projection over one scan of the times:
    no join and no shuffle.  ``capacity_share`` divides by the zone's greatest
    recorded value.
    """
    entry_type = T.ArrayType(T.StructType([
        T.StructField("d", T.TimestampNTZType()), T.StructField("v", T.DoubleType())]))
    per_zone = []
    for zone, (_mapcode, cap_col) in ZONES.items():
        recs = [(r["datum"], r[cap_col]) for r in records if r[cap_col] is not None]
        entries = F.array(*[F.struct(ntz(d).alias("d"), F.lit(float(v)).alias("v")) for d, v in recs]) \
            if recs else F.array().cast(entry_type)
        cap = F.array_max(F.filter(entries, lambda e: e["d"] <= F.col(time_col)))["v"]
        top = max((v for _, v in recs), default=None)
        share = cap / F.lit(top) if top else F.lit(None).cast("double")
        per_zone.append(F.struct(F.lit(zone).alias("zone"), cap.alias("capacity"), share.alias("capacity_share")))
    out = times.select(time_col, F.inline(F.array(*per_zone)))
    return out if time_col == "datetime" else out.withColumnRenamed(time_col, "datetime")


def capacity_at_generation_times(generation: DataFrame, capacity: DataFrame) -> DataFrame:
    times = select_market_series(generation, "actualgenerationoutput").select("datetime").distinct()
    return capacity_as_of(times, latest_capacity_records(capacity))


def forward_fill_zone_generation(generation: DataFrame) -> DataFrame:
    """Each area's last known generation carried forward over all common times."""
    series = zone_generation_series(generation)
    positions = ts.time_positions(series, "datetime")
    values = series.join(F.broadcast(positions) if is_small(positions, 2_000_000) else positions, "datetime")
    n = positions.count()
    grid = ts.dense_grid(
        values.select("mapcode", ts.POS, F.col("actualgenerationoutput").alias("value")),
        series.select("mapcode"), "mapcode", n, ["value"],
    )
    filled = ts.forward_fill(grid, "mapcode", "value")
    timed = filled.join(F.broadcast(positions) if is_small(positions, 2_000_000) else positions, ts.POS)
    return timed.select("datetime", "mapcode", "value")


def market_key_conflicts(generation: DataFrame) -> DataFrame:
    """Intervals published more than once: rows, distinct values (null counts) and latest update."""
    key = ["datetime", "resolutioncode", "areacode", "mapcode", "productiontype"]
    v = F.col("actualgenerationoutput")
    g = generation.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(v) + F.max(v.isNull()).cast("long")).alias("n_values"),
        F.max("updatetime").alias("latest_update"),
    )
    return g.where(F.col("n_rows") > 1)
