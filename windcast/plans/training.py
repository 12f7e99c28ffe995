"""The quarter-hour training matrix and the model input layout.

The matrix stays long, ``(timestamp, column, value)``: columns are zone
targets (generation mapcodes), scaled capacities (zone codes) and station
wind power series (``<stationid>_vw``).  Positions on the time axis are ranks
of the distinct times, because gaps are filled by row position.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.functions.numeric import mask_infinite, round_half_even
from windcast.session import checkpoint_root
from windcast.operators import timeseries as ts
from windcast.operators.joins import join_small
from windcast.operators.sampling import split_sizes
from windcast.plans.forecasts import weather_direction_series, weather_vw_series
from windcast.plans.market import latest_capacity_records, zone_generation_series
from windcast.schemas import ZONES

TARGET, CAPACITY, STATION = 0, 1, 2
MIN_VALUES_SHARE = 0.93
DROP_LAST_ROWS = 96
TRAIN_INTERPOLATION_LIMIT = 4


def default_min_values(n_columns: int) -> int:
    """The row threshold scaled from 3000 of 3,221 columns: ceil(0.93 x columns)."""
    return math.ceil(MIN_VALUES_SHARE * n_columns)


def _capacity_rows(spark, records: list[dict]) -> tuple[DataFrame, dict[str, float]]:
    rows, top = [], {}
    for zone, (_m, cap_col) in ZONES.items():
        vals = [r[cap_col] for r in records if r[cap_col] is not None]
        top[zone] = max(vals) if vals else None
        for r in records:
            rows.append((zone, r["datum"].isoformat(sep=" "), r[cap_col]))
    df = spark.createDataFrame(rows, "column string, t string, value double").select(
        "column", F.to_timestamp_ntz("t").alias("timestamp"), "value"
    )
    return df, top


def training_matrix(generation: DataFrame, capacity: DataFrame, forecasts: DataFrame, stations: DataFrame,
                    min_values: int | None = None, limit: int = TRAIN_INTERPOLATION_LIMIT,
                    drop_last: int = DROP_LAST_ROWS, with_direction: bool = False) -> DataFrame:
    """Aligned, gap-filled training matrix in long form ``(timestamp, column, value)``.

    Steps: targets and capacities carried forward; capacities divided by their
    maximum; station values attached on equal times; every column linearly
    interpolated (``limit`` rows per gap) over the time axis; sparse times
    dropped; values rounded half to even; the ``drop_last`` latest times
    dropped.
    """
    spark = generation.sparkSession
    targets = zone_generation_series(generation)
    records = latest_capacity_records(capacity)
    caps, top = _capacity_rows(spark, records)
    weather = weather_vw_series(forecasts, stations)

    times = targets.select(F.col("datetime").alias("timestamp")).unionByName(caps.select("timestamp"))
    checkpoint_root(spark)
    positions = ts.time_positions(times, "timestamp").checkpoint()
    n = positions.count()

    values = (
        targets.select(F.col("mapcode").alias("column"), F.col("datetime").alias("timestamp"),
                       F.col("actualgenerationoutput").alias("value"), F.lit(TARGET).alias("kind"))
        .unionByName(caps.withColumn("kind", F.lit(CAPACITY)))
        .unionByName(weather.select(F.col("series").alias("column"), "timestamp",
                                    F.col("vw").alias("value"), F.lit(STATION).alias("kind")))
    )
    values = join_small(values, positions, "timestamp", "left", max_rows=5_000_000).drop("timestamp")
    # The aligned inputs feed the grid, the column count and the threshold:
    # cut the lineage once so none of them recomputes the sources.
    values = values.checkpoint()
    # A series without a value at these times keeps its column, without values.
    columns = values.select("column", "kind").distinct()
    values = values.where(F.col(ts.POS).isNotNull())
    grid = ts.dense_grid(values, columns, ["column", "kind"], n, ["value"])
    anchored = ts.with_anchors(grid, ["column", "kind"], "value")

    scale = F.lit(None).cast("double")
    for zone, m in top.items():
        if m:
            scale = F.when(F.col("column") == zone, F.lit(m)).otherwise(scale)
    carried = F.col("_prev.v")
    filled = (
        F.when(F.col("kind") == TARGET, carried)
        .when(F.col("kind") == CAPACITY, carried / scale)
        .otherwise(ts.linear_fill("value", limit))
    )
    matrix = anchored.select("column", ts.POS, filled.alias("value"))

    dd_stations = 0
    if with_direction:
        direction = _direction_columns(forecasts, stations, positions, matrix).checkpoint()
        dd_stations = direction.select("column").distinct().count() // 2
        matrix = matrix.unionByName(direction)

    n_columns = columns.count() + (2 * dd_stations if with_direction else 0)
    threshold = min_values if min_values is not None else default_min_values(n_columns)
    # The filled matrix feeds both the per-time counts and the result.
    matrix = matrix.checkpoint()
    counts = matrix.groupBy(ts.POS).agg(F.count("value").alias("_nn"))
    kept = counts.where(F.col("_nn") >= threshold).select(ts.POS)
    last = kept.orderBy(F.col(ts.POS).desc()).limit(drop_last)
    # One row per kept time: bounded by the time axis, not by the columns.
    kept_times = positions.join(kept.join(last, ts.POS, "left_anti"), ts.POS, "left_semi").checkpoint()
    out = join_small(matrix, kept_times, ts.POS, max_rows=5_000_000)
    return out.select("timestamp", "column", round_half_even("value", 2).alias("value"))


def _direction_columns(forecasts, stations, positions, matrix) -> DataFrame:
    """Per station, direction interpolated along the shorter arc, as sin and cos weighted by vw.

    Interpolation runs on every quarter hour; the matrix then takes the values of its own times.
    """
    dd = weather_direction_series(forecasts, stations)
    dd = dd.select(F.regexp_replace("series", "_dd$", "").alias("station"), "timestamp", F.col("dd").alias("value"))
    grid, start = ts.quarter_grid(dd, "station", "timestamp", "value")
    if grid is None:
        return matrix.limit(0)
    circ = ts.interpolate_circular(grid, "station", "value").withColumn("timestamp", ts.regular_time(ts.POS, start, 900)).drop(ts.POS)
    circ = join_small(circ, positions, "timestamp", max_rows=5_000_000)
    vw = matrix.where(F.col("column").endswith("_vw")).select(
        F.regexp_replace("column", "_vw$", "").alias("station"), ts.POS, F.col("value").alias("vw")
    )
    joined = circ.join(vw, ["station", ts.POS], "left")
    return joined.select(
        F.concat("station", F.lit("_vw_sin")).alias("column"), ts.POS, (F.sin("value") * F.col("vw")).alias("value")
    ).unionByName(joined.select(
        F.concat("station", F.lit("_vw_cos")).alias("column"), ts.POS, (F.cos("value") * F.col("vw")).alias("value")
    ))


def zone_labels(matrix: DataFrame) -> DataFrame:
    """Per zone and time with a target: ``(zone, timestamp, label)``, one scan of the matrix."""
    zone_of = F.lit(None).cast("string")
    for zone, (mapcode, _c) in ZONES.items():
        zone_of = F.when(F.col("column") == mapcode, F.lit(zone)).otherwise(zone_of)
    targets = [mapcode for mapcode, _c in ZONES.values()]
    return matrix.where(F.col("column").isin(*targets) & F.col("value").isNotNull()).select(
        zone_of.alias("zone"), "timestamp", F.col("value").alias("label")
    )


def station_features(matrix: DataFrame) -> DataFrame:
    """Station feature values ``(timestamp, feature, value)``, infinities as null."""
    return matrix.where(F.col("column").endswith("_vw")).select(
        "timestamp", F.col("column").alias("feature"), mask_infinite("value").alias("value")
    )


def train_split_sizes(matrix: DataFrame) -> DataFrame:
    """Per zone: labelled rows, exact train/test split and fold sizes."""
    counts = zone_labels(matrix).groupBy("zone").agg(F.count(F.lit(1)).alias("n"))
    zones = matrix.sparkSession.createDataFrame([(z,) for z in ZONES], "zone string")
    counts = zones.join(counts, "zone", "left").select("zone", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    sizes = split_sizes(F.col("n"))
    return counts.select("zone", "n", *[c.alias(k) for k, c in sizes.items()])


def feature_vectors(matrix: DataFrame) -> DataFrame:
    """Per zone and labelled time: label and the station values ordered by feature name."""
    feats = station_features(matrix)
    vectors = feats.groupBy("timestamp").agg(
        F.array_sort(F.collect_list(F.struct(F.col("feature").alias("f"), F.col("value").alias("v")))).alias("_fv")
    ).select("timestamp", F.transform("_fv", lambda e: e["v"]).alias("features"))
    return zone_labels(matrix).join(vectors, "timestamp").select("zone", "timestamp", "label", "features")


def feature_order(matrix: DataFrame) -> list[str]:
    """Sorted station feature names (a dimension: one per selected station)."""
    return [r[0] for r in station_features(matrix).select("feature").distinct().orderBy("feature").collect()]
