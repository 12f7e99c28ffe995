"""Order-dependent time-series operators on long ``(series, time, value)`` data.

Every operator works on a dense grid: each series has one row per grid
position ``_pos`` (0, 1, 2, ...).  Grid rows are processed in chunks of
``CHUNK_ROWS`` consecutive positions: windows are partitioned by
``(series, _chunk)``, so no task ever holds a whole series however long or
skewed it is.  Values that must cross a chunk boundary (the previous or next
non-null anchor) come from a small per-chunk summary that is joined back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windcast.functions.angles import angle_step
from windcast.functions.timekeys import epoch_seconds, from_epoch_seconds, ntz
from windcast.session import materialize

CHUNK_ROWS = 4096
# Grid rows of one task. Grids are mostly nulls, which take hardly any room in a shuffle, so partitions
# merged by their bytes would hold ever more rows.
TASK_ROWS = 1 << 18
POS, CHUNK = "_pos", "_chunk"
_UNB = Window.unboundedPreceding


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


# ---------------------------------------------------------------------------
# Positions


def regular_positions(time_col, start, step_seconds: int) -> Column:
    """Grid position of a time on a regular grid starting at ``start``."""
    offset = epoch_seconds(time_col) - epoch_seconds(start)
    return F.floor(offset / F.lit(step_seconds)).cast("long")


def regular_time(pos_col, start, step_seconds: int) -> Column:
    """Time of a grid position on a regular grid starting at ``start``."""
    return from_epoch_seconds(epoch_seconds(start) + F.col(pos_col) * F.lit(step_seconds))


def time_positions(times: DataFrame, time_col: str, chunk_seconds: int = 30 * 86400) -> DataFrame:
    """Rank (0-based) of each distinct time in ascending order.

    Ranks are computed per time chunk (a month by default) and shifted by the
    running count of earlier chunks, so no single-partition window over all
    times is needed.
    """
    t = times.select(time_col).distinct().withColumn(
        "_tchunk", F.floor(epoch_seconds(time_col) / F.lit(chunk_seconds))
    )
    counts = t.groupBy("_tchunk").agg(F.count(F.lit(1)).alias("_n"))
    # One row per time chunk: a tiny table, so an unpartitioned window is cheap.
    offsets = counts.select(
        "_tchunk",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_tchunk").rowsBetween(_UNB, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # The offsets (one row per time chunk) are joined plainly: adaptive
    # execution broadcasts them from their measured size.
    ranked = t.join(offsets, "_tchunk")
    within = F.row_number().over(Window.partitionBy("_tchunk").orderBy(time_col)) - 1
    return ranked.select(time_col, (F.col("_offset") + within).cast("long").alias(POS))


# ---------------------------------------------------------------------------
# Dense grids


def dense_grid(values: DataFrame, series: DataFrame, key, n: int, value_cols: list[str],
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per series and grid position 0..n-1, with values where present.

    ``values`` holds ``key``, ``_pos`` and ``value_cols`` (at most one row per
    series and position); ``series`` lists the series that get a full grid.
    Grid rows are generated per (series, chunk) on the executors and merged
    with the values in a single shuffle on (series, chunk); the result stays
    partitioned that way for the windows that follow.
    """
    key = _keys(key)
    if n <= 0:
        return values.limit(0).select(
            *key, F.lit(0).cast("long").alias(CHUNK), F.col(POS).cast("long"), *value_cols
        )
    n_chunks = math.ceil(n / chunk_rows)
    typed = {c: values.schema[c].dataType for c in value_cols}
    series = materialize(series.select(*key).distinct())
    n_tasks = max(series.sparkSession.sparkContext.defaultParallelism, math.ceil(series.count() * n / TASK_ROWS))
    skeleton = (
        series
        .select(*key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_chunks - 1).cast("long"))).alias(CHUNK))
        # Spread the (series, chunk) seeds before each expands to chunk_rows rows.
        .repartition(n_tasks, *key, CHUNK)
        .select(
            *key,
            CHUNK,
            F.explode(
                F.sequence(
                    F.col(CHUNK) * F.lit(chunk_rows).cast("long"),
                    F.least(F.col(CHUNK) * chunk_rows + chunk_rows, F.lit(n).cast("long")) - 1,
                )
            ).alias(POS),
        )
        .select(*key, CHUNK, POS, *[F.lit(None).cast(t).alias(c) for c, t in typed.items()])
    )
    present = values.where((F.col(POS) >= 0) & (F.col(POS) < n)).select(
        *key, F.floor(F.col(POS) / chunk_rows).cast("long").alias(CHUNK), F.col(POS).cast("long"), *value_cols
    )
    merged = skeleton.unionByName(present).repartition(n_tasks, *key, CHUNK)
    return merged.groupBy(*key, CHUNK, POS).agg(*[F.max(c).alias(c) for c in value_cols])


# ---------------------------------------------------------------------------
# Anchors: the previous and next non-null value of each row


def _anchor(value: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(F.col(POS).alias("p"), F.col(value).alias("v")))


def with_anchors(grid: DataFrame, key, value: str, forward: bool = True, backward: bool = True) -> DataFrame:
    """Add ``_prev`` / ``_next``: struct(p, v) of the nearest non-null at or before / after each row."""
    key = _keys(key)
    part = [*key, CHUNK]
    out = grid
    if forward:
        w = Window.partitionBy(*part).orderBy(POS).rowsBetween(_UNB, 0)
        out = out.withColumn("_prev", F.last(_anchor(value), True).over(w))
    if backward:
        w = Window.partitionBy(*part).orderBy(F.col(POS).desc()).rowsBetween(_UNB, 0)
        out = out.withColumn("_next", F.last(_anchor(value), True).over(w))
    # Carry anchors across chunk boundaries through a small per-chunk summary.
    summary = grid.groupBy(*part).agg(
        F.min(_anchor(value)).alias("_first"), F.max(_anchor(value)).alias("_last")
    )
    by_chunk = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(_UNB, -1)
    by_chunk_desc = Window.partitionBy(*key).orderBy(F.col(CHUNK).desc()).rowsBetween(_UNB, -1)
    carry = summary.select(
        *part,
        F.last("_last", True).over(by_chunk).alias("_carry_prev"),
        F.last("_first", True).over(by_chunk_desc).alias("_carry_next"),
    )
    # The rows are already hash-partitioned on (series, chunk) by the windows,
    # so only the small per-chunk table moves for this join.
    out = out.join(carry, part, "left")
    if forward:
        out = out.withColumn("_prev", F.coalesce("_prev", "_carry_prev"))
    if backward:
        out = out.withColumn("_next", F.coalesce("_next", "_carry_next"))
    return out.drop("_carry_prev", "_carry_next")


def forward_fill(grid: DataFrame, key, value: str) -> DataFrame:
    """Carry each series' last non-null value forward without limit."""
    out = with_anchors(grid, key, value, forward=True, backward=False)
    return out.withColumn(value, F.col("_prev.v")).drop("_prev")


def linear_fill(value: str, limit: int | None) -> Column:
    """Interpolated value from ``_prev``/``_next`` anchors on row positions.

    Inner gaps only; a gap longer than ``limit`` has its first ``limit`` rows
    filled on the slope of the whole gap, the rest stay null.
    """
    p, n = F.col("_prev"), F.col("_next")
    ok = p.isNotNull() & n.isNotNull()
    if limit is not None:
        ok = ok & ((F.col(POS) - p["p"]) <= limit)
    slope = (n["v"] - p["v"]) * (F.col(POS) - p["p"]) / (n["p"] - p["p"])
    return F.when(F.col(value).isNotNull(), F.col(value)).when(ok, p["v"] + slope)


def interpolate_linear(grid: DataFrame, key, value: str, limit: int | None) -> DataFrame:
    """Linear interpolation of inner gaps by row position, at most ``limit`` rows per gap."""
    out = with_anchors(grid, key, value)
    return out.withColumn(value, linear_fill(value, limit)).drop("_prev", "_next")


def interpolate_circular(grid: DataFrame, key, value: str, stride: int = 4, wrap: bool = False,
                         chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Fill the rows between anchors (rows 0, stride, 2 stride, ...) along the shorter arc.

    For an anchor row i with a row i + stride and both values non-null, rows
    i+1 .. i+stride-1 become a - k d / stride; other rows keep their value.
    """
    if chunk_rows % stride:
        raise ValueError("chunk_rows must be a multiple of stride")
    key = _keys(key)
    part = [*key, CHUNK]
    w = Window.partitionBy(*part).orderBy(POS)
    # First row of each chunk, for the anchors of the previous chunk's end.
    heads = grid.groupBy(*part).agg(
        F.min(F.struct(F.col(POS).alias("p"), F.col(value).alias("v"))).alias("_head")
    )
    nxt = heads.select(
        *part, F.lead("_head").over(Window.partitionBy(*key).orderBy(CHUNK)).alias("_next_head"),
    )
    out = grid.join(nxt, part, "left")
    k = (F.col(POS) % stride).cast("int")
    a_expr = F.lit(None).cast("double")
    b_expr = F.lit(None).cast("double")
    for j in range(1, stride):
        a_expr = F.when(k == j, F.lag(value, j).over(w)).otherwise(a_expr)
        b_in = F.lead(value, stride - j).over(w)
        b_cross = F.when(F.col(POS) - j + stride == F.col("_next_head.p"), F.col("_next_head.v"))
        b_expr = F.when(k == j, F.coalesce(b_in, b_cross)).otherwise(b_expr)
    out = out.withColumn("_a", a_expr).withColumn("_b", b_expr)
    filled = F.when(
        (k > 0) & F.col("_a").isNotNull() & F.col("_b").isNotNull(),
        angle_step(F.col("_a"), F.col("_b"), k, stride, wrap),
    ).otherwise(F.col(value))
    return out.withColumn(value, filled).drop("_a", "_b", "_next_head")


# ---------------------------------------------------------------------------
# Resampling


def bucket_start(time_col, minutes: int = 15) -> Column:
    """Start of the ``minutes`` bucket of a time."""
    secs = epoch_seconds(time_col)
    return from_epoch_seconds(secs - F.pmod(secs, F.lit(minutes * 60)))


def first_per_bucket(df: DataFrame, key, time_col: str, value: str, minutes: int = 15) -> DataFrame:
    """Per series and bucket: the value of the earliest time with a non-null value (null if none)."""
    key = _keys(key)
    earliest = F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(time_col).alias("t"), F.col(value).alias("v"))))
    return df.groupBy(*key, bucket_start(time_col, minutes).alias("bucket")).agg(earliest["v"].alias(value))


def quarter_grid(series: DataFrame, key: str, time_col: str, value: str):
    """Every quarter hour from the earliest to the latest time, for every series."""
    series = materialize(series)
    b = series.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if b["lo"] is None:
        return None, None
    start = ntz(b["lo"])
    n = int((b["hi"] - b["lo"]).total_seconds() // 900) + 1
    values = series.select(key, regular_positions(time_col, start, 900).alias(POS), value)
    return dense_grid(values, series.select(key), key, n, [value]), start
