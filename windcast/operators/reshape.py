"""Reshaping: unique-key checks before pivots, long to wide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_rows(df: DataFrame, key: list[str], value: str, what: str = "value") -> DataFrame:
    """One row per key; exact repeats count once, differing values fail the job.

    A single aggregation (with map-side partial aggregation) finds the lowest
    and highest value and whether nulls mix with values.  The check runs
    inside the plan (``raise_error``), so nothing downstream is written when a
    conflict exists.
    """
    v = F.col(value)
    g = df.groupBy(*key).agg(
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.max(v.isNull()).alias("_anynull"),
        F.count(v).alias("_nn"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | (F.col("_anynull") & (F.col("_nn") > 0))
    return g.select(
        *key,
        F.when(
            conflict,
            F.raise_error(F.concat(F.lit(f"conflicting {what} for key "), F.to_json(F.struct(*key)))),
        ).otherwise(F.col("_lo")).cast(df.schema[value].dataType).alias(value),
    )


def _csv_field(text: Column) -> Column:
    """The text, quoted where it holds a separator, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text)


def matrix_lines(df: DataFrame, index: str, key: str, value: str) -> DataFrame:
    """Long rows as CSV lines ``(line)`` in order of ``index``, one field per sorted key, after a header.

    A line is put together from the values that its index has; the distance to the previous key
    gives the number of separators, so no column is made per key and their number is not limited.
    """
    keys = df.agg(F.sort_array(F.collect_set(key)).alias("keys"))
    places = keys.select(F.posexplode("keys").alias("place", key))
    header = keys.select(F.lit(None).cast(df.schema[index].dataType).alias("at"), F.array_join(F.concat(F.array(F.lit(index)), F.transform("keys", _csv_field)), ",").alias("line"))
    fields = df.join(places, key).groupBy(F.col(index).alias("at")).agg(F.sort_array(F.collect_list(F.struct("place", F.col(value).cast("string").alias("text")))).alias("fields"))
    # The nth gap lies between the nth value and the one before it; the first value follows the index.
    before = F.concat(F.array(F.lit(-1)), F.col("fields.place"))
    written = F.zip_with("fields", F.slice(before, 1, F.size("fields")), lambda f, last: F.concat(F.repeat(F.lit(","), f["place"] - last), F.coalesce(f["text"], F.lit(""))))
    lines = fields.crossJoin(keys.select(F.size("keys").alias("n"))).select("at", F.concat(F.col("at").cast("string"), F.array_join(written, ""), F.repeat(F.lit(","), F.col("n") - 1 - F.element_at("fields", -1)["place"])).alias("line"))
    return header.union(lines).orderBy(F.asc_nulls_first("at")).select("line")
