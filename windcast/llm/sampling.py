"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windcast.llm.lines import send_to_all
from windcast.session import materialize

KEY_BYTES = 64


def rows_per_label(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` documents of each value of ``label``, those with the least hashed ids.

    Ids whose hash is too large for their label's share are left out first, so the ranking sees
    little more than it keeps, whatever part of all rows a label has. Rows without a label are left out.
    """
    keys = labelled.select("doc_id", label, F.xxhash64("doc_id").alias("rank"))
    counts = keys.groupBy(label).agg(F.approx_count_distinct("rank").alias("n"))
    low = keys.join(counts, label).where((F.col("rank") / float(2**64) + 0.5) * F.col("n") <= 2 * most + 100).distinct()
    order = Window.partitionBy(label).orderBy("rank", "doc_id")
    chosen = materialize(low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("doc_id", label))
    return labelled.join(send_to_all(chosen, KEY_BYTES), ["doc_id", label], "left_semi")
