"""Removing lines that repeat an earlier line of the corpus, exactly or but for a few characters.

Equal lines are merged first. For the rest, a line is cut into one segment more than the edits
allowed, so at least one segment stands unchanged in any line that close. Every line is filed under
its segments and looks for them in the few places where they can stand, given both lengths. Pairs
found that way are checked by banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcast.session import materialize

BROADCAST_BYTES = 32 << 20


def line_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``(id, key, filed)`` for all substrings of each ``line`` that can be a segment of a line as long or up to ``edits`` shorter.

    ``filed`` marks the line's own segments. A line of ``size`` characters has ``edits + 1`` of them,
    the last ones longer by one if they can't be equal. Edits before a segment and after it together
    make up the allowed ones, which bounds how far it can have moved.
    """
    places = [
        F.struct(F.lit(less).alias("less"), F.lit(i).alias("i"), F.lit(shift).alias("shift"))
        for less in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1)
    ]
    placed = lines.select("id", "line", F.length("line").alias("n_chars"), F.explode(F.array(*places)).alias("p")).select("id", "line", "n_chars", "p.*")
    size = F.col("n_chars") - F.col("less")
    each = F.floor(size / (edits + 1)).cast("int")
    short = edits + 1 - size % (edits + 1)
    start = 1 + F.col("i") * each + F.greatest(F.lit(0), F.col("i") - short) + F.col("shift")
    key = F.xxhash64(F.substr("line", start, each + (F.col("i") >= short).cast("int")), size, "i")
    return placed.select("id", key.alias("key"), ((F.col("less") == 0) & (F.col("shift") == 0)).alias("filed"))


def send_to_all(ids: DataFrame, bytes_each: int = 16) -> DataFrame:
    """The table, to be sent to all executors if it is measured to be small."""
    return F.broadcast(ids) if ids.count() * bytes_each <= BROADCAST_BYTES else ids


def odd_letters(line: str) -> Column:
    """One bit for each class of characters, set if the line has an odd number of them; an edit changes two at most."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c))))


def close_lines(found: DataFrame, edits: int) -> DataFrame:
    """``(id, other)``: pairs of different lines that differ in at most ``edits`` characters.

    ``found (id, line)`` has all lines, repeated ones too. A first pass over the keys finds those
    that different lines share, mostly few; only lines with such keys are read again and paired.
    That pass tells lines apart by 32 bits, which misses one shared key in four billion. Lines made
    from one template share keys whatever word was filled in; their letters tell most of them apart
    before they become pairs.
    """
    keys = line_keys(found, edits)
    user = F.col("id").bitwiseAND(0xFFFFFFFF)
    users = keys.groupBy("key").agg(F.min(user).alias("least"), F.max(user).alias("most"), F.max("filed").alias("filed"))
    shared = materialize(users.where("least < most and filed").select("key"))
    keys = materialize(keys.join(send_to_all(shared), "key", "left_semi").distinct())
    asked = materialize(keys.select("id").distinct())
    texts = found.join(send_to_all(asked), "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"))
    texts = materialize(texts.withColumns({"n_chars": F.length("line"), "letters": odd_letters("line")}))
    keys = keys.join(texts.drop("line"), "id")
    probes = keys.select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "n_chars", "letters")))
    once = (F.col("n_chars") < F.col("other_n_chars")) | (F.col("id") < F.col("other_id"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2 * edits
    filed = keys.where("filed").drop("filed").withColumnRenamed("key", "filed_key")
    pairs = filed.join(probes, (F.col("filed_key") == F.col("key")) & (F.col("id") != F.col("other_id")) & once & alike)
    pairs = materialize(pairs.select("id", F.col("other_id").alias("other")).distinct())
    texts = texts.select("id", "line")
    both = pairs.join(texts, "id").join(texts.toDF("other", "other_line"), "other")
    return both.where(F.levenshtein("line", "other_line", edits) >= 0).select("id", "other")


def drop_repeated_lines(docs: DataFrame, edits: int = 2, close_from: int = 20) -> DataFrame:
    """``docs`` with lines that repeat an earlier one taken out of ``text``.

    Lines are ordered by ``doc_id``, then by place in the text; the first of equal lines stays. A
    line of ``close_from`` characters or more also goes if an earlier line is at most ``edits``
    characters away from it. Lines without a word stay. All columns are kept; ``n_lines`` and
    ``n_removed`` are added, replacing columns of these names. Null texts stay null and have no
    lines. Rows equal in ``doc_id`` and ``text`` count as one document and are treated alike.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("text_hash_", F.xxhash64("text"))
    found = docs.select("doc_id", "text_hash_", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    own = F.when(F.col("line").rlike(r"[^ \t-\r]"), F.xxhash64("line")).otherwise(F.xxhash64("doc_id", "text_hash_", "at"))
    found = found.withColumn("id", own)
    lines = materialize(found.groupBy("id").agg(F.min(F.struct("doc_id", "text_hash_", "at")).alias("place")))
    long = found.where(F.length("line") >= close_from)
    links = close_lines(long.select("id", "line"), edits)
    linked = links.join(lines, "id").join(lines.toDF("other", "other_place"), "other")
    later = linked.select(F.when(F.col("place") > F.col("other_place"), F.col("id")).otherwise(F.col("other")).alias("id")).distinct()
    kept = lines.join(later, "id", "left_anti").select("place.*")
    kept = kept.groupBy(F.col("doc_id").alias("of_doc_"), F.col("text_hash_").alias("of_text_")).agg(F.sort_array(F.collect_list("at")).alias("kept_"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc_")) & (F.col("text_hash_") == F.col("of_text_"))
    text = F.when(F.size("kept_") == F.size("lines_"), F.col("text")).otherwise(F.array_join(F.transform("kept_", lambda at: F.get("lines_", at)), "\n"))
    return (
        docs.join(kept, same, "left")
        .withColumns({"kept_": F.coalesce("kept_", F.array().cast("array<int>")), "lines_": F.coalesce(F.split("text", "\n"), F.array().cast("array<string>"))})
        .withColumns({"n_lines": F.size("lines_"), "n_removed": F.size("lines_") - F.size("kept_"), "text": F.when(F.col("text").isNotNull(), text)})
        .drop("of_doc_", "of_text_", "kept_", "text_hash_", "lines_")
    )
