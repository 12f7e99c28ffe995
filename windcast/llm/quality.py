"""Rule-based quality filter for documents, with the rules in the order that rejects soonest.

Word statistics are computed once for every document. A cascade of further rules then decides; a
rule runs only on documents that all earlier rules let pass. How long each rule takes and how much
it rejects is measured on a sample, and rules run by rejections per second. The order changes the
time a run takes, never its verdicts.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcast.session import materialize

SPACE = r"[ \t-\r]"


def count_repeats(words: str, hashes: str) -> Column:
    """Words in three-word windows found twice or more, from columns of words and window hashes.

    Sorting the windows with their positions brings equal ones together.
    """
    numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = F.zip_with(numbered, F.slice(numbered, 2, F.size(words)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(words)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.aggregate(steps, F.lit(0), lambda total, n: total + n)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with counts of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (
        docs.select("doc_id", "text", F.array_remove(F.split(text, SPACE + "+"), "").alias("words"), lines.alias("lines"))
        .withColumn("windows", F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<bigint>")))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            count_repeats("words", "windows").cast("long").alias("n_repeat_words"),
        )
    )


#: What fails a document of enough words, as SQL; each rule is true for a document to reject.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": r"n_dup_lines > 0.3 * size(split(text, '\n'))",
    "capitals": r"length(regexp_replace(text, '[^\\p{Lu}]++', '')) > 0.4 * word_chars",
    "letters": r"length(regexp_replace(text, '[^\\p{L}]++', '')) < 0.6 * word_chars",
    "exclamations": "length(regexp_replace(text, '[^!]++', '')) > 0.2 * n_words",
}


def order_rules(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Rule names by rejections per second on a sample of documents with statistics."""
    worth = {}
    for name, rule in rules.items():
        began = time.monotonic()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        worth[name] = rejected / (time.monotonic() - began)
    return sorted(worth, key=worth.get, reverse=True)


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Statistics of each row of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words or when over half the words repeat; it rejects a
    document, and so does any of ``rules``. About ``sample_rows`` rows serve to order the rules.
    Null texts count as empty and fail; repeated rows are judged alike; only ``doc_id`` and
    ``text`` are read.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    order = order_rules(materialize(text_statistics(docs.sample(share, seed=1))), rules)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cascade = F.when(F.col("base_failed"), False)
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), False)
    return text_statistics(docs).withColumn("base_failed", base).withColumn("kept", cascade.otherwise(True)).drop("text")
