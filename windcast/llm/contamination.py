"""Finding passages of evaluation items in a corpus through a positional index.

A passage is a window of ten consecutive item words. The corpus words that occur in items are
counted, and the two rarest words of every window become its anchors. The index holds the
positions of anchors only. A posting minus the anchor's place in its item gives the alignment of
item and document; an alignment on which two anchors agree is a candidate, and the document's
words there are compared with the item's. Alignments whose anchors agree without a whole window
are matches by proximity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcast.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 32 << 20


def split_words(text: str) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, with A to Z in lower case."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def for_join(terms: DataFrame) -> DataFrame:
    """The table, to be sent to all executors if it is measured to be small."""
    terms = materialize(terms)
    size = terms.agg(F.sum(F.octet_length("term") + 40)).first()[0] or 0
    return F.broadcast(terms) if size <= BROADCAST_BYTES else terms


def choose_anchors(items: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """``(term, item, place)``: the two rarest places of every window of each item."""
    words = items.select("item", F.posexplode("item_words").alias("place", "term"))
    ranked = words.join(counts, "term").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "count", "term"))).alias("all"))
    ranked = ranked.select("item", F.transform("all", lambda w: F.struct(w["count"].alias("count"), w["place"].alias("place"), w["term"].alias("term"))).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - width + 1))
    chosen = F.flatten(F.transform(starts, lambda s: F.slice(F.sort_array(F.slice("all", s, width)), 1, 2)))
    return ranked.select("item", F.explode(F.array_distinct(chosen)).alias("a")).select("a.term", "item", "a.place")


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Words of each document that lie in windows of ``items``, and the items they come from.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. An item of fewer than ``width`` words, but not none, is one window. Per row of ``docs``:
    ``doc_id``, ``content`` (hash of the text), ``n_words``, ``n_hit`` (words inside any window), ``items`` (ids as sorted
    strings) and ``near_items`` (whose anchors agree although no whole window does). Null texts have
    no words. Repeated documents are judged alike, repeated items count once.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("content"), split_words("text").alias("words"))
    items = items.select(F.col("item_id").cast("string").alias("item_id"), split_words("text").alias("item_words")).where(F.size("item_words") > 0)
    items = materialize(items.distinct().withColumn("item", F.xxhash64("item_id", "item_words")))

    vocabulary = for_join(items.select(F.explode("item_words").alias("term")).distinct())
    found = docs.select(F.explode("words").alias("term")).join(vocabulary, "term").groupBy("term").count()
    anchors = for_join(choose_anchors(items, vocabulary.join(found, "term", "left").select("term", F.coalesce("count", F.lit(0)).alias("count")), width))

    postings = docs.select("doc_id", "content", F.posexplode("words").alias("position", "term"))
    aligned = postings.join(anchors, "term").select("doc_id", "content", "item", (F.col("position") - F.col("place")).alias("shift"), "place")
    aligned = aligned.groupBy("doc_id", "content", "item", "shift").agg(F.count_distinct("place").alias("agree"))
    candidates = aligned.join(items, "item").where(F.col("agree") >= F.least(F.lit(2), F.size("item_words")))
    candidates = candidates.groupBy(F.col("doc_id").alias("in_doc"), F.col("content").alias("in_text")).agg(F.collect_list(F.struct("item_id", "shift", "item_words")).alias("candidates"))

    def equal_places(c: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(c["item_words"]) - 1)
        return F.filter(places, lambda i: F.get("words", i + c["shift"]) == F.get(c["item_words"], i))

    def windows(c: Column) -> Column:
        """First words, in the document, of the windows that match whole."""
        whole = F.filter(c["equal"], lambda i, k: F.get(c["equal"], k + c["size"] - 1) == i + c["size"] - 1)
        return F.transform(whole, lambda i: i + c["shift"])

    compared = F.transform(
        "candidates",
        lambda c: F.struct(c["item_id"].alias("item_id"), c["shift"].alias("shift"), F.least(F.lit(width), F.size(c["item_words"])).alias("size"), equal_places(c).alias("equal")),
    )
    matched = F.transform("compared", lambda c: F.struct(c["item_id"].alias("item_id"), c["size"].alias("size"), windows(c).alias("starts")))
    hit = F.flatten(F.transform("matched", lambda m: F.flatten(F.transform(m["starts"], lambda s: F.sequence(s, s + m["size"] - 1)))))
    ids = lambda some: F.sort_array(F.array_distinct(F.transform(F.filter("matched", some), lambda m: m["item_id"])))
    none = F.array().cast("array<string>")
    return (
        docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("content") == F.col("in_text")), "left")
        .select("doc_id", "content", F.size("words").cast("long").alias("n_words"), F.when(F.col("candidates").isNotNull(), compared).alias("compared"))
        .withColumn("matched", matched)
        .select(
            "doc_id",
            "content",
            "n_words",
            F.coalesce(F.size(F.array_distinct(hit)), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(ids(lambda m: F.size(m["starts"]) > 0), none).alias("items"),
            F.coalesce(ids(lambda m: F.size(m["starts"]) == 0), none).alias("near_items"),
        )
    )


def contamination_digests(found: DataFrame) -> DataFrame:
    """The counts with a checksum in place of the item ids."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no window of any item."""
    bad = find_contamination(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("bad_doc"), F.col("content").alias("bad_text")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("bad_doc")) & (F.xxhash64(docs["text"]) == F.col("bad_text")), "left_anti")
