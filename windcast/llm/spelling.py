"""Words of a corpus that differ by one letter, and the usual spelling each of them stands for.

Words are indexed by grams of variable length. A gram dictionary lists the grams that are too
frequent to tell words apart; a gram starts at every letter of a word and grows until the dictionary
no longer has it. Which gram starts at a letter depends on its own letters alone, so an edit changes
only the grams that cover its place. The most that any one place has is the word's bound: two words
that are one edit apart have all other grams in common. Lists of one gram more than the bound are
therefore enough to merge, and the rarest are taken. Candidates are then checked by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.words import in_slices
from windcast.session import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
DICTIONARY_SIZE = 200_000
KEPT_WORDS = 200_000
START, END = "\x02", "\x03"  # stand around each word, so that its first and last letters have grams too

KEYS = "word string, gram string, at int, size int"


def letter_runs(text: str | None) -> list[str]:
    """Runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower case."""
    return LETTERS.findall((text or "").encode().lower().decode())


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: words of ``docs (text)`` in lower case with at least so many letters and occurrences.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are put in lower case.
    Null and empty texts have none, and repeated rows count as often as they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in total.items() if len(w) >= least_length]
            total.clear()
            return pa.record_batch([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for part in in_slices(batch):
                for text in part.column("text").to_pylist():
                    total.update(letter_runs(text))
                if len(total) > KEPT_WORDS:
                    yield rows()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, size: int = DICTIONARY_SIZE) -> dict[str, int]:
    """Grams of ``words (word)`` that are too frequent to tell words apart, with their frequencies.

    A gram is frequent if it starts at more than one in ``size / 4`` of all places, so the dictionary
    has at most ``size`` entries for any number of words, as it has four lengths of grams.
    """
    lengths = LONGEST_GRAM - SHORTEST_GRAM + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for word in batch.column("word").to_pylist():
                padded = START + word + END
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    total.update([padded[i : i + size] for i in range(len(padded) - size + 1)])
            yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["gram", "n"])

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in grams.where(F.col("n") > places * lengths / size).collect()}


def grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram that starts at each place of a word with its end marks: the shortest one that is not frequent."""
    padded = START + word + END
    found = []
    for i in range(len(padded) - 1):
        end = i + SHORTEST_GRAM
        while end < min(i + LONGEST_GRAM, len(padded)) and padded[i:end] in frequent:
            end += 1
        found.append(padded[i:end])
    return found


def most_affected(found: list[str]) -> int:
    """The most grams that one edit can change: those that cover one place."""
    cover = [0] * (len(found) + LONGEST_GRAM)
    for i, gram in enumerate(found):
        for j in range(i, i + len(gram)):
            cover[j] += 1
    return max(cover)


def index_words(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``(word, gram, at, size)``: the rarest grams of each word, enough to share one with any word one edit away."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                found = grams(word, frequent)
                rarest = sorted(range(len(found)), key=lambda i: (frequent.get(found[i], 0), found[i], i))
                rows += [(word, found[i], i, len(word)) for i in rarest[: most_affected(found) + 1]]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "gram", "at", "size"])

    return words.select("word").mapInArrow(index, KEYS)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other)``, both ways: pairs of different ``words`` that differ by one letter inserted, deleted or replaced.

    Words are distinct and have at least as many letters as the longest gram; shorter ones can be missed.
    """
    filed = materialize(index_words(words, frequent_grams(words)))
    # A word of the same length has a common gram at the same place, one that is longer by a letter there or one place on.
    keys = [F.xxhash64("gram", F.col("at") + later, F.col("size") + longer) for longer, later in ((0, 0), (1, 0), (1, 1))]
    asked = filed.select(F.col("word").alias("other"), F.explode(F.array(*keys)).alias("key"))
    once = (F.length("other") < F.length("word")) | (F.col("other") < F.col("word"))
    pairs = filed.select("word", keys[0].alias("key")).join(asked, "key").where(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct()
    pairs = materialize(pairs)
    return pairs.union(pairs.select("other", "word"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: where the forms lead from each word that has one.

    Each step doubles the way covered. Forms must not lead back to a word.
    """
    ahead = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.join(ahead.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = materialize(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not further.where("moved").take(1):
            return further.select("word", "root")
        ahead = further.select("word", "root")


def group_spellings(words: DataFrame, times_as_frequent: int = 2) -> DataFrame:
    """The usual spelling of each of ``words (word, n)``.

    ``form`` is the most frequent word one letter away, the first in code-point order of equally
    frequent ones, if it occurs at least ``times_as_frequent`` times as often; else null. ``root`` is
    where forms lead in the end, the word itself if it has none. ``n_near`` counts the words one
    letter away, and ``form_n`` is the form's frequency. An empty table gives an empty result.
    """
    words = materialize(words.select("word", "n"))
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    usual = F.col("form_n") >= times_as_frequent * F.col("n")
    judged = materialize(judged.select("word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")))
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
