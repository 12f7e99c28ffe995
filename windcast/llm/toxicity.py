"""Scoring documents for abuse with a learned lexicon that tolerates misspelling.

The lexicon holds words, and stems that take many endings, which stand in abusive documents in
varied company and hardly ever in clean ones. It is a trie; a Levenshtein automaton runs over all
its branches at once, so a word is read only as far as some entry is still in reach. The words
around a match tell quotation from abuse. A logistic model turns the matches of a document into a
score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from windcast.llm.lines import send_to_all
from windcast.llm.sampling import KEY_BYTES, rows_per_label
from windcast.llm.words import in_slices
from windcast.session import materialize

STEM_LENGTHS = range(4, 9)
MISSPELLED_FROM = 5  # letters; shorter words must match exactly
NEAR = 6  # words on either side that make up the context of a match
#: Words that report speech or speak about a word, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says say called calls word term insult slur quote quoted wrote sagte sagt nannte nennt wort begriff schimpfwort beleidigung schrieb "
    "dit disait appelle mot terme insulte injure dijo dice llamó llama palabra término insulto escribió".split()
)
QUOTES = re.compile("[\"“”„«»‘]")
EDGES = re.compile(r"^\W+|\W+$")
KEPT_WORDS = 200_000


class Lexicon:
    """Words and stems as a trie, matched with at most one edit in words of five letters or more."""

    def __init__(self, words: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # node of a word's last letter: edits allowed
        self.stems: set[int] = set()
        for entry in words:
            self.ends[self._add(entry)] = int(len(entry) >= MISSPELLED_FROM)
        for entry in stems:
            self.stems.add(self._add(entry))
        self.start = self._reach({(0, 0, "")})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _add(self, entry: str) -> int:
        node = 0
        for letter in entry:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _reach(self, state: set[tuple[int, int, str]]) -> frozenset:
        """The state with the places reached by leaving out a letter of the entry."""
        missed = {(child, 1, "") for node, edits, due in state if not edits and not due for child in self.children[node].values()}
        return frozenset(state | missed)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """Places in the trie after one more letter: (node, edits so far, letter due after a swap)."""
        after = set()
        for node, edits, due in state:
            if due:
                if due == letter:
                    after.add((node, edits, ""))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits, ""))
            if not edits:
                after.add((node, 1, ""))
                for other, child in self.children[node].items():
                    after.add((child, 1, ""))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1, other))
        return self._reach(after)

    def match(self, word: str) -> int | None:
        """Edits between a word and its entry, None if there is none in reach."""
        state = self.start
        for letter in word:
            key = (state, letter)
            if key not in self.steps:
                self.steps[key] = self._step(state, letter)
            state = self.steps[key]
            if not state:
                return None
            if any(not edits and node in self.stems for node, edits, due in state):
                return 0
        return min((edits for node, edits, due in state if not due and edits <= self.ends.get(node, -1)), default=None)


class Matcher:
    """Finds lexicon entries in texts; remembers the verdict on words it has seen."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.seen: dict[str, int | None] = {}

    def _edits(self, word: str) -> int | None:
        if word not in self.seen:
            if len(self.seen) > KEPT_WORDS:
                self.seen.clear()
                self.lexicon.steps.clear()
            self.seen[word] = self.lexicon.match(EDGES.sub("", word).lower())
        return self.seen[word]

    def features(self, text: str | None) -> list[float]:
        """Exact, misspelled and quoted matches, each on a logarithmic scale, and the share of matches."""
        words = (text or "").split()
        found = {w for w in set(words) if self._edits(w) is not None}
        counts = [0, 0, 0]
        for i in (i for i, w in enumerate(words) if w in found) if found else ():
            around = words[max(0, i - NEAR) : i + NEAR + 1]
            quoted = sum(map(bool, map(QUOTES.search, around))) > 1 or any(EDGES.sub("", w).lower() in REPORTING for w in around)
            counts[2 if quoted else self._edits(words[i])] += 1
        return [*np.log1p(counts).tolist(), float(np.log1p(100 * sum(counts) / max(1, len(words))))]


def learn_lexicon(labelled: DataFrame, least: int = 8, purity: float = 0.97, most: int = 5000) -> Lexicon:
    """Entries from ``text`` and ``toxic`` that mark abusive documents.

    An entry counts once for each different word that precedes it, so copies of one document do
    not make its words entries. It needs ``least`` such places in abusive documents, and at least
    the share ``purity`` of its places there; the ``most`` frequent entries are kept. A stem matches
    as it is spelled; all words seen with it are entries too, so that they are found misspelled.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 3)
    pairs = labelled.select("toxic", words.alias("w")).select("toxic", F.explode(F.arrays_zip("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("next"))).alias("p"))
    pairs = pairs.select("toxic", F.col("p")["w"].alias("before"), F.col("p")["next"].alias("word")).where("word is not null").distinct()
    forms = F.array(F.concat("word", F.lit(" ")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS])
    places = pairs.select("toxic", "before", F.explode(forms).alias("entry")).where("entry is not null")
    counts = places.groupBy("entry").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count("*").alias("all"))
    chosen = counts.where((F.col("bad") >= least) & (F.col("bad") >= purity * F.col("all"))).orderBy(F.desc("bad"), "entry").limit(most).collect()
    words = {r["entry"][:-1]: r["bad"] for r in chosen if r["entry"][-1] == " "}
    stems: list[str] = []
    for entry, bad in sorted((r["entry"], r["bad"]) for r in chosen if r["entry"][-1] != " "):
        varied = bad > 1.5 * max((n for w, n in words.items() if w.startswith(entry)), default=0)
        if varied and not (stems and entry.startswith(stems[-1])):
            stems.append(entry)
    if stems:
        below = reduce(or_, (F.substring("entry", 1, n).isin([s for s in stems if len(s) == n]) for n in {len(s) for s in stems}))
        inflected = counts.where(F.col("entry").endswith(" ") & (F.col("bad") >= purity * F.col("all")) & below).select("entry").collect()
        words |= {r["entry"][:-1]: 0 for r in inflected}
    return Lexicon(list(words), stems)


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Coefficients, the constant last, by damped Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + decay * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) / len(x) + decay * w)
    return w


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, coefficients: np.ndarray):
        self.lexicon, self.coefficients = lexicon, coefficients

    def scores(self, features: list[list[float]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.column_stack((np.array(features).reshape(-1, 4), np.ones(len(features)))) @ self.coefficients, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> ToxicityModel:
    """A model from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``, on at most ``per_label`` documents of each label.

    The documents are chosen by their ids, so only their texts are moved. Rows without a text or a
    label teach nothing, and repeated rows no more than one. Without abusive documents every score is low.
    """
    docs = docs.where("text is not null").select("doc_id", "text")
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    ids = materialize(rows_per_label(docs.select("doc_id").join(labels, "doc_id"), "toxic", per_label).distinct())
    chosen = materialize(docs.join(send_to_all(ids, KEY_BYTES), "doc_id").dropDuplicates(["doc_id", "toxic"]))
    lexicon = learn_lexicon(chosen)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            features = [matcher.features(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic").cast(pa.int64()), pa.array(features, pa.list_(pa.float64()))], ["toxic", "features"])

    rows = chosen.select("text", "toxic").mapInArrow(measure, "toxic long, features array<double>").toArrow().to_pydict()
    labels = np.array(rows["toxic"], float)
    if not labels.any():
        return ToxicityModel(lexicon, np.array([0, 0, 0, 0, -5.0]))
    return ToxicityModel(lexicon, fit_logistic(np.array(rows["features"]).reshape(-1, 4), labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity``, from 0 to 1, which replaces a column of that name.

    Only ``text`` is read for it; null and empty texts get the score of a text without matches.
    """
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema, StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.lexicon)
        for batch in batches:
            for part in in_slices(batch):
                scores = model.scores([matcher.features(t) for t in part.column("text").to_pylist()])
                yield pa.record_batch([*part.columns, pa.array(scores)], [*part.schema.names, "toxicity"])

    return docs.mapInArrow(score, schema)
