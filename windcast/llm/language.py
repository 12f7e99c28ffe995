"""Language of documents: first the language family, then the language within it.

Documents are described by the frequencies of their byte n-grams. Linear support vector machines
tell each family from the others, and one machine for each pair of languages inside a family takes
a vote. The machines are fitted on a bounded number of labelled documents of each language;
prediction reads whole texts and sums weights, so it needs no feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.sampling import rows_per_label
from windcast.llm.words import in_slices, mix, text_bytes

BINS = 1 << 12
ORDERS = (1, 2, 3)
#: Languages by ISO 639-1 code; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi ur bn mr ne pa gu",
    "celtic": "ga gd cy br",
}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def gram_bins(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the byte n-grams that end at each byte, one row for each n, and row offsets."""
    data, offsets = text_bytes(column)
    code = LOWER[data].astype(np.uint64)
    bins = np.empty((len(ORDERS), len(data)), np.int16)
    gram = np.zeros(len(data), np.uint64)
    for i, n in enumerate(ORDERS):
        gram[n - 1 :] |= code[: len(data) - n + 1] << np.uint64(8 * (n - 1))
        bins[i] = mix(gram + np.uint64(n << 32)) % np.uint64(BINS)
    return bins, offsets


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch):
            bins, offsets = gram_bins(part.column("text"))
            rows = [np.bincount(bins[:, a:b].reshape(-1), minlength=BINS) / max(1, b - a) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([part.column("lang"), pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())], ["lang", "grams"])


def fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine for labels of 1 and -1.

    Accelerated gradient steps on the squared hinge loss of scaled features; both labels weigh the same.
    """
    mean, scale = x.mean(0), x.std(0) + 1e-4
    z = np.column_stack(((x - mean) / scale / np.sqrt(x.shape[1]), np.ones(len(x))))
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = previous = np.zeros(z.shape[1])
    rate = 1 / (2 * (z**2).sum(1).max() + decay)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        slack = np.maximum(0, 1 - y * (z @ ahead))
        previous, w = w, ahead + rate * (2 * z.T @ (share * y * slack) - decay * ahead)
    weights = w[:-1] / scale / np.sqrt(x.shape[1])
    return weights, w[-1] - mean @ weights


class LanguageModel:
    """Machines for families and for the pairs of languages within each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        self.languages = sorted(set(languages))
        self.families = sorted({family_of.get(code, code) for code in self.languages})
        family = np.array([family_of.get(code, code) for code in languages])
        self.members = [[i for i, code in enumerate(self.languages) if family_of.get(code, code) == f] for f in self.families]
        tasks = [(x, np.where(family == f, 1, -1)) for f in self.families] if len(self.families) > 1 else []
        self.pairs = [pair for members in self.members for pair in combinations(members, 2)]
        for a, b in self.pairs:
            mine = np.isin(languages, [self.languages[a], self.languages[b]])
            tasks.append((x[mine], np.where(languages[mine] == self.languages[a], 1, -1)))
        fitted = [fit_machine(*task) for task in tasks]
        self.weights = np.array([w for w, _ in fitted]).reshape(-1, BINS)
        self.offsets = np.array([b for _, b in fitted])

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language index and score of each text."""
        bins, offsets = gram_bins(column)
        sizes = np.maximum(np.diff(offsets), 1)
        sums = np.empty((len(self.weights), len(column)))
        for i, weights in enumerate(self.weights):
            total = np.concatenate(([0], np.cumsum(sum(weights[b] for b in bins))))
            sums[i] = (total[offsets[1:]] - total[offsets[:-1]]) / sizes + self.offsets[i]
        sure = 1 / (1 + np.exp(-3 * sums))
        split = len(self.weights) - len(self.pairs)
        families = sure[:split] if split else np.ones((1, len(column)))
        votes = np.ones((len(self.languages), len(column)))
        for (a, b), p in zip(self.pairs, sure[split:]):
            votes[a] *= p
            votes[b] *= 1 - p
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        chosen = families.argmax(0)
        for f, members in enumerate(self.members):
            mine = chosen == f
            best[mine] = np.array(members)[votes[members][:, mine].argmax(0)]
            score[mine] = families[f, mine] * votes[members][:, mine].max(0)
        return best, score


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """A model of the languages in ``lang``, from at most ``per_language`` documents of each.

    The documents are those with the least hashed ids. Rows without a language or a text teach
    nothing; None if no row is left.
    """
    labelled = labelled.where("lang is not null and text is not null")
    chosen = rows_per_label(labelled, "lang", per_language).select("lang", "text")
    rows = chosen.mapInArrow(_frequencies, "lang string, grams binary").toArrow()
    if not rows.num_rows:
        return None
    return LanguageModel(np.array([np.frombuffer(g, np.float32) for g in rows.column("grams").to_pylist()]), np.array(rows.column("lang").to_pylist()))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row; only the text is read for it.

    ``und`` with a score of 0 where the text is null or has no letter, and everywhere without a
    model. Scores run from 0 to 1. Repeated rows and further columns do no harm.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                known = np.array(part.column("has_letter").to_pylist(), bool) & (model is not None)
                best, score = model.predict(part.column("text")) if model else (np.zeros(len(known), np.int64), np.zeros(len(known)))
                names = [model.languages[i] if k else "und" for i, k in zip(best, known)]
                yield pa.record_batch([part.column("doc_id"), pa.array(names), pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")
