"""Removing passages that stand more than once in a corpus.

Every run of ``width`` words that also starts anywhere else loses its words. Hashing each run would
shuffle a row per word, so runs are found by anchors: shorter windows that start only at positions
whose remainder modulo ``PERIOD`` lies in a difference cover. For any two positions some shift below
the period brings both onto the cover, so equal runs always share an aligned anchor. Only runs
around an anchor seen twice are then extended to full width and compared.

Documents are dealt into blocks of a few megabytes. A block asks about each hash at most twice
however often it occurs, so a passage that a third of the corpus shares costs two entries a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.words import Hasher, text_bytes, word_spans

PERIOD = 21
COVER = [0, 1, 4, 14, 16]  # every remainder modulo 21 is a difference of two of these
BLOCK_BYTES = 2 << 20
RANGE_BYTES = 32 << 20

ASKED = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary())])
ANSWERED = pa.schema([("block", pa.int64()), ("hashes", pa.binary())])
KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


class Block:
    """The words of some documents as hashes."""

    def __init__(self, docs: pa.Table):
        data, offsets = text_bytes(docs.column("text"))
        starts, ends, self.rows = word_spans(data, offsets)
        self.hasher = Hasher(seed=1)
        self.words = self.hasher.spans(data, starts, ends)
        sizes = np.diff(self.rows)
        self.place = np.arange(len(starts)) - np.repeat(self.rows[:-1], sizes)
        self.left = np.repeat(self.rows[1:], sizes) - np.arange(len(starts))

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of ``width`` words inside one document, and their hashes."""
        at = np.flatnonzero(self.left >= width)
        return at, self.hasher.windows(self.words, width)[at]

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = self.runs(width - PERIOD + 1)
        on_cover = np.isin(self.place[at] % PERIOD, COVER)
        return at[on_cover], hashes[on_cover]

    def covered(self, starts: np.ndarray, before: int, after: int) -> np.ndarray:
        """Words from ``before`` words ahead of a start to ``after`` words behind it."""
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, np.maximum(starts - before, starts - self.place[starts]), 1)
        np.add.at(change, starts + after, -1)
        return np.cumsum(change[:-1]) > 0


def _ask(block: int, hashes: np.ndarray, ranges: int) -> pa.Table:
    """One row for each range of hash values; each hash goes in at most twice."""
    hashes = np.sort(hashes)
    hashes = hashes[np.concatenate((np.ones(2, bool), hashes[2:] != hashes[:-2]))[: len(hashes)]]
    cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(ranges))
    rows = [(r, block, hashes[a:b].tobytes()) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, ASKED.types)], schema=ASKED)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _answer(asked: pa.Table) -> pa.Table:
    """For each block, those of its hashes that were entered twice or more over all blocks."""
    sets = [np.frombuffer(h, np.uint64) for h in asked.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(sets))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    found = [np.unique(s[_among(s, shared)]).tobytes() for s in sets]
    return pa.table([asked.column("block"), pa.array(found, pa.binary())], schema=ANSWERED)


def _hashes(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers.column("hashes").to_pylist()), np.uint64))


def _ask_anchors(docs: pa.Table, width: int, ranges: int) -> pa.Table:
    return _ask(docs.column("block")[0].as_py(), Block(docs).anchors(width)[1], ranges)


def _ask_runs(docs: pa.Table, answers: pa.Table, width: int, ranges: int) -> pa.Table:
    if not docs.num_rows or not answers.num_rows:
        return ASKED.empty_table()
    block = Block(docs)
    at, anchors = block.anchors(width)
    near = block.covered(at[_among(anchors, _hashes(answers))], PERIOD - 1, 1)
    at, runs = block.runs(width)
    return _ask(docs.column("block")[0].as_py(), runs[near[at]], ranges)


def _remove(docs: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    block = Block(docs)
    at, runs = block.runs(width)
    gone = block.covered(at[_among(runs, _hashes(answers))], 0, width)
    removed, texts = [], []
    for text, a, b in zip(docs.column("text").to_pylist(), block.rows[:-1], block.rows[1:]):
        words = (text or "").encode().split()
        out = gone[a:b]
        removed.append(int(out.sum()))
        texts.append(b" ".join([w for w, g in zip(words, out.tolist()) if not g] if removed[-1] else words).decode())
    return pa.table([docs.column("doc_id"), pa.array(np.diff(block.rows)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], schema=KEPT)


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Each document without the words of runs of ``width`` words that also start elsewhere.

    Elsewhere may be the same document. Words are split at ASCII white space and kept words are
    joined by one space in ``kept_text``; ``n_words`` and ``n_removed`` count them. All runs are
    judged on the input. A null or empty text has no words and an empty ``kept_text``; repeated
    rows remove each other; columns other than ``doc_id`` and ``text`` are ignored. ``width`` is at
    least ``PERIOD``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranges = size // BLOCK_BYTES + 1, size // RANGE_BYTES + 1
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked, answered = "range long, block long, hashes binary", "block long, hashes binary"

    def answers(questions: DataFrame) -> DataFrame:
        return questions.groupBy("range").applyInArrow(_answer, answered)

    def with_answers(to: DataFrame, function, schema: str) -> DataFrame:
        return docs.groupBy("block").cogroup(to.groupBy("block")).applyInArrow(function, schema)

    anchors = answers(docs.groupBy("block").applyInArrow(lambda d: _ask_anchors(d, width, ranges), asked))
    runs = answers(with_answers(anchors, lambda d, a: _ask_runs(d, a, width, ranges), asked))
    return with_answers(runs, lambda d, a: _remove(d, a, width), "doc_id long, n_words long, n_removed long, kept_text string")


def removal_digests(kept: DataFrame) -> DataFrame:
    """The counts with a checksum in place of the kept text."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
