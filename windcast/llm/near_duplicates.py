"""Groups of near-duplicate documents by weighted minwise hashing.

A document is the multiset of its five-word shingles. Each shingle owns a region as wide as its
count, into which hashed darts fall at random times; the same shingle gets the same darts in every
document. Each dart belongs to one coordinate, and the earliest dart of a coordinate is its
signature. Documents with few words throw many darts per shingle, long ones few, so a signature
costs about as much as reading the text. Two documents agree in a coordinate with a probability
equal to their weighted Jaccard similarity.

Coordinates are joined in bands, and texts that share a band bucket are compared by exact similarity.
Members are first compared with the one that meets most others over all its buckets, which is the
common original where there is one. Buckets whose members are then still in several groups are
compared all with all, block against block, so no pair that shares a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.components import connect
from windcast.llm.words import Hasher, in_slices, mix, text_bytes, word_spans
from windcast.session import materialize

SHINGLE = 5
BANDS, ROWS = 24, 4  # two documents at similarity 0.8 share no band once in 300,000 pairs
SLICE_BYTES = 1 << 20  # text whose shingles are in memory at once
DART_BYTES = 2048  # what a text counts besides its length, as it throws some 900 darts however short it is
BLOCK_BYTES = 2 << 20  # text on each side of a comparison of blocks
LEAST_BYTES = 4096  # what a short text counts at least, as it has a row in the table of similarities too
FREQUENT = 32  # texts that have a shingle from which it is counted by matrix products


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a text of fewer words, but not none, is one shingle."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    hasher = Hasher(seed=2)
    words = hasher.spans(data, starts, ends)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    hashes = hasher.windows(words, SHINGLE)
    inside = row[: len(hashes)] == row[SHINGLE - 1 :]
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < SHINGLE))
    whole = np.array([hasher.windows(words[rows[i] : rows[i + 1]], rows[i + 1] - rows[i])[0] for i in short], np.uint64)
    return np.concatenate((row[: len(hashes)][inside], short)), np.concatenate((hashes[inside], whole))


def _counted(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes with the repeats of a hash in a row told apart by their number."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])))[: len(row)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
    return row, mix(hashes + (np.arange(len(row)) - first).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def signatures(row: np.ndarray, cells: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Earliest dart of each coordinate for rows that have cells; others stay zero.

    Darts hit a cell, a unit of weight, in a Poisson process; a row watches until a time by which
    all coordinates most likely have a dart, and twice as long if one has none.
    """
    out = np.zeros((n_rows, size), np.uint64)
    weight = np.bincount(row, minlength=n_rows)
    until = size * (np.log(size) + 5) / np.maximum(weight, 1)
    left = weight > 0
    while left.any():
        mine = left[row]
        at, state = row[mine], cells[mine]
        time = np.zeros(len(at))
        hits = []
        while len(at):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            seen = time <= until[at]
            at, state, time = at[seen], state[seen], time[seen]
            hits.append((at * size + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64), time, state))
        slot, time, dart = (np.concatenate(x) for x in zip(*hits))
        order = np.lexsort((time, slot))
        slot, first = np.unique(slot[order], return_index=True)
        full = np.bincount(slot // size, minlength=n_rows) == size
        done = full[slot // size]
        out.reshape(-1)[slot[done]] = dart[order][first][done]
        left &= ~full
        until = until * 2
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, size=SLICE_BYTES, least=DART_BYTES):
            row, cells = _counted(*shingles(part.column("text")))
            found = signatures(row, cells, part.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = np.zeros(found.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                keys = mix(keys * np.uint64(3) + found[:, :, i])
            empty = ~np.isin(np.arange(part.num_rows), row)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            bands = pa.array([[] if e else b for b, e in zip(bands.to_pylist(), empty)], pa.list_(pa.int64())) if empty.any() else bands
            sizes = pa.array(np.diff(text_bytes(part.column("text"))[1]))
            weights = pa.array(np.bincount(row, minlength=part.num_rows))
            yield pa.record_batch([part.column("doc_id"), part.column("content"), sizes, weights, bands], ["doc_id", "content", "size", "weight", "bands"])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    (row_a, a), (row_b, b) = _counted(*shingles(left)), _counted(*shingles(right))
    n = len(left)
    tag = lambda row, cells: cells ^ mix(row.astype(np.uint64) + np.uint64(1))
    both = np.bincount(row_a[np.isin(tag(row_a, a), tag(row_b, b))], minlength=n)
    return both / np.maximum(np.bincount(row_a, minlength=n) + np.bincount(row_b, minlength=n) - both, 1)


def _similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, size=SLICE_BYTES):
            keep = similarity(part.column("text"), part.column("other_text")) >= threshold
            yield part.select(["high", "low"]).filter(pa.array(keep))


def close_texts(texts: pa.Array, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect all texts which similar pairs connect, one fewer than texts at most."""
    n = len(texts)
    row, cells = _counted(*shingles(texts))
    weight = np.bincount(row, minlength=n).astype(np.float32)
    order = np.lexsort((row, cells))
    row, cells = row[order], cells[order]
    _, number, count = np.unique(cells, return_inverse=True, return_counts=True)
    both = np.zeros((n, n), np.float32)
    rare = (count[number] > 1) & (count[number] < FREQUENT)
    at, cell = row[rare], number[rare]
    for step in range(1, FREQUENT - 1):
        same = np.flatnonzero(cell[step:] == cell[:-step])
        np.add.at(both, (at[same], at[same + step]), 1)
    both += both.T
    often = count[number] >= FREQUENT
    at, cell = row[often], np.unique(number[often], return_inverse=True)[1]
    for low in range(0, cell[-1] + 1 if len(cell) else 0, 1024):
        a, b = np.searchsorted(cell, [low, low + 1024])
        has = np.zeros((n, 1024), np.float32)
        has[at[a:b], cell[a:b] - low] = 1
        both += has @ has.T
    links, left = [], np.ones(n, bool)
    for start in range(n):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            i = reached.pop()
            others = np.flatnonzero(left)
            shared = both[i, others].astype(np.float64)
            new = others[shared / np.maximum(weight[i] + weight[others] - shared, 1) >= threshold].tolist()
            left[new] = False
            reached += new
            links += [(i, j) for j in new]
    return links


def _link_block(texts: pa.Table, threshold: float) -> pa.Table:
    content = texts.column("content").to_numpy()
    links = np.array(close_texts(texts.column("text"), threshold), np.int64).reshape(-1, 2)
    return pa.table([content[links].max(axis=1), content[links].min(axis=1)], ["high", "low"])


def _in_blocks(members: DataFrame) -> DataFrame:
    """``(band, one, two, content)``: each bucket cut into blocks, with a group for every two of them.

    A text stands in one group for each block of its bucket, so groups stay small in any bucket.
    """
    blocks = F.ceil(F.sum(F.greatest("size", F.lit(LEAST_BYTES))) / BLOCK_BYTES).cast("int")
    dealt = members.join(members.groupBy("band").agg(blocks.alias("blocks")), "band")
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("content", "band"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("band", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "content")


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, group_id)`` for each row of ``docs``; the group is named by its least ``doc_id``.

    Documents are linked when the weighted Jaccard similarity of their five-word shingles reaches
    ``threshold``, and linked documents share a group. Equal texts are compared once. A text without
    words, or null, is like no other and keeps its own ``doc_id``. Repeated rows give repeated rows;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    signed = materialize(docs.mapInArrow(_sign, "doc_id long, content long, size long, weight long, bands array<long>"))
    texts = signed.where(F.size("bands") > 0).groupBy("content").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "weight", "bands")))
    banded = texts.select("content", "size", F.explode("bands").alias("band"))
    shared = materialize(banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    met = shared.join(shared.groupBy("content").agg(F.sum("n").alias("met")), "content")
    ends = met.groupBy("band").agg(F.max_by("content", F.struct("met", "content")).alias("first"), F.min_by("content", F.struct("met", "content")).alias("last"))
    pairs = (
        shared.join(ends, "band")
        .select("content", F.explode(F.when(F.col("n") == 3, F.array("first", "last")).otherwise(F.array("first"))).alias("end"))
        .select(F.greatest("content", "end").alias("high"), F.least("content", "end").alias("low"))
        .where("high > low")
        .distinct()
    )
    # Texts share no more shingles than the smaller one has, so their numbers alone rule out most pairs.
    weights = texts.select("content", "weight")
    pairs = pairs.join(weights.toDF("high", "weight"), "high").join(weights.toDF("low", "other_weight"), "low")
    pairs = materialize(pairs.where(F.least("weight", "other_weight") / F.greatest("weight", "other_weight") >= threshold).select("high", "low"))

    def shown(asked: DataFrame) -> DataFrame:
        """``(content, text)`` of the asked contents, each once."""
        ids = texts.join(asked.distinct(), "content").select("content", "doc_id")
        return docs.join(ids, ["content", "doc_id"]).dropDuplicates(["content"]).select("content", "text")

    compared = shown(pairs.select(F.explode(F.array("high", "low")).alias("content")))
    sides = pairs.join(compared.toDF("high", "text"), "high").join(compared.toDF("low", "other_text"), "low")
    links = connect(sides.mapInArrow(lambda batches: _similar(batches, threshold), "high long, low long"))
    members = shared.where("n > 3").join(links.toDF("content", "root"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    apart = members.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("band")
    members = materialize(members.join(apart, "band").select("band", "content", "size"))
    blocks = _in_blocks(members).join(shown(members.select("content")), "content")
    more = materialize(blocks.groupBy("band", "one", "two").applyInArrow(lambda texts: _link_block(texts, threshold), "high long, low long"))
    links = connect(links.union(more)) if more.take(1) else links
    roots = signed.select("doc_id", "content", (F.size("bands") > 0).alias("has_words")).join(links.toDF("content", "root"), "content", "left")
    roots = roots.withColumn("root", F.coalesce("root", "content"))
    least = roots.where("has_words").groupBy("root").agg(F.min("doc_id").alias("least"))
    return roots.join(least, "root", "left").select("doc_id", F.when(F.col("has_words"), F.col("least")).otherwise(F.col("doc_id")).alias("group_id"))


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document that names each group, all columns kept; a repeated row stays once."""
    names = groups.where("doc_id = group_id or doc_id is null").select("doc_id").distinct()
    return docs.join(names, docs["doc_id"].eqNullSafe(names["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
