"""Groups of documents whose 64-bit similarity fingerprints differ in few bits.

A fingerprint has a bit set where most hashes of a text's three-word shingles have it set, so texts
that share most shingles differ in few bits. Close fingerprints are found in BK-trees, whose children
are keyed by their distance to the parent: a search follows only edges whose key lies within the
radius of its own distance to the node.

One tree over a whole corpus would neither fit a task nor prune well. Fingerprints are therefore cut
into parts; two that differ in ``radius`` bits agree in all parts but ``radius``, so trees are built
for the values of every choice of the other parts. A tree holds ``TREE_SIZE`` fingerprints at most:
where more agree, each tree is sent to all members, shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcast.llm.components import connect
from windcast.llm.words import in_slices
from windcast.session import materialize

SHINGLE = 3
SEED = 42
TREE_SIZE = 2048
TASK_SIZE = 20_000  # fingerprints in the trees of one task
SLICE_BYTES = 1 << 20


def fingerprint(text: str | None) -> int:
    """The bits set in more than half of the shingles' hashes; zero for a text without words."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(SHINGLE)))] or ([b" ".join(words)] if words else [])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")


class Tree:
    """A BK-tree over integers by the number of differing bits."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node = 0 if self.values else None
        while node is not None:
            distance = (value ^ self.values[node]).bit_count()
            parent, node = node, self.children[node].get(distance)
        if self.values:
            self.children[parent][distance] = len(self.values)
        self.values.append(value)
        self.children.append({})

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Numbers of the values that differ in ``radius`` bits at most, in order of insertion from 0."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                yield node
            children = self.children[node]
            if children:
                open_nodes += [child for key, child in children.items() if distance - radius <= key <= distance + radius]


def spanning_links(left: list[int], right: list[int] | None, radius: int) -> list[tuple[int, int]]:
    """Links that connect what close values connect, one fewer than values at most.

    Values of ``left`` are compared with each other or, if given, with those of ``right``.
    """
    values = left + (right or [])
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree, links = Tree(), []
    for i, value in enumerate(values):
        if right is None or i >= len(left):
            for j in tree.near(value, radius):
                a, b = find(i), find(j)
                if a != b:
                    root[a] = b
                    links.append((value, values[j]))
        if right is None or i < len(left):
            tree.add(value)
    return links


def _link(members: pa.Table, radius: int) -> pa.Table:
    """Links within each ``(key, one, two)`` of one task."""
    order = members.sort_by([("key", "ascending"), ("one", "ascending"), ("two", "ascending"), ("mine", "ascending"), ("value", "ascending")])
    key, one, two, mine, value = (order.column(c).to_numpy() for c in ("key", "one", "two", "mine", "value"))
    new = np.flatnonzero((key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
    links = []
    for a, b in zip([0, *new.tolist()], [*new.tolist(), len(key)]):
        values = value[a:b].view(np.uint64).tolist()
        cut = int(np.searchsorted(mine[a:b], one[a], "right")) if one[a] < two[a] else len(values)
        links += spanning_links(values[:cut], values[cut:] if one[a] < two[a] else None, radius)
    return pa.table(np.array(links, np.uint64).reshape(-1, 2).view(np.int64).T.tolist(), schema=pa.schema([("high", pa.int64()), ("low", pa.int64())]))


def agreeing_parts(value: str, radius: int) -> list[Column]:
    """Hashes of the value's bits in every choice of all its parts but ``radius``."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts[:-1], cuts[1:])]
    chosen = [sum(some) for some in combinations(masks, parts - radius)]
    return [F.xxhash64(F.lit(i), F.col(value).bitwiseAND(m - (1 << 64) if m >> 63 else m)) for i, m in enumerate(chosen)]


def link_fingerprints(values: DataFrame, radius: int = 2) -> DataFrame:
    """``(high, low)``: links between the distinct numbers of ``values (value)`` that connect all that close ones connect."""
    keyed = values.select("value", F.explode(F.array(*agreeing_parts("value", radius))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(keyed.join(sizes, "key"))
    dealt = members.withColumn("shards", F.ceil(F.col("n") / TREE_SIZE).cast("int")).withColumn("mine", F.pmod(F.xxhash64("value"), "shards").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    dealt = dealt.withColumns({"one": F.least("mine", "other"), "two": F.greatest("mine", "other")})
    tasks = members.count() // TASK_SIZE + 1
    # Trees of small groups share a task; two shards that are compared have one to themselves.
    task = F.when(F.col("shards") == 1, F.pmod("key", F.lit(tasks))).otherwise(F.xxhash64("key", "one", "two"))
    return dealt.groupBy(task.alias("task")).applyInArrow(lambda members: _link(members.select(["key", "one", "two", "mine", "value"]), radius), "high long, low long")


def group_by_fingerprint(docs: DataFrame, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Words are runs of anything but ASCII white space, with A to Z in lower case; a text of fewer than
    three is one shingle. Documents are linked when their fingerprints differ in ``radius`` bits at
    most, and ``component_id`` is the least ``doc_id`` that links lead to. Null texts and texts
    without words have the fingerprint zero and are linked like any other. ``fingerprint`` is written
    in 16 hexadecimal digits. Repeated rows give repeated rows; columns other than ``doc_id`` and
    ``text`` are ignored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, size=SLICE_BYTES):
                values = np.array([fingerprint(t) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.record_batch([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "value"])

    signed = materialize(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, value long"))
    least = materialize(signed.groupBy("value").agg(F.min("doc_id").alias("least")))
    roots = connect(link_fingerprints(least.select("value"), radius)).toDF("value", "root")
    rooted = least.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("value", "component_id")
    return signed.join(named, "value").select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
