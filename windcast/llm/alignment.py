"""How two tokenizers cut the same texts, and which of their tokens correspond.

Each distinct text is tokenized once by both vocabularies and aligned by byte positions. Both cut a
text into ranges of the same bytes, so every stretch between neighbouring cuts of either one lies in
exactly one token of each: it is the link between these two. Cuts that both have in common close a
group. The links of all texts, weighted by the number of documents that share a text, tell which
token of one vocabulary stands for which of the other; each document is then measured against that.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.lines import send_to_all
from windcast.llm.packing import BYTE_CHARACTERS
from windcast.llm.words import in_slices
from windcast.session import materialize, work_dir

#: Splits a text as byte-level vocabularies do before they merge bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token of either vocabulary reaches across a space that follows anything but white space.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
LONG_TEXT = 1 << 20  # texts from this size on are not used to compare encoders
SLICE_BYTES = 1 << 20
KEPT_WORDS, KEPT_TOKENS = 300_000, 4_000_000
PAIR_BYTES = 64

ALIGNED = "key string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class ByteVocabulary:
    """A byte-level BPE vocabulary kept as a ``tokenizers`` file."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        byte_of = {c: b for b, c in BYTE_CHARACTERS.items()}
        special = {t.content for t in self.plain.get_added_tokens_decoder().values()}
        entries = {w: i for w, i in self.plain.get_vocab(with_added_tokens=True).items() if w not in special}
        ranks = {bytes(byte_of[c] for c in w): i for w, i in entries.items()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.bytes[i] = word
        self.fast = tiktoken.Encoding("ranks", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.fast.encode_ordinary(" " + w) for w in words]

    def encode_plainly(self, text: str) -> list[int]:
        return self.plain.encode(" " + text, add_special_tokens=False).ids


class PieceVocabulary:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.plain = SentencePieceProcessor(model_file=path)
        pieces = [self.plain.id_to_piece(i) for i in range(self.plain.vocab_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{path} has pieces that reach across words")
        single = [BYTE_PIECE.fullmatch(p) if self.plain.is_byte(i) else None for i, p in enumerate(pieces)]
        self.bytes = [bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for m, p in zip(single, pieces)]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.plain.encode(words, num_threads=1)

    def encode_plainly(self, text: str) -> list[int]:
        return self.plain.encode(text)


class Words:
    """Token ids of words, each encoded once while it is remembered."""

    def __init__(self, vocabulary: ByteVocabulary | PieceVocabulary):
        self.vocabulary = vocabulary
        self.sizes = np.array([len(b) for b in vocabulary.bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.at = array("i"), array("q", [0])

    def add(self, words: list[str]) -> list[bool]:
        """Whether the tokens of each word give back its bytes, with a space before it."""
        encoded = self.vocabulary.encode(words)
        for ids in encoded:
            self.ids.extend(ids)
            self.at.append(len(self.ids))
        table = self.vocabulary.bytes
        return [b"".join([table[i] for i in ids]) == b" " + w.encode() for w, ids in zip(words, encoded)]

    def tokens(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``which`` one after another, and the number of tokens up to each word."""
        at = np.frombuffer(self.at, np.int64)
        sizes = at[which + 1] - at[which]
        done = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.frombuffer(self.ids, np.int32) if len(self.ids) else np.zeros(0, np.int32)
        return ids[np.repeat(at[which] - done[:-1], sizes) + np.arange(done[-1])], done


class Aligner:
    """Aligns the tokens of two vocabularies over slices of texts."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.a, self.b = Words(ByteVocabulary(byte_vocabulary)), Words(PieceVocabulary(piece_model))
        # Each id as text with what follows it: more of the same side, the other side, the next group.
        self.written_a = [b"%d%c" % (i, c) for i in range(len(self.a.sizes)) for c in b",|"]
        self.written_b = [b"%d%c" % (i, c) for i in range(len(self.b.sizes)) for c in b",;"]
        self.written = self.written_a + self.written_b
        self.known: dict[str, int] = {}
        self.exact: list[bool] = []
        self.compared = False

    def _compare(self, text: str) -> None:
        """Stop if words encoded one by one differ from the text encoded whole."""
        words = BETWEEN_WORDS.split(text)
        for side in (self.a.vocabulary, self.b.vocabulary):
            if [i for ids in side.encode(words) for i in ids] != side.encode_plainly(text):
                raise ValueError("these vocabularies do not encode words one by one as they encode whole texts")
        self.compared = True

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        """``(n_a, n_b, n_groups, n_links, groups, pairs, times)`` of each text."""
        if not self.compared and (short := next((t for t in texts if 0 < len(t) < LONG_TEXT), None)):
            self._compare(short)
        if len(self.known) > KEPT_WORDS or len(self.a.ids) + len(self.b.ids) > KEPT_TOKENS:
            self.known.clear()
            self.exact.clear()
            self.a.forget()
            self.b.forget()
        words = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        new = list({w for each in words for w in each if w not in self.known})
        self.known.update(zip(new, range(len(self.exact), len(self.exact) + len(new))))
        self.exact += [x and y for x, y in zip(self.a.add(new), self.b.add(new))] if new else []
        numbers = [[self.known[w] for w in each] for each in words]
        good = [bool(n) and all(map(self.exact.__getitem__, n)) for n in numbers]
        which = np.array([i for n, g in zip(numbers, good) if g for i in n], np.int64)
        ends = np.cumsum([len(n) for n, g in zip(numbers, good) if g], dtype=np.int64)
        found = self._align(which, ends)
        return (next(found) if g else (0, 0, 0, 0, b"", np.zeros(0, np.int64), np.zeros(0, np.int64)) for g in good)

    def _align(self, which: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        if not len(which):
            return
        (a, words_a), (b, words_b) = self.a.tokens(which), self.b.tokens(which)
        cuts_a, cuts_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        is_a, is_b = np.zeros((2, cuts_a[-1] + 1), bool)
        is_a[cuts_a], is_b[cuts_b] = True, True
        cuts = np.flatnonzero(is_a | is_b)
        last_a, last_b = is_b[cuts_a], is_a[cuts_b]  # tokens that close a group
        at_a, at_b = is_a[cuts], is_b[cuts]
        links = (a[np.cumsum(at_a) - at_a].astype(np.int64) << 32) | b[np.cumsum(at_b) - at_b]
        # In writing, a group's tokens of one side come before those of the other.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate(([0], ends_b))[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + ends_a[group_b]] = 2 * b + last_b + len(self.written_a)
        stop_a, stop_b = words_a[ends], words_b[ends]
        stop_links = np.searchsorted(cuts, cuts_a[stop_a - 1], "right")
        groups = np.searchsorted(ends_a, stop_a, "right")
        start = np.zeros(4, np.int64)
        for stop in np.column_stack((stop_a, stop_b, groups, stop_links)):
            text = b"".join(map(self.written.__getitem__, order[start[:2].sum() : stop[:2].sum()].tolist()))
            yield *(stop - start).tolist(), text[:-1], *np.unique(links[start[3] : stop[3]], return_counts=True)
            start = stop


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), kind))


def align_texts(texts: DataFrame, byte_vocabulary: str, piece_model: str, digests: bool = False) -> DataFrame:
    """Tokens, groups and links of each row of ``texts (key, text, copies)``, which has no null text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` in ids of both vocabularies, or is the SHA-256 of that
    with ``digests``. ``pairs`` has the linked ids, the first in the upper 32 bits, ``times`` how
    often each pair is linked. Texts that are empty or that either vocabulary doesn't give back
    byte for byte have zeros, an empty ``groups`` and no pairs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary, piece_model)
        for batch in batches:
            for part in in_slices(batch, size=SLICE_BYTES):
                *counts, groups, pairs, times = zip(*aligner(part.column("text").to_pylist()))
                written = [hashlib.sha256(g).hexdigest() if g and digests else g.decode() for g in groups]
                columns = [part.column("key"), part.column("copies"), *(pa.array(c, pa.int64()) for c in counts)]
                columns += [pa.array(written, pa.string()), _lists(pairs, pa.int64()), _lists(times, pa.int32())]
                yield pa.record_batch(columns, ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return texts.select("key", "text", "copies").mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how often two ids are linked, and whether no other pair of the second id is linked more often."""
    each = aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum(F.col("copies") * F.col("link.times")).alias("count"))
    counts = materialize(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.join(counts.groupBy("b").agg(F.max("count").alias("most")), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None, digests: bool = False) -> DataFrame:
    """How both vocabularies cut each document, and how usual its links are in the whole table.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Rows are returned as often as
    they occur. Equal texts are tokenized once, and their links count once for each row. ``n_best``
    counts a document's links whose pair is the most frequent one of its second id, ``count_sum``
    adds up the frequencies of all its links' pairs. Null texts count as empty ones: they have zeros
    and empty ``groups``. The vocabularies are files, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; executors read them under the
    same path.
    """
    byte_vocabulary = byte_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark = docs.sparkSession
    texts = docs.where("text is not null").groupBy("text").agg(F.count("*").alias("copies"))
    path = f"{work_dir(spark, 'alignment')}/texts"
    aligned = align_texts(texts.withColumn("key", F.sha2("text", 256)), byte_vocabulary, piece_model, digests)
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = materialize(count_pairs(aligned))
    links = aligned.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    links = links.join(send_to_all(counts, PAIR_BYTES), "pair")
    usual = links.groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    measured = aligned.drop("copies", "pairs", "times").join(usual, "key", "left")
    rows = docs.select("doc_id", F.sha2("text", 256).alias("key")).join(measured, "key", "left")
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return rows.select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers), F.coalesce("groups", F.lit("")).alias("groups"))
