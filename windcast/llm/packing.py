"""Packing documents into fixed-length training sequences, in order and with little padding.

Documents are tokenized, ended by an end-of-text id and laid one after another. Dynamic
programming then chooses where each sequence ends: at the end of a document, at the end of a
sentence for a small penalty, and inside a sentence only where it is long. It minimises padding plus penalties; a monotone queue holds the best start of the last sequence, so
each possible cut costs constant time.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcast.llm.words import Hasher, in_slices, text_bytes, word_spans

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
KEPT_WORDS = 1_000_000
TOKENIZED_BYTES = 1 << 19  # text tokenized at once; the work on it takes some thirty times as much memory
LONG_SENTENCE = 64  # longer stretches of tokens may also be cut after each so many

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CLOSING = b".,;:!?%*#$&"
CODE = np.zeros(256, np.int64)  # closing marks are numbered from 1
CODE[list(CLOSING)] = np.arange(1, len(CLOSING) + 1)
LETTER = np.isin(LOWER, np.arange(97, 123))
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
ONE_PIECE = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")  # letters of western Europe, in lower case
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The character that byte-level vocabularies write for each byte: itself where printable, else one from 256 on.
BYTE_CHARACTERS = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that never joins words across white space.

    Each different word is encoded once. Up to three closing marks are encoded apart from the word
    where it ends in a letter, as the vocabulary's own splitting does.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.hasher = Hasher()
        marks = [b"", *(bytes([c]) for c in CLOSING)]
        self.endings = self._encode([a + b + c for a in marks for b in marks for c in marks])
        self._forget()

    def _forget(self) -> None:
        # Hashes of the words seen, in ascending order, and the place of each one's ids.
        self.known, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.at = array("I"), array("q", [0])
        self._keep(self.endings)

    def _keep(self, encoded: list[list[int]]) -> None:
        for ids in encoded:
            self.ids.extend(ids)
            self.at.append(len(self.ids))

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each hash among the known ones, and whether it is one of them."""
        at = np.searchsorted(self.known, hashes)
        known = at < len(self.known)
        known[known] = self.known[at[known]] == hashes[known]
        return at, known

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each lower-case word; one of letters only needs no splitting."""
        plain = [ONE_PIECE.fullmatch(w) is not None for w in words]
        tokenize = self.tokenizer.model.tokenize
        rest = iter(self.tokenizer.encode_batch([w.decode() for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in tokenize(w.decode("latin-1").translate(BYTE_CHARACTERS))] if p else next(rest).ids for w, p in zip(words, plain)]

    def __call__(self, column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each text its token ids, and the token counts at which its sentences end."""
        data, offsets = text_bytes(column)
        starts, ends, rows = word_spans(data, offsets)
        lower = LOWER[data]
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
        lower[accented] += 32
        core, ending = ends.copy(), np.zeros(len(ends), np.int64)
        for place in (1, len(CLOSING) + 1, (len(CLOSING) + 1) ** 2):
            code = np.where(core > starts, CODE[data[core - 1]], 0)
            ending += code * place
            core -= code > 0
        last = data[core - 1]
        accented = (core - 2 >= starts) & (data[core - 2] == 0xC3) & (last != 0x97) & (last != 0xB7)
        parted = (core > starts) & (LETTER[last] | accented)
        core, ending = np.where(parted, core, ends), np.where(parted, ending, 0)
        which, hashes = pd.factorize(self.hasher.spans(lower, starts, core))
        first = np.zeros(len(hashes), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = np.flatnonzero(~self._look_up(hashes)[1])
        known = np.concatenate((self.known, hashes[new]))
        order = np.argsort(known, kind="stable")
        self.known, self.places = known[order], np.concatenate((self.places, len(self.at) - 1 + np.arange(len(new))))[order]
        raw = lower.tobytes()
        self._keep(self._encode([raw[a:b] for a, b in zip(starts[first[new]].tolist(), core[first[new]].tolist())]))
        slots = np.column_stack((self.places[self._look_up(hashes)[0]][which], ending)).reshape(-1)
        at = np.frombuffer(self.at, np.int64)
        sizes = at[slots + 1] - at[slots]
        done = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.frombuffer(self.ids, np.uint32)[np.repeat(at[slots] - done[:-1], sizes) + np.arange(done[-1])].astype("<u4", copy=False)
        closes, done = SENTENCE_END[data[ends - 1]], done[::2]
        spans = list(zip(rows[:-1].tolist(), rows[1:].tolist()))
        return [ids[done[a] : done[b]] for a, b in spans], [done[a + 1 : b + 1][closes[a:b]] - done[a] for a, b in spans]


def choose_cuts(at: list[int], penalty: list[int], window: int, to_the_end: bool) -> list[int]:
    """Ends of the windows that minimise padding plus penalties over ascending cut positions.

    ``at`` ends with the total length, and no gap between neighbours exceeds ``window``. Padding
    is linear in a window's start, so the best start is the least ``cost + position`` among starts
    within reach. Unless ``to_the_end``, what the last window would hold is left for later text.
    """
    best: deque[tuple[int, int, int]] = deque([(0, 0, -1)])
    come, costs = [], [0]
    for j, (end, extra) in enumerate(zip(at, penalty)):
        while best[0][1] < end - window:
            best.popleft()
        score, _, i = best[0]
        come.append(i)
        score += window + extra  # cost + end, as the padding is window - (end - start)
        while best and best[-1][0] >= score:
            best.pop()
        best.append((score, end, j))
        costs.append(score - end)
    cuts, j = [], len(at) - 1
    if not to_the_end:
        first = bisect_left([0, *at], at[-1] - window)
        j = min(range(first, len(costs)), key=lambda i: (costs[i], -i)) - 1
    while j >= 0:
        cuts.append(at[j])
        j = come[j]
    return cuts[::-1]


def _cut_points(sizes: list[int], sentences: list[np.ndarray], window: int, penalty: int) -> tuple[list[int], list[int]]:
    """Positions where a sequence may end, with their penalties."""
    ends = np.cumsum(sizes)
    inner = np.concatenate([s + end - size for s, end, size in zip(sentences, ends, sizes)])
    at = np.union1d(inner, ends)
    gaps = np.diff(at, prepend=0)
    forced = [np.arange(b - g + LONG_SENTENCE, b, LONG_SENTENCE) for b, g in zip(at[gaps > LONG_SENTENCE], gaps[gaps > LONG_SENTENCE])]
    at = np.union1d(at, np.concatenate([*forced, at[:0]]))
    return at.tolist(), np.where(np.isin(at, ends), 0, penalty).tolist()


def _pack_partition(batches: Iterator[pa.RecordBatch], path: str, window: int, end_id: int, penalty: int) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(path)
    end = np.uint32(end_id)
    sequence = TaskContext.get().partitionId() << 36
    held: list[tuple] = []  # documents, or their rests, that no full sequence holds yet

    def emit(last: bool) -> pa.RecordBatch:
        nonlocal held, sequence
        at, penalties = _cut_points([len(d[2]) for d in held], [d[4] for d in held], window, penalty)
        cuts = choose_cuts(at, penalties, window, last)
        pieces, position, k, filled = [], 0, 0, 0
        rest = []
        for doc_id, start, ids, total, sentences in held:
            done, size = 0, len(ids)
            while done < size and k < len(cuts):
                length = min(size - done, cuts[k] - position)
                pieces.append((doc_id, start + done, length, ids[done : done + length].tobytes(), total, sequence, filled))
                done, position, filled = done + length, position + length, filled + length
                if position == cuts[k]:
                    k, sequence, filled = k + 1, sequence + 1, 0
            if done < size:
                rest.append((doc_id, start + done, ids[done:], total, sentences[sentences > done] - done))
        held = rest
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*pieces)) or [[]] * len(names)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    for batch in batches:
        for rows in in_slices(batch):
            for few in in_slices(rows, size=TOKENIZED_BYTES):
                for doc_id, ids, sentences in zip(few.column("doc_id").to_pylist(), *tokenizer(few.column("text"))):
                    held.append((doc_id, 0, np.append(ids, end), len(ids) + 1, sentences))
            yield emit(last=False)
    if held:
        yield emit(last=True)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 4096, end_id: int = 2, cut_penalty: int = 16) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``window`` tokens, one row per piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each partition is packed in the
    order of its rows, so only the last sequence of a partition can be short. A null or empty text
    is one end-of-text id. Repeated rows are packed as often as they occur, and an empty table
    gives no pieces. ``tokenizer`` is a vocabulary file, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names; executors read it under the same path. ``ids`` holds
    little-endian unsigned 32-bit token ids. ``cut_penalty`` is the padding that is accepted to
    avoid a cut inside a document.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pack_partition(batches, path, window, end_id, cut_penalty), PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
