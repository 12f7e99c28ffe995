"""Words of Arrow text columns as byte spans and 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than ASCII white space, so spans never split a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below n."""
    steps = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class Hasher:
    """Hashes spans of bytes or of hashes; keeps the powers it has computed."""

    def __init__(self, seed: int = 0):
        self.bytes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(seed))
        self.powers = _powers(1 << 10)

    def _spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) + 1 > len(self.powers[0]):
            self.powers = _powers(2 * len(values) + 1)
        up, down = self.powers
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for spans in ascending order; works in blocks, as it takes some forty times their memory."""
        out = np.zeros(len(starts), np.uint64)
        cuts = np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                low = starts[a]
                out[a:b] = self._spans(self.bytes[data[low : ends[b - 1]]], starts[a:b] - low, ends[a:b] - low)
        return out

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash of each run of ``width`` consecutive hashes."""
        n = max(0, len(hashes) - width + 1)
        out = np.empty(n, np.uint64)
        for a in range(0, n, BLOCK):
            b = min(n, a + BLOCK)
            at = np.arange(b - a)
            out[a:b] = self._spans(hashes[a : b + width - 1], at, at + width)
        return out


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


WORD = np.ones(256, bool)
WORD[[9, 10, 11, 12, 13, 32]] = False


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the index of its first word (one more at the end)."""
    word = np.concatenate((WORD[data], [False]))
    before = np.concatenate(([False], word[:-1]))
    before[offsets] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False]))
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def in_slices(batch: pa.RecordBatch | pa.Table, column: str = "text", size: int = 4 << 20, least: int = 0) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive rows of a batch holding about ``size`` bytes of text each, one row at least.

    Each row counts ``least`` bytes more than its text, for work that even a short text takes.
    """
    _, offsets = text_bytes(batch.column(column))
    offsets = offsets + least * np.arange(len(offsets))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
