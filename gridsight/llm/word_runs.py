"""Hashes of the words of many texts at once, and of runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed together up to so many bytes, which keeps the arrays small; a longer text is hashed alone.
BYTES_AT_ONCE = 1 << 20
BASE = 0x9E3779B97F4A7C13
IS_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
VALUES = np.random.default_rng(0).integers(1, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of `BASE` and of its inverse, modulo 2 ** 64."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return powers(BASE), powers(pow(BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of `values`, each times its own power, from which `_between` takes the hash of any run."""
    power, inverse = _powers(1 << max(20, len(values).bit_length()))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)], dtype=np.uint64)]), inverse


def _between(sums: tuple[np.ndarray, np.ndarray], first: np.ndarray, end: np.ndarray) -> np.ndarray:
    total, inverse = sums
    return _mixed((total[end] - total[first]) * inverse[first])


class Words:
    """The words of several texts in a row: `hashes`, and in `bounds` where each text's words begin and the last one's end."""

    def __init__(self, texts: pa.Array) -> None:
        at = np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        # A word also ends where its text does.
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = IS_WORD[data]
        begins, ends = inside.copy(), np.zeros(len(data) + 1, bool)
        begins[1:] &= ~inside[:-1]
        ends[1:] = inside[:-1] & ~inside[1:]
        border = at[(at > 0) & (at < len(data))]
        begins[border] = inside[border]
        ends[border] = inside[border - 1]
        first = np.flatnonzero(begins)
        self.hashes = _between(_sums(VALUES[data]), first, np.flatnonzero(ends))
        self.bounds = np.searchsorted(first, at)
        self._sums = _sums(self.hashes)

    def runs(self, places: np.ndarray, length: int) -> np.ndarray:
        """A hash of the `length` words from each of `places` on."""
        return _between(self._sums, places, places + length).view(np.int64)


def portions(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The rows in portions of about `BYTES_AT_ONCE`, with the words of their texts, which must not be null."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, done + BYTES_AT_ONCE, "right")), start + 1)
            part = batch.slice(start, end - start)
            yield part, Words(part.column(text))
            start = end
