"""Words of Arrow text columns as 64-bit hashes, computed a whole batch at a time.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r, so multi-byte
characters stay inside words. Null texts have no words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19

_RNG = np.random.default_rng(20240304)
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Everything but ASCII letters and the bytes of non-ASCII characters ends a letter run.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 12)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= 8 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def spans_hash(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of codes[start:end] for every span, independent of where the span lies."""
    power = powers(base, len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[:-1], out=total[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(codes) + 1)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, one after another."""

    hash: np.ndarray    # one 64-bit hash a word
    first: np.ndarray   # index of each text's first word, and the number of words at the end
    start: np.ndarray   # where each word begins and ends in `data`
    end: np.ndarray
    data: np.ndarray    # the texts' bytes
    codes: np.ndarray   # a random 64-bit code for each byte

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, k: int) -> np.ndarray:
        """Index of the first word of each run of k words within one text."""
        left = self.first[1:][self.text_of_word()] - np.arange(len(self.hash))
        return np.flatnonzero(left >= k)

    def window_hash(self, start: np.ndarray, k: int) -> np.ndarray:
        """Hash of the k words from each start."""
        return spans_hash(self.hash, start, start + k, _WORD_BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts in them; null is empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = SPACE) -> Words:
    """Words of a string column; `lower` maps A-Z to a-z before hashing."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[offsets] = True  # a text's first byte never continues the text before it
    start = np.flatnonzero(inside[1:] & (opens | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (opens | ~inside[1:]))
    codes = _BYTE_CODE[data]
    return Words(spans_hash(codes, start, end), np.searchsorted(start, offsets), start, end, data, codes)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about SLICE_BYTES; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return x.view(np.int64)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
