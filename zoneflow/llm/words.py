"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers with numpy.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Every operator on words shares this splitter,
so texts are never turned into Python strings word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20_24).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_BYTE_VALUES = _BYTE_VALUES[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    table = _powers.get(name)
    if table is None or len(table) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[name] = np.multiply.accumulate(factors)
    return table


@dataclass
class Words:
    """The words of consecutive texts: text i holds words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (from 0) and UTF-8 bytes of a string array; null is empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return at - at[0], raw


def word_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends in the byte buffer."""
    solid = ~_SPACE[data]
    n = len(data)
    before = np.zeros(n, bool)
    before[1:] = solid[:-1]
    after = np.zeros(n, bool)
    after[:-1] = solid[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    before[inner] = False
    after[inner - 1] = False
    return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1


class RangeHasher:
    """64-bit hashes of any byte ranges of a buffer, from one running sum."""

    def __init__(self, data: np.ndarray, lower: bool):
        n = len(data)
        values = (_LOWER_BYTE_VALUES if lower else _BYTE_VALUES)[data]
        values *= _power_table("up", _BASE, n)[:n]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        self.down = _power_table("down", _BASE_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    return RangeHasher(data, lower)(starts, ends)


def split_words(offsets: np.ndarray, data: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts in a byte buffer, A-Z lower-cased before hashing if ``lower``."""
    starts, ends = word_bounds(offsets, data)
    return Words(hash_ranges(data, starts, ends, lower), np.searchsorted(starts, offsets), starts, ends, data)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes, one whole text at least."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to
        at = to


def word_blocks(texts: pa.Array, lower: bool = True, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(from, to, words) for consecutive ranges of the texts."""
    offsets, data = string_buffers(texts)
    for a, b in blocks(offsets, limit):
        yield a, b, split_words(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]], lower)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and where each text's begin.

    A text with fewer words, but one at least, has its whole sequence as one shingle.
    """
    counts = words.counts
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(number, out=first[1:])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], number)
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    short = np.repeat(counts < size, number)
    for k in range(size):
        part = padded[at + k]
        if short.any():
            part = np.where(short & (np.repeat(counts, number) <= k), np.uint64(0), part)
        out = out * _BASE + part
    return mix(out), first
