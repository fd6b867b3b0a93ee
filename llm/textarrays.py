"""Byte and word arithmetic on Arrow text columns, without a Python loop over words.

A batch is cut into chunks of whole texts. Within a chunk all texts lie in one byte
array, so numpy handles thousands of short texts, or one long one, per call.
Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


class Chunk(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch, end to end in ``data``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Whole texts in chunks of about ``limit`` bytes; a longer text is a chunk of its own."""
    array = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(array):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(array))
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[name] = have
    return have[:n]


def drop_powers() -> None:
    """Frees the tables that a very long text has made large."""
    for name in [k for k, v in _powers.items() if len(v) > 8 * CHUNK_BYTES]:
        del _powers[name]


class RollingHash:
    """Hashes of any byte range of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, n), out=self.sums[1:])
        self.inverse = _power("down", pow(_BASE, -1, 1 << 64), n + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has so many."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


class Words(NamedTuple):
    start: np.ndarray   #: first byte of each word in the chunk
    end: np.ndarray     #: byte after it
    text: np.ndarray    #: which text of the chunk it belongs to
    bounds: np.ndarray  #: words of text i are bounds[i] to bounds[i + 1]
    code: np.ndarray    #: 64-bit hash of the lower-cased word


def words_of(chunk: Chunk, blank: np.ndarray = BLANK) -> Words:
    """The words of a chunk; ``blank`` marks the bytes that part them."""
    data, offsets = LOWER[chunk.data], chunk.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(start, end, text, bounds, RollingHash(data).ranges(start, end))


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words, repeats included.

    A text with fewer words gives its whole word sequence once; one without words none.
    """
    n = len(words.code)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    counts = np.diff(words.bounds)
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.code[k:k + len(total)]
    whole = words.text[:len(total)] == words.text[size - 1:]
    texts, codes = [words.text[:len(total)][whole]], [mix(total)[whole]]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            first = words.bounds[short]
            code = np.full(len(short), k, np.uint64)
            for j in range(k):
                code = code * np.uint64(0xD6E8FEB86659FD93) + words.code[first + j]
            texts.append(short)
            codes.append(mix(code))
    return np.concatenate(texts), np.concatenate(codes)
