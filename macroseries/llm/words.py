"""Vectorised scanning of text columns: word positions and 64-bit word hashes.

Texts are scanned as the UTF-8 bytes of an Arrow column, many documents at a
time, so the cost of Python is paid per batch and not per word. White space is
the space and the bytes 0x09 to 0x0D; ``lower`` folds A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes scanned at once; a longer document is scanned alone. Scanning takes some hundred bytes of memory for each.
SLICE_BYTES = 1 << 20
#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes give equal hashes."""
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, size)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, size)[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Slice:
    """Consecutive documents of one column, as bytes.

    ``first`` is the row of the first document; document i covers the bytes
    ``offsets[i]:offsets[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a slice: byte positions, and ``bounds[i]:bounds[i + 1]`` for document i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The documents of a text column in slices of about ``size`` bytes at most; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return split(Slice(0, np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets), size)


def split(part: Slice, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The documents of a slice in smaller ones, whose ``first`` counts from the start of ``part``."""
    offsets, first = part.offsets, 0
    while first < len(part):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(part))
        yield Slice(first, part.data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(part: Slice) -> Words:
    """Runs of bytes that are not white space, within each document."""
    solid = np.zeros(len(part.data) + 2, bool)
    np.logical_not(SPACE[part.data], out=solid[1:-1])
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    borders = part.offsets
    touching = solid[borders] & solid[borders + 1]
    starts[borders[touching]] = True
    ends[borders[touching]] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[0] .. starts[0] + lengths[0] - 1``, then the same for the next, as one array."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
