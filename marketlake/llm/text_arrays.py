"""Texts of an Arrow column as flat byte arrays, for vectorised work in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one vectorised step works on; a longer text is one step.
STEP_BYTES = 1 << 20
# Bytes whose words are hashed together.
HASH_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def is_space(data: np.ndarray) -> np.ndarray:
    """True for bytes that are ASCII white space."""
    return _SPACE[data]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``size`` bytes together, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of a splitmix generator)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return tuple(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and the byte at which each begins.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    space = _SPACE[data]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(~space & before)
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + HASH_BYTES, "right"))
        last = max(last, first + 1)
        begin, stop = starts[first], ends[last - 1]
        up, down = _powers(1 << int(stop - begin).bit_length())
        sums = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(_BYTE_CODES[_LOWER[data[begin:stop]]] * up[: stop - begin], out=sums[1:])
        at, end = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = mixed((sums[end] - sums[at]) * down[at])
        first = last
    return hashes, starts
