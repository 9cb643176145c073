"""Vectorised text primitives over Arrow string columns.

The operators of this package look at every byte and every word of a corpus. They read
the UTF-8 buffer of an Arrow column directly and work on it with numpy, so no Python
object is made per word. Text is taken in slices of a few megabytes: memory stays the
same however many rows a batch holds; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Second, independent multiplier, for places where equal hashes are verified.
BASE_2 = 0xD6E8FEB86659FD93 | 1
_POWERS: dict[int, np.ndarray] = {}


@dataclass
class Texts:
    """A slice of texts: their joined bytes, and where each one begins (one entry more than texts)."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        factors = np.full(size, base % (1 << 64), np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(factors)
    return known[:n]


class Hasher:
    """64-bit hashes of any stretches of one sequence, from running sums of its polynomial."""

    def __init__(self, items: np.ndarray, base: int = BASE):
        self.base = base
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum((items.astype(np.uint64) + np.uint64(1)) * powers(base, len(items)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = self.sums[ends] - self.sums[starts]
        return mix(raw * powers(pow(self.base, -1, 1 << 64), len(self.sums))[starts] + (ends - starts).astype(np.uint64))


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without space, tab or line break) and each text's first word."""
    data, starts = texts.data, texts.starts
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    solid = ~SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = solid[0], False
    edge[1:-1] = solid[1:] & ~solid[:-1]
    last = np.empty(len(data) + 1, bool)
    last[0], last[-1] = False, solid[-1]
    last[1:-1] = solid[:-1] & ~solid[1:]
    inner = starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[solid[inner] & solid[inner - 1]]
    edge[cut] = True
    last[cut] = True
    begin = np.flatnonzero(edge)
    return begin, np.flatnonzero(last), np.searchsorted(begin, starts)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def windows_within(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of ``width`` items that stays inside one text, and that text's number.

    ``first`` holds each text's first item and, last, the number of items.
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][owner]
    return begin, owner


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have an equal one before them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = later[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def covered(begin: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``width`` items that starts at one of ``begin``."""
    steps = np.bincount(begin, minlength=n + 1)[: n + 1] - np.bincount(begin + width, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the items of every text, given where each text's items begin."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]
