"""Words, lines and their hashes for whole Arrow columns of text, in numpy.

Texts are handled as UTF-8 bytes: the six ASCII white-space characters and the
letters A-Z are single bytes that never occur inside another character, so a
column is split into words by a few array operations and no text is decoded.
Every hash here is a 64-bit multilinear hash: two different spans share one with
a chance below 2**-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_multipliers = np.empty(0, dtype=np.uint64)


def multipliers(n: int) -> np.ndarray:
    """The first ``n`` of an endless, fixed series of pseudo-random odd 64-bit numbers."""
    global _multipliers
    if len(_multipliers) < n:
        size = max(1024, 1 << int(n - 1).bit_length())
        steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _multipliers = mix(steps) | np.uint64(1)
    return _multipliers[:n]


class Texts(NamedTuple):
    """A run of rows: row ``i`` holds ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The rows of a string column, null as empty, in runs of about ``limit`` bytes.

    A longer text is a run of its own, so working memory is bounded by ``limit``
    or the longest text and not by the batch.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def sum_runs(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """``values[start:stop].sum()`` per run, for runs that are sorted and may be empty."""
    if len(values) == 0 or len(starts) == 0:
        return np.zeros(len(starts), dtype=values.dtype)
    total = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=total[1:])
    return total[stops] - total[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are sorted, apart and may be empty."""
    if len(starts) == 0 or len(data) == 0:
        return mix(np.zeros(len(starts), dtype=np.uint64))
    first = int(starts[0])
    end = int(stops[-1])
    reach = np.diff(np.r_[starts, end])  # to the next span's start
    inside = np.arange(first, end) - np.repeat(starts, reach)
    total = np.zeros(end - first + 1, dtype=np.uint64)
    values = multipliers(int(reach.max()) + 1)[inside]
    values *= data[first:end] + np.uint64(1)
    np.cumsum(values, out=total[1:])
    return mix(total[stops - first] - total[starts - first])


class Words(NamedTuple):
    """The words of a run of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray


def split_words(texts: Texts) -> Words:
    """Maximal runs of bytes other than ASCII white space; no word crosses two texts."""
    n = len(texts.data)
    inside = ~IS_SPACE[texts.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, stops, np.searchsorted(starts, texts.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries; entry ``i`` covers ``i`` to ``i + size - 1``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(multipliers(size)):
        total += hashes[k : k + n] * factor
    return mix(total)


def window_owner(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - np.repeat(before - first[:-1], counts), owner
