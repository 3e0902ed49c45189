"""A filter of fixed size for sets of 64-bit keys, to drop most other rows while reading.

Each key marks one of ``POSITIONS`` bits, chosen by its low bits. Whatever the number
of keys, the filter has 16 MB, so it can go to every task. Some other keys pass it as
well; what passes is matched exactly afterwards.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = 1 << 27
PAGE = 1 << 15  # bits in one bitmap of Spark's bitmap functions


class KeyFilter:
    """Which bits are marked. It travels compressed, as few keys mark few bits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)

    def __setstate__(self, packed: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys may belong to the set; all that do are among them."""
        position = keys.view(np.int64) & (POSITIONS - 1)
        return (self.bits[position >> 3] >> (position & 7).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame, key: Column) -> KeyFilter:
    """The filter of all non-null values of ``key``, a bigint; Spark's tasks build its pages."""
    position = key.bitwiseAND(POSITIONS - 1)
    pages = keys.where(key.isNotNull()).groupBy(F.shiftright(position, 15).alias("page")).agg(
        F.bitmap_construct_agg(position.bitwiseAND(PAGE - 1)).alias("bits"))
    bits = np.zeros(POSITIONS // 8, dtype=np.uint8)
    for page, found in pages.toLocalIterator():  # at most POSITIONS / PAGE rows
        bits[page * PAGE // 8 : (page + 1) * PAGE // 8] = np.frombuffer(found, dtype=np.uint8)
    return KeyFilter(bits)
