"""Routing of many small numbers between tasks as a few packed rows.

Hashes of words or windows are far too many for a row each. A task packs those
that go to one place (a bucket of hashes, or a block of documents) into one row
of binary columns; Spark shuffles the rows and the receiver works on arrays.

Places are dealt by hash, so their number alone sets the size of a group. Both
numbers follow from the bytes of text, never from a cap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column over all rows."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def places(total_bytes: int, bytes_each: int = BLOCK_BYTES) -> int:
    """How many places share ``total_bytes`` at about ``bytes_each``."""
    return max(1, -(-total_bytes // bytes_each))


def place_of_column(key: Column, n: int) -> Column:
    """The place of a bigint column's value."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def place_of(keys: np.ndarray, n: int) -> np.ndarray:
    """The same place for an array: XXH64 of one 64-bit number with seed 42."""
    p1, p2, p3, p4, p5 = (
        np.uint64(p)
        for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
    )
    turn = lambda x, by: (x << np.uint64(by)) | (x >> np.uint64(64 - by))
    h = (np.uint64(42 + 8) + p5) ^ (turn(keys.astype(np.uint64) * p2, 31) * p1)
    h = turn(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return np.mod((h ^ (h >> np.uint64(32))).view(np.int64), n).astype(np.int32)


def pack(schema: pa.Schema, place: np.ndarray, columns: Sequence[np.ndarray], **fixed) -> pa.RecordBatch:
    """One row per place, holding that place's entries of every column in their order.

    ``schema``: an int32 ``place``, one binary per column, then the ``fixed`` columns.
    """
    order = np.argsort(place, kind="stable")
    place = place[order]
    cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.empty(0, dtype=np.int64)
    edges = np.r_[cuts, len(place)]
    out: list[pa.Array] = [pa.array(place[cuts], pa.int32())]
    for values in columns:
        values = np.ascontiguousarray(values[order])
        size = values.dtype.itemsize
        offsets = pa.py_buffer((edges * size).astype(np.int32).tobytes())
        out.append(pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, pa.py_buffer(values)]))
    out += [pa.array([value] * len(cuts), schema.field(name).type) for name, value in fixed.items()]
    return pa.RecordBatch.from_arrays(out, schema=schema)


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """All entries of a packed column, row after row."""
    chunks: Iterable[pa.Array] = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [np.frombuffer(x, dtype=dtype) for chunk in chunks for x in chunk.to_pylist() if x]
    return np.concatenate(parts) if parts else np.empty(0, dtype=dtype)


def packed_lengths(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Number of entries in each row of a packed column."""
    chunks: Iterable[pa.Array] = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.array([len(x or b"") // np.dtype(dtype).itemsize for c in chunks for x in c.to_pylist()], dtype=np.int64)
