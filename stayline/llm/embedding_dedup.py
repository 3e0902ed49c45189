"""Links and groups of embeddings with a cosine of at least ``THRESHOLD``.

Exact copies are one vector with a weight. The distinct vectors are dealt to tiles,
and every pair of tiles is a task. It multiplies the vectors quantised to 8-bit
integers, exactly, and knows for each vector how far its quantised form is from
itself. With these two distances every product has a proven range: pairs surely
below the threshold are done, pairs surely above are links, and only those in
between are computed again in double precision. No link is lost or made up.

A task returns for each vector its number of links and one link that ties it to its
group within the task, never the pairs. All tiles meet once, so the work grows with
the square of the number of distinct vectors; no exact method does less where
vectors point everywhere.

Vectors that are null, zero, or hold null or non-finite numbers link with nothing.
Vectors of different length are not compared. Rows without an id share the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.graph import components
from stayline.llm.storage import Scratch

THRESHOLD = 0.9
TILE_BYTES = 4 << 20
NO_ID = -(1 << 63)

EXACT_SLICE = 1024  # products of that many 8-bit numbers sum exactly in 32-bit floats
ROWS, PAIRS = 256, 1 << 16


def vector_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, vector, size): the numbers as bytes, or null where they can't be compared."""
    for batch in batches:
        column = batch.column(1)
        offsets, values = np.asarray(column.offsets), column.values
        numbers = np.asarray(values.cast(pa.float64()).fill_null(np.nan)) if len(values) else np.empty(0)
        present = np.asarray(column.is_valid())
        out = []
        for ok, a, b in zip(present, offsets[:-1], offsets[1:], strict=True):
            x = numbers[a:b]
            # adding 0 turns -0.0 into 0.0, so that equal vectors have equal bytes
            out.append((x + 0.0).tobytes() if ok and b > a and np.isfinite(x).all() and x.any() else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.binary()), pa.array(np.diff(offsets), pa.int32())], ["id", "vector", "size"]
        )


class Quantised:
    """Unit vectors, their 8-bit form ``scale * codes`` and the length of the difference."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        codes = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - codes * self.scale[:, None], axis=1) + 1e-9
        self.codes = codes.astype(np.float32)  # the integer products then run at matrix speed


def tile_links(a: Quantised, b: Quantised, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All linked (row of a, row of b), a few rows of ``a`` at a time."""
    for top in range(0, len(a.unit), ROWS):
        rows = slice(top, top + ROWS)
        product = np.zeros((len(a.unit[rows]), len(b.unit)))
        for k in range(0, a.codes.shape[1], EXACT_SLICE):
            product += a.codes[rows, k : k + EXACT_SLICE] @ b.codes[:, k : k + EXACT_SLICE].T
        product *= a.scale[rows, None]
        product *= b.scale
        # |x.y - x'.y'| <= ex |y'| + |x'| ey + ex ey, and |x'| <= 1 + ex
        widest = a.error[rows, None] + b.error.max() * (1 + 3 * a.error[rows, None])
        i, j = np.nonzero(product >= threshold - widest)
        ex, ey = a.error[top + i], b.error[j]
        near = product[i, j]
        bound = ex + ey + 3 * ex * ey
        link = near - bound >= threshold
        unsure = np.flatnonzero(~link & (near + bound >= threshold))
        for k in range(0, len(unsure), PAIRS):
            part = unsure[k : k + PAIRS]
            link[part] = np.einsum("ij,ij->i", a.unit[top + i[part]], b.unit[j[part]]) >= threshold
        yield top + i[link], j[link]


def tie(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Bring the roots of linked nodes together, in place; a root is the smallest node of its group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, low = i[apart], j[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a[apart], low)
        np.minimum.at(root, b[apart], low)
        while (root[root] != root).any():
            root[:] = root[root]


def tile_comparer(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        ids, weights, tile = (np.asarray(table[c].combine_chunks()) for c in ("rep", "n", "tile"))
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        order = np.lexsort((ids, tile))
        ids, weights, vectors = ids[order], weights[order], vectors[order]
        split = int((tile == low).sum()) if low != high else 0
        all_ = Quantised(vectors)
        part = lambda s: _part(all_, s)
        n, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        if low == high or 0 < split < len(ids):
            a, b = (part(slice(None)),) * 2 if low == high else (part(slice(split)), part(slice(split, None)))
            for i, j in tile_links(a, b, threshold):
                j = j + split
                if low == high:
                    i, j = i[i != j], j[i != j]
                else:
                    n += np.bincount(j, weights[i], len(ids)).astype(np.int64)
                n += np.bincount(i, weights[j], len(ids)).astype(np.int64)
                tie(root, i, j)
        some = n > 0
        return pa.table({"a": ids[some], "b": ids[root[some]], "n": n[some]})

    return compare


def _part(x: Quantised, rows: slice) -> Quantised:
    out = object.__new__(Quantised)
    out.unit, out.scale, out.error, out.codes = x.unit[rows], x.scale[rows], x.error[rows], x.codes[rows]
    return out


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept``."""
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(vector_column))
    rows = scratch.save(rows.mapInArrow(vector_reader, "id long, vector binary, size int"))
    distinct = scratch.save(rows.where("vector is not null").groupBy("vector", "size").agg(F.min("id").alias("rep"), F.count("*").alias("n")))
    tiles = max(1, -(-(distinct.agg(F.sum(F.col("size").cast("long") * 8)).first()[0] or 0) // TILE_BYTES))
    dealt = distinct.withColumn("tile", F.pmod(F.xxhash64("vector"), F.lit(tiles)).cast("int"))
    units = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "rep", "n", "vector")
    found = scratch.save(units.groupBy("size", "low", "high").applyInArrow(tile_comparer(threshold), "a long, b long, n long"))

    groups = components(found.select("a", "b"), scratch)
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    of_vector = distinct.join(counts, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    of_vector = scratch.save(of_vector.select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    result = rows.join(of_vector, "vector", "left")
    component = F.coalesce("component_id", "id")
    real = lambda c: F.when(c != F.lit(NO_ID), c)
    return result.select(
        real(F.col("id")).alias("id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), real(component).alias("component_id"),
        (F.col("id") == component).alias("kept"))
