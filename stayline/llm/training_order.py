"""Token ids of a corpus as sequences of one length, in a shuffled order fixed by a key.

Documents are laid end to end, each closed by an end id, and cut every ``length`` ids.
A keyed Feistel permutation gives every sequence its slot in the training order. Its
domain is a power of four, so a result outside the corpus is permuted again until it
falls inside; the order is thus a true shuffle of all sequences that is never stored
or sorted by random numbers, and the place of any sequence can be computed again.

Slots are split into ranges, one for each shard. A shard is a plain file of records of
equal size: slot ``s`` is record ``s % per_shard`` of shard ``s // per_shard``, so a
reader resumes anywhere by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.storage import Scratch
from stayline.llm.tokens import vocabulary, word_tokens
from stayline.llm.words import mix, text_chunks

LENGTH = 2048
PER_SHARD = 4096
END_ID, PAD_ID = 1, 0
ID_TYPE = "<u2"  # the vocabulary has fewer than 65,536 ids
ROUNDS = 4

SEQUENCES = "task int, number long, n_ids int, doc_ids array<long>, starts array<long>, lengths array<long>, ids binary"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``size - 1`` chosen by ``key``, applied to some of these numbers."""
    half = np.uint64(max(1, -(-int(max(1, size - 1)).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], dtype=np.int64).view(np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def sequence_maker(definition: str, length: int):
    """Sequences of a task's documents; only its last one may be padded."""

    def cut(ids: np.ndarray, parts: np.ndarray, number: int, task: int) -> pa.RecordBatch:
        """Rows from whole sequences of ids. ``parts``: document, ids of it before, number of ids."""
        ends = np.cumsum(parts[2])
        begins = ends - parts[2]
        pieces = (ends - 1) // length - begins // length + 1
        own = np.repeat(np.arange(len(pieces)), pieces)
        row = (begins // length)[own] + np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        a, b = np.maximum(begins[own], row * length), np.minimum(ends[own], (row + 1) * length)
        n = -(-len(ids) // length)
        padded = np.full(n * length, PAD_ID, dtype=ID_TYPE)
        padded[: len(ids)] = ids
        edges = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
        listed = lambda x: pa.ListArray.from_arrays(edges, pa.array(x, pa.int64()))
        doc_ids = pa.array(parts[0][own], pa.int64(), mask=parts[3][own] == 1)
        used = np.minimum(length, len(ids) - np.arange(n) * length)
        return pa.RecordBatch.from_arrays(
            [pa.array([task] * n, pa.int32()), pa.array(np.arange(number, number + n)), pa.array(used, pa.int32()),
             pa.ListArray.from_arrays(edges, doc_ids), listed(parts[1][own] + a - begins[own]), listed(b - a),
             pa.array([x.tobytes() for x in padded.reshape(n, length)], pa.binary())],
            ["task", "number", "n_ids", "doc_ids", "starts", "lengths", "ids"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = word_tokens(definition), TaskContext.get().partitionId(), 0
        ids, parts = np.empty(0, dtype=ID_TYPE), np.empty((4, 0), dtype=np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                runs, n = encode(texts), len(texts)
                first = runs.first + np.arange(n + 1)
                new = np.full(int(first[-1]), END_ID, dtype=ID_TYPE)
                inner = np.ones(len(new), dtype=bool)
                inner[first[1:] - 1] = False
                new[inner] = runs.ids
                docs = batch.column(0).slice(texts.first_row, n)
                added = np.stack([np.asarray(docs.fill_null(0)), np.zeros(n, np.int64), np.diff(first), np.asarray(docs.is_null()).astype(np.int64)])
                ids, parts = np.concatenate([ids, new]), np.concatenate([parts, added], axis=1)
                whole = len(ids) // length * length
                if whole:
                    ends = np.cumsum(parts[2])
                    last = int(np.searchsorted(ends, whole))  # the document that holds the last whole id
                    now, rest = parts[:, : last + 1].copy(), parts[:, last:].copy()
                    taken = whole - (ends[last] - parts[2, last])
                    now[2, last] = taken
                    rest[1, 0] += taken
                    rest[2, 0] -= taken
                    yield cut(ids[:whole], now, number, task)
                    number += whole // length
                    ids, parts = ids[whole:], rest[:, rest[2] > 0]
        if len(ids):
            yield cut(ids, parts, number, task)

    return make


def training_order(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, length: int = LENGTH,
    per_shard: int = PER_SHARD, key: int = 0,
) -> DataFrame:
    """One row per sequence, in training order: ``slot``, ``shard``, ``record``, ``n_ids`` (before
    padding), ``doc_ids`` with the ``starts`` and ``lengths`` of their parts, and ``ids`` as
    little-endian 16-bit numbers, always ``length`` of them.

    Null or empty text is the end id alone; every row is a document, also when ids repeat or are null."""
    scratch = Scratch(docs.sparkSession, "order")
    docs = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    made = scratch.save(docs.mapInArrow(sequence_maker(vocabulary(tokenizer), length), SEQUENCES))
    tasks = made.groupBy("task").agg(F.count("*").alias("n"))
    size = tasks.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task of the job
    offsets = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    @F.pandas_udf("long")
    def slot(number):
        import pandas as pd

        return pd.Series(permute(number.to_numpy(), size, key))

    placed = made.join(F.broadcast(offsets), "task").withColumn("slot", slot(F.col("offset") + F.col("number")))
    ordered = placed.select(
        "slot", F.floor(F.col("slot") / per_shard).alias("shard"), (F.col("slot") % per_shard).cast("int").alias("record"), "n_ids", "doc_ids", "starts",
        "lengths", "ids")
    return ordered.repartitionByRange("shard").sortWithinPartitions("slot")


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard as one file below ``path/shard=N``.

    A record is a sequence's ids and a line break, which Spark's text writer adds to the
    bytes as they are. So any store that Spark writes to can hold the shards."""
    records = ordered.select("shard", "slot", F.col("ids").cast("string").alias("value"))
    records.repartitionByRange("shard").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").text(path)


def read_records(content: bytes, length: int = LENGTH) -> np.ndarray:
    """The ids of a shard's records, one row each."""
    return np.frombuffer(content, dtype=[("ids", ID_TYPE, (length,)), ("end", "u1")])["ids"]
