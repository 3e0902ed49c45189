"""Training rows of an iterative learner, in one task or spread over the cluster.

Iterative learners need a global sum of small histograms at every step (a boosting
round or a tree level). A small training set is one task that runs the whole fit. A
larger one is cached in blocks, one a task: each step is then a Spark job that brings
the blocks up to date and sums over them, and only those sums and the choice made from
them leave the executors. The sums are added in the order of the blocks, so a fit can
be repeated. How many tasks share the work does not change the model.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Labelled rows that a fit uses at most. A larger training set is sampled down to about
# this many by a hash of its rows, so that the tasks of a fit hold a bounded share.
TRAINING_ROWS = 12_800_000
ROWS_PER_TASK = 50_000

# Steps after which the changed blocks are cached again, and caches that may build on
# each other before one is made from the first blocks, which keeps the lineage short.
STEPS_PER_CACHE = 8
CACHES_IN_A_ROW = 20


class TaskRows:
    """All training rows in this task, as a numpy array per column."""

    def __init__(self, arrays: dict):
        self.arrays = arrays

    def update(self, step: Callable, *args) -> None:
        """Change the rows' arrays by ``step(arrays, *args)``."""
        step(self.arrays, *args)

    def parts(self, measure: Callable, *args) -> list:
        """``measure(arrays, *args)`` of every block of rows."""
        return [measure(self.arrays, *args)]

    def sum(self, measure: Callable, *args) -> np.ndarray:
        """``measure(arrays, *args)`` summed over all rows."""
        return np.sum(self.parts(measure, *args), axis=0)


def _updated(arrays: dict, steps: list[tuple]) -> dict:
    for step, args in steps:
        step(arrays, *args)
    return arrays


class SpreadRows(TaskRows):
    """Training rows in cached blocks on the executors. Updates wait for the next measure,
    so that both are one job."""

    def __init__(self, blocks: RDD):
        self.first = self.cached = blocks.persist()
        self.steps: list[tuple] = []
        self.done = 0  # steps that the cached blocks have seen
        self.in_a_row = 0

    def update(self, step: Callable, *args) -> None:
        self.steps.append((step, args))

    def parts(self, measure: Callable, *args) -> list:
        before = self.cached
        if len(self.steps) - self.done >= STEPS_PER_CACHE:
            self.in_a_row = (self.in_a_row + 1) % CACHES_IN_A_ROW
            source, steps = (before, self.steps[self.done :]) if self.in_a_row else (self.first, self.steps[:])
            self.cached, self.done = source.map(lambda arrays: _updated(arrays, steps)).persist(), len(self.steps)
        waiting = self.steps[self.done :]
        found = self.cached.map(lambda arrays: measure(_updated(arrays, waiting), *args)).collect()
        if before is not self.cached and before is not self.first:
            before.unpersist()
        return found

    def close(self) -> None:
        self.cached.unpersist()
        self.first.unpersist()


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks of about ROWS_PER_TASK rows, as far as the session can run them at once."""
    slots = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return int(max(1, min(slots, -(-rows // ROWS_PER_TASK))))


def to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Values of a column; an array column gives all its elements in a row."""
    flat = column.combine_chunks()
    return (flat.flatten() if pa.types.is_list(flat.type) else flat).to_numpy(zero_copy_only=False)


def _arrays(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> dict:
    table = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
    return {c: np.array(to_numpy(table[c])) for c in table.column_names}


def bounded(df: DataFrame) -> tuple[DataFrame, int]:
    """The rows that a fit uses and about how many they are. Column ``key`` is a hash of
    the row; beyond TRAINING_ROWS rows it decides which ones are used."""
    rows = df.count()
    if rows > TRAINING_ROWS:
        df = df.where(F.pmod("key", F.lit(1 << 30)) < int(TRAINING_ROWS / rows * (1 << 30)))
    return df, min(rows, TRAINING_ROWS)


def _in_one_task(df: DataFrame, fit: Callable[[dict, TaskRows], dict]) -> dict:
    schema = to_arrow_schema(df.schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = _arrays(batches, schema)
        yield pa.RecordBatch.from_pydict({"model": [json.dumps(fit(arrays, TaskRows(arrays)))]})

    return json.loads(df.repartition(1).mapInArrow(task, "model string").first()["model"])


def run_barrier(df: DataFrame, fit: Callable[[dict, TaskRows], dict]) -> dict:
    """Run ``fit(arrays, rows)`` in one task over the rows of ``df`` that a fit uses."""
    return _in_one_task(bounded(df)[0], fit)


def learn(df: DataFrame, fit: Callable[[TaskRows], dict]) -> dict:
    """What ``fit`` makes of the rows of ``df`` (the model description).

    Few rows are fitted within one task. With more, ``fit`` runs here and each of its
    sums is a job over the cached blocks."""
    df, rows = bounded(df)
    tasks = task_count(df, rows)
    if tasks == 1:
        return _in_one_task(df, lambda _, all_rows: fit(all_rows))
    schema = to_arrow_schema(df.schema)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(_arrays(batches, schema))]})

    blocks = df.repartition(tasks).mapInArrow(block, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))
    spread = SpreadRows(blocks)
    try:
        return fit(spread)
    finally:
        spread.close()
