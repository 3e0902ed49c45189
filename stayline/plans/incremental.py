"""Upsert newly landed chart chunks into a stored merged panel.

The store keeps three Parquet tables under one folder:

* ``lines``: the current version of every (stay, line) seen so far, with its
  ``received_at`` and ``delivery_id`` so later versions can still be ranked;
* ``panel``: the merged, onset-truncated panel built from ``lines``;
* ``applied``: the delivery ids already applied.

``lines`` and ``panel`` are partitioned by a hash bucket of the stay id. A batch
touches only the buckets of the stays it carries: those buckets of ``lines`` are
read back (partition-pruned), merged with the batch, resolved to current
versions and truncated again, and both tables have exactly those partitions
replaced (dynamic partition overwrite). Because a stay is truncated from all its
current lines, rows cut earlier come back when a new line changes the label
sequence.

Lines are compared with the stored ones, not deliveries with the record of applied
ones: a delivery may be spread over several batches, and a batch that was merged
before holds nothing newer and changes nothing. New partitions are staged in full
before any is replaced. When a run stops while replacing them, the next one first
puts the staged partitions in place, so no row is lost or doubled. A store has one
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.operators import panel as P
from stayline.operators.ordered import current_versions, onset_cut
from stayline.session import _fs, is_complete, path_exists, source_key, workspace
from stayline.sources.chart import CHART_ROWS_SCHEMA, PANEL_SCHEMA, normalise_chart, read_chart_rows
from stayline.spec import ICU, PanelSpec

BUCKET = "bucket"

# Hash buckets of the stay id; a batch rewrites only the buckets it touches.
DEFAULT_BUCKETS = 64


def _bucket(entity: str, buckets: int):
    return F.pmod(F.xxhash64(entity), F.lit(buckets)).cast("int")


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def applied_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Delivery ids already merged into the store (empty for a new store)."""
    path = f"{store}/applied"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "delivery_id BIGINT, batch STRING")
    return spark.read.schema("delivery_id BIGINT, batch STRING").parquet(path)


def _newer_lines(batch: DataFrame, stored: DataFrame, spec: PanelSpec) -> DataFrame:
    """The rows of ``batch`` whose line is not stored yet, or only in an older version."""
    version = lambda d: F.struct(d["received_at"], d["delivery_id"])
    stored = stored.select(spec.entity, spec.order, "received_at", "delivery_id")
    superseded = (
        batch[spec.entity].eqNullSafe(stored[spec.entity])
        & batch[spec.order].eqNullSafe(stored[spec.order])
        & (version(stored) >= version(batch))
    )
    return batch.join(stored, superseded, "left_anti")


def _install(spark: SparkSession, store: str, staging: str) -> None:
    """Replace the partitions of ``lines`` and ``panel`` that are staged."""
    for table in ("lines", "panel"):
        _overwrite_partitions(spark.read.parquet(f"{staging}/{table}"), f"{store}/{table}")
    marker, fs = _fs(spark, f"{staging}/installed")
    fs.create(marker).close()


def _finish_interrupted(spark: SparkSession, store: str) -> None:
    """Put in place what an earlier run staged in full but may have installed only in part."""
    root, fs = _fs(spark, store)
    for entry in fs.listStatus(root) if fs.exists(root) else []:
        staging = entry.getPath().toString()
        staged = entry.getPath().getName().startswith("staging-") and is_complete(spark, f"{staging}/panel")
        if staged and not path_exists(spark, f"{staging}/installed"):
            _install(spark, store, staging)


def apply_deliveries(
    rows: DataFrame, store: str, buckets: int = DEFAULT_BUCKETS, spec: PanelSpec = ICU
) -> int:
    """Merge the chart rows of a batch into the store.

    ``rows`` has the chart-line columns. Returns the number of buckets rewritten
    (0 when no line was new or newer than the stored one).
    """
    spark = rows.sparkSession
    _finish_interrupted(spark, store)
    lines_path = f"{store}/lines"
    batch = normalise_chart(rows.select(*CHART_ROWS_SCHEMA.fieldNames())).withColumn(
        BUCKET, _bucket(spec.entity, buckets)
    ).persist()
    try:
        new = batch
        if path_exists(spark, lines_path):
            new = _newer_lines(batch, spark.read.parquet(lines_path), spec)
        touched = sorted(r[0] for r in new.select(BUCKET).distinct().collect())
        if touched:
            merged = batch.where(F.col(BUCKET).isin(touched))
            if path_exists(spark, lines_path):
                stored = spark.read.parquet(lines_path).where(F.col(BUCKET).isin(touched))
                merged = merged.unionByName(stored.select(*batch.columns))

            staging = f"{store}/staging-{uuid.uuid4().hex}"
            current = current_versions(merged, spec.entity, spec.order, P.newest_first(), spec.block_lines)
            current.drop("_block").write.partitionBy(BUCKET).parquet(f"{staging}/lines")
            cut = onset_cut(
                spark.read.parquet(f"{staging}/lines"), spec.entity, spec.order, spec.label, spec.block_lines
            )
            cut.where("keep").select(*P.PANEL_COLUMNS, BUCKET).write.partitionBy(BUCKET).parquet(f"{staging}/panel")
            _install(spark, store, staging)
            src, fs = _fs(spark, staging)
            fs.delete(src, True)  # the staging folder was made above in this call
        seen = applied_deliveries(spark, store).select("delivery_id")
        record = batch.select("delivery_id").distinct().join(seen, "delivery_id", "left_anti")
        record.withColumn("batch", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(f"{store}/applied")
        return len(touched)
    finally:
        batch.unpersist()


def read_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel, with the columns of the merged panel."""
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{store}/panel").select(*P.PANEL_COLUMNS)


def arrival_batches(rows: DataFrame, n_batches: int) -> DataFrame:
    """Tag each row with the batch its delivery lands in: deliveries ordered by
    their first ``received_at``, cut into ``n_batches`` time ranges at approximate
    quantiles of that time (a handful of cut points reach the driver)."""
    first = rows.groupBy("delivery_id").agg(F.min("received_at").alias("_first"))
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = first.select(
        F.percentile_approx(F.col("_first").cast("double"), probs, 10_000).alias("c")
    ).first()["c"] if probs else []
    batch = F.lit(0)
    for c in sorted(set(cuts or [])):
        batch = batch + F.when(F.col("_first").cast("double") > F.lit(c), 1).otherwise(0)
    return rows.join(first.withColumn("arrival_batch", batch).drop("_first"), "delivery_id")


def incremental_panel_merge_job(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Apply the landed deliveries of ``folder`` to a stored panel in received-at
    order, ``n_batches`` batches, and return the stored panel. The store belongs to
    the table's path: a rerun leaves it as it is, and new chunks are added to it."""
    src = f"{folder}/chart_rows.parquet"
    store = f"{workspace(spark)}/stores/incremental_panel-{source_key(spark, src)}"
    rows = arrival_batches(read_chart_rows(spark, src), n_batches)
    for b in range(n_batches):
        apply_deliveries(rows.where(F.col("arrival_batch") == b).drop("arrival_batch"), store)
    return read_panel(spark, store)
