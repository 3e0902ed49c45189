"""Structured Streaming jobs over chart lines as they land.

Each job reads the landed chart files as a file stream and handles every
micro-batch in ``foreachBatch``. Progress (which files were read) lives in the
stream's checkpoint folder; results live in stored tables next to it. A batch
writes only into places keyed by its own batch id (or into the idempotent panel
upsert), so when a restart replays the last unfinished batch, rewriting its
output changes nothing: no row is lost and none is counted twice. The readable
result is recomputed from the stored partials, so late data simply updates the
affected rows.

The run helpers start a stream with ``availableNow`` (read everything landed so
far, then stop); a long-running deployment starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.scalar import strip_suffix
from stayline.operators.ordered import BLOCK, current_versions, last_rows
from stayline.operators.panel import newest_first
from stayline.plans.incremental import apply_deliveries, read_panel
from stayline.plans.panel import MERGED_PANEL_SQL
from stayline.session import _fs, path_exists, source_key, workspace
from stayline.sources.chart import CHART_ROWS_SCHEMA
from stayline.spec import ICU

BATCH = "batch_id"

ALERT_SCHEMA = "patient_id STRING, folder STRING, first_alert_at TIMESTAMP, first_positive_line INT"
ARRIVAL_SCHEMA = "window_start TIMESTAMP, folder STRING, delivery_id BIGINT, file_name STRING, n_rows BIGINT"


def _partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored partials, with the batch id read from the folder names."""
    return spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(path)


def chart_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Chart lines read as a stream of landed files."""
    return file_stream(spark, path, CHART_ROWS_SCHEMA, files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Rows read as a stream from a landing folder of Parquet files, or from one
    Parquet file (its folder, filtered to that file name)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    p, fs = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = str(p.getParent())
    return reader.parquet(path)


def stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and table folder of one named stream over ``source``: the same
    after a restart and when more files have landed there."""
    return f"{workspace(spark)}/streams/{name}-{source_key(spark, source)}"


def _write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partial (a replayed batch overwrites its own output)."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything landed so far through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Onset alerts -------------------------------------------------------------


def onset_alert_handler(home: str):
    """Per batch: the earliest positive line of every stay in it (partial), and
    the stays alerted for the first time in this batch (emitted once)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        positive = batch.where(F.col("SepsisLabel") == 1).select(
            strip_suffix("file_name").alias("patient_id"), "folder", "received_at", "line_no"
        )
        partial = positive.groupBy("patient_id").agg(
            F.min("folder").alias("folder"),
            F.min("received_at").alias("first_alert_at"),
            F.min("line_no").cast("int").alias("first_positive_line"),
        )
        _write_partial(partial, f"{home}/partials", batch_id)
        done = f"{home}/emitted/{BATCH}={batch_id}"
        if path_exists(spark, f"{done}/_SUCCESS"):
            return
        everything = _partials(spark, f"{home}/partials", ALERT_SCHEMA)
        fresh = everything.where(F.col(BATCH) == batch_id).drop(BATCH)
        earlier = everything.where(F.col(BATCH) < batch_id).select("patient_id")
        fresh.join(earlier, "patient_id", "left_anti").write.mode("overwrite").parquet(done)

    return handle


def onset_alerts(spark: SparkSession, home: str) -> DataFrame:
    """One alert per stay: earliest positive arrival and lowest positive line."""
    return (
        _partials(spark, f"{home}/partials", ALERT_SCHEMA)
        .groupBy("patient_id")
        .agg(
            F.min("folder").alias("folder"),
            F.min("first_alert_at").alias("first_alert_at"),
            F.min("first_positive_line").cast("int").alias("first_positive_line"),
        )
    )


def emitted_alerts(spark: SparkSession, home: str) -> DataFrame:
    """The alerts as emitted, one per stay, tagged with the batch that raised it."""
    return spark.read.schema(f"{ALERT_SCHEMA}, {BATCH} BIGINT").parquet(f"{home}/emitted")


# The alerts as one statement over the whole table, for tests.
ONSET_ALERTS_SQL = """
SELECT CASE WHEN ends_with(file_name, '.psv') THEN left(file_name, length(file_name) - 4) ELSE file_name END
         AS patient_id,
       min(folder) AS folder, min(received_at) AS first_alert_at, min(line_no) AS first_positive_line
FROM chart_rows WHERE SepsisLabel = 1 GROUP BY 1
"""


def stream_onset_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raise one alert per stay when its first positive label lands."""
    src = f"{folder}/chart_rows.parquet"
    home = stream_home(spark, "onset_alerts", src)
    run_available(chart_stream(spark, src), onset_alert_handler(home), f"{home}/checkpoint")
    return onset_alerts(spark, home)


# Arrival counts -----------------------------------------------------------


def delivery_count_handler(home: str):
    """Per batch: rows per (hour window, folder, delivery, file)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            F.window("received_at", "1 hour").start.alias("window_start"), "folder", "delivery_id", "file_name"
        ).agg(F.count(F.lit(1)).alias("n_rows"))
        _write_partial(partial, f"{home}/partials", batch_id)

    return handle


def delivery_counts(spark: SparkSession, home: str) -> DataFrame:
    """Per hour window and folder: distinct deliveries, all rows, distinct files.
    A late chunk lands in its own window's partial, so the window is updated."""
    return (
        _partials(spark, f"{home}/partials", ARRIVAL_SCHEMA)
        .groupBy("window_start", "folder")
        .agg(
            F.count_distinct("delivery_id").alias("n_deliveries"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


# The counts as one statement over the whole table, for tests.
DELIVERY_COUNTS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, folder, count(DISTINCT delivery_id) AS n_deliveries,
       count(*) AS n_rows, count(DISTINCT file_name) AS n_files
FROM chart_rows GROUP BY 1, 2
"""


def stream_delivery_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running hourly counts of landed chunks, rows and files per folder."""
    src = f"{folder}/chart_rows.parquet"
    home = stream_home(spark, "delivery_counts", src)
    run_available(chart_stream(spark, src), delivery_count_handler(home), f"{home}/checkpoint")
    return delivery_counts(spark, home)


# Continuous panel ---------------------------------------------------------


def panel_ingest_handler(store: str):
    """Per batch: upsert its deliveries into the stored panel (idempotent)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(batch, store)

    return handle


# The stored panel equals the merged panel built in one pass.
PANEL_INGEST_SQL = MERGED_PANEL_SQL


def stream_panel_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the merged panel current as chart chunks land; returns the stored panel."""
    src = f"{folder}/chart_rows.parquet"
    home = stream_home(spark, "panel_ingest", src)
    run_available(chart_stream(spark, src), panel_ingest_handler(f"{home}/store"), f"{home}/checkpoint")
    return read_panel(spark, f"{home}/store")


# Live tail mean -------------------------------------------------------------

TAIL_MEASURES = ("HR", "MAP", "Resp")
TAIL_LINES = 10
LINE_SCHEMA = "patient_id STRING, line_no INT"
TAIL_SCHEMA = f"{LINE_SCHEMA}, received_at TIMESTAMP, delivery_id BIGINT, HR DOUBLE, MAP DOUBLE, Resp DOUBLE"


def _tail(lines: DataFrame) -> DataFrame:
    """Each stay's ten highest lines, in their current version."""
    current = current_versions(lines, "patient_id", "line_no", newest_first(), ICU.block_lines)
    return last_rows(current.drop(BLOCK), "patient_id", "line_no", TAIL_LINES)


def tail_mean_handler(home: str):
    """Per batch: the line numbers that landed, and of each stay the ten highest
    lines. A lower line of the batch can never be among the stay's ten highest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(
            strip_suffix("file_name").alias("patient_id"), "line_no", "received_at", "delivery_id",
            *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in TAIL_MEASURES],
        )
        _write_partial(lines.select("patient_id", "line_no").distinct(), f"{home}/lines", batch_id)
        _write_partial(_tail(lines), f"{home}/tails", batch_id)

    return handle


def tail_means(spark: SparkSession, home: str) -> DataFrame:
    """Per stay: current line count, last line and the mean of HR, MAP and Resp over
    the ten highest current lines."""
    counts = _partials(spark, f"{home}/lines", LINE_SCHEMA).select("patient_id", "line_no").distinct()
    counts = counts.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("last_line_no")
    )
    means = _tail(_partials(spark, f"{home}/tails", TAIL_SCHEMA).drop(BATCH)).groupBy("patient_id").agg(
        *[F.avg(c).alias(f"{c}_mean10") for c in TAIL_MEASURES]
    )
    return counts.join(means, "patient_id")


def stream_running_tail_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live ten-hour means of heart rate, mean arterial pressure and respiration."""
    src = f"{folder}/chart_rows.parquet"
    home = stream_home(spark, "running_tail_mean", src)
    run_available(chart_stream(spark, src), tail_mean_handler(home), f"{home}/checkpoint")
    return tail_means(spark, home)


# The tail means as one statement over the whole table, for tests.
RUNNING_TAIL_MEAN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at DESC, delivery_id DESC) AS rn
  FROM chart_rows
), cur AS (
  SELECT CASE WHEN ends_with(file_name, '.psv') THEN left(file_name, length(file_name) - 4) ELSE file_name END
           AS patient_id, line_no,
         CASE WHEN isnan(HR) THEN NULL ELSE HR END AS HR,
         CASE WHEN isnan(MAP) THEN NULL ELSE MAP END AS MAP,
         CASE WHEN isnan(Resp) THEN NULL ELSE Resp END AS Resp,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS back
  FROM ranked WHERE rn = 1
)
SELECT patient_id, count(*) AS n_lines, max(line_no) AS last_line_no,
       avg(HR) FILTER (WHERE back <= 10) AS HR_mean10,
       avg(MAP) FILTER (WHERE back <= 10) AS MAP_mean10,
       avg(Resp) FILTER (WHERE back <= 10) AS Resp_mean10
FROM cur GROUP BY patient_id
"""
