"""Delivery and data-quality reports over the landed chart lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.scalar import nan_to_null
from stayline.operators.ordering import running_totals
from stayline.session import stored
from stayline.sources.chart import DOUBLE_COLUMNS
from stayline.spec import NUMERIC_COLUMNS


def line_versions(chart: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the current version (latest received_at,
    then larger delivery_id), how many rows and deliveries carried the line, and
    whether any two versions disagree in a value (NULL and NaN both mean missing)."""
    values = [nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in NUMERIC_COLUMNS]
    rows = chart.select("file_name", "line_no", "delivery_id", "received_at", *values)
    differs = [
        F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        for c in NUMERIC_COLUMNS
    ]
    any_differs = differs[0]
    for d in differs[1:]:
        any_differs = any_differs | d
    newest = F.max(F.struct("received_at", "delivery_id"))
    # Grouped as they are, the lines would cross the network twice, for the distinct
    # deliveries, and each time with two extremes per value. Dealt out first, they cross once.
    return (
        rows.repartition("file_name", "line_no").groupBy("file_name", "line_no")
        .agg(
            newest.alias("_newest"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("delivery_id").alias("n_deliveries"),
            any_differs.alias("changed"),
        )
        .select(
            "file_name", "line_no",
            F.col("_newest.delivery_id").alias("delivery_id"),
            F.col("_newest.received_at").alias("received_at"),
            "n_rows", "n_deliveries", "changed",
        )
    )


def directory_entries(manifest: DataFrame) -> DataFrame:
    """Classify each manifest entry: 'stray' when the name does not end in '.psv'
    (exact case), else 'empty' when it has no bytes, else 'stay_file'."""
    kind = (
        F.when(~F.col("file_name").endswith(".psv"), F.lit("stray"))
        .when(F.col("n_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("stay_file"))
    )
    return manifest.select("delivery_id", "folder", "file_name", kind.alias("kind"))


def reconcile_manifest(manifest: DataFrame, chart: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manifest delivery: reported lines against the distinct lines that landed
    in the chart and raw-line tables (a header counts as line 0)."""
    landed = (
        chart.select("delivery_id", "line_no").unionByName(lines.select("delivery_id", "line_no"))
        .distinct()
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("landed_lines"))
    )
    landed_n = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("n_lines").isNull(), F.lit("unreported"))
        .when(F.col("n_lines") == landed_n, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return manifest.join(landed, "delivery_id", "left").select(
        "delivery_id", "folder", "file_name", F.col("n_lines").alias("reported_lines"),
        landed_n.alias("landed_lines"), status.alias("status"),
    )


def delivery_duplicates(chart: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct lines, repeats, and lines that another delivery
    of the same file also carried."""
    per_line = chart.groupBy("delivery_id", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    carriers = per_line.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n_carriers"))
    return (
        per_line.join(carriers, ["file_name", "line_no"])
        .groupBy("delivery_id")
        .agg(
            F.first("file_name").alias("file_name"),
            F.sum("n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("n_carriers") > 1).alias("n_resent_lines"),
        )
        .select("delivery_id", "file_name", "n_rows", "n_lines",
                (F.col("n_rows") - F.col("n_lines")).alias("n_repeats"), "n_resent_lines")
    )


def late_chunks(chart: DataFrame) -> DataFrame:
    """Deliveries that landed after a delivery of a later part of the same file, with
    the number of those and the longest lead among them in whole seconds.

    Of two first lines, the higher one has a 1 at the highest bit where they differ.
    So each chunk joins one group per bit, with the chunks that agree in all higher
    bits, and meets every other chunk of its file in exactly one group on opposite
    sides. There, the later parts that landed before a chunk are a running count in
    order of arrival. The work is a few rows per chunk, however many of them are late,
    and a file's groups are spread over many tasks. Equal first lines or arrival times
    overtake nothing.
    """
    chunks = stored(chart.groupBy("delivery_id").agg(
        F.first("file_name").alias("file_name"),
        F.min("line_no").alias("first_line"),
        F.min("received_at").alias("received_at"),
    ), "chunks")
    files = chunks.groupBy("file_name").agg(F.min("first_line").alias("_lo"), F.max("first_line").alias("_hi")).where("_lo < _hi")
    sides = chunks.join(files, "file_name").withColumn("_bit", F.explode(F.expr("sequence(0, length(bin(_lo ^ _hi)) - 1)"))).select(
        *chunks.columns,
        F.struct("file_name", "_bit", F.expr("shiftright(first_line, _bit + 1)").alias("prefix")).alias("_group"),
        F.expr("shiftright(first_line, _bit) & 1").alias("_later_part"),
    )
    crossed = sides.groupBy("_group").agg(
        F.min(F.when(F.col("_later_part") == 1, F.col("received_at"))).alias("_earliest"),
        F.max(F.when(F.col("_later_part") == 0, F.col("received_at"))).alias("_latest"),
    ).where("_earliest < _latest")
    out_of_order = sides.join(crossed, "_group").where(
        F.when(F.col("_later_part") == 1, F.col("received_at") < F.col("_latest")).otherwise(F.col("received_at") > F.col("_earliest"))
    ).withColumn("_arrival", F.struct("received_at", "_later_part", "delivery_id"))
    counted = running_totals(out_of_order, "_group", "_arrival", "_later_part", "_overtaken_by").where("_later_part = 0")
    lead = F.unix_micros("received_at") - F.unix_micros(F.min("_earliest"))
    return counted.groupBy("delivery_id", "file_name", "first_line", "received_at").agg(
        F.sum("_overtaken_by").alias("overtaken_by"), F.floor(lead / F.lit(1_000_000)).cast("long").alias("max_lead")
    )


def range_checks(chart: DataFrame, catalog_rows: list) -> DataFrame:
    """Per catalog column present in the chart table: rows, NULLs, NaNs and values
    below lo or above hi (inclusive bounds; NULL and NaN are never out of range)."""
    from stayline.sources.chart import DOUBLE_COLUMNS

    present = [(r["name"], r["lo"], r["hi"]) for r in catalog_rows if r["name"] in chart.columns]
    aggs = [F.count(F.lit(1)).alias("n")]
    items = []
    for i, (name, lo, hi) in enumerate(present):
        c = F.col(name)
        is_nan = F.isnan(c) if name in DOUBLE_COLUMNS else F.lit(False)
        valid = c.isNotNull() & ~is_nan
        aggs += [
            F.count_if(c.isNull()).alias(f"z{i}"),
            F.count_if(c.isNotNull() & is_nan).alias(f"nan{i}"),
            F.count_if(valid & (c < F.lit(lo))).alias(f"lo{i}") if lo is not None else F.lit(0).alias(f"lo{i}"),
            F.count_if(valid & (c > F.lit(hi))).alias(f"hi{i}") if hi is not None else F.lit(0).alias(f"hi{i}"),
        ]
        items.append((name, {"n_rows": F.col("n"), "n_null": F.col(f"z{i}"), "n_nan": F.col(f"nan{i}"),
                             "n_below": F.col(f"lo{i}"), "n_above": F.col(f"hi{i}")}))
    from stayline.operators.profile import unpivot_row

    return unpivot_row(chart.agg(*aggs), items).select(
        "column_name", *[F.col(k).cast("long").alias(k) for k in ("n_rows", "n_null", "n_nan", "n_below", "n_above")]
    )


def implausible_rows(chart: DataFrame, catalog_rows: list) -> DataFrame:
    """Chart rows holding any value outside its catalog range, with the offending columns."""
    from stayline.sources.chart import DOUBLE_COLUMNS

    flags = []
    for r in catalog_rows:
        name, lo, hi = r["name"], r["lo"], r["hi"]
        if name not in chart.columns:
            continue
        c = F.col(name)
        valid = c.isNotNull() & (~F.isnan(c) if name in DOUBLE_COLUMNS else F.lit(True))
        out = F.lit(False)
        if lo is not None:
            out = out | (c < F.lit(lo))
        if hi is not None:
            out = out | (c > F.lit(hi))
        flags.append(F.when(valid & out, F.lit(name)))
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return chart.withColumn("implausible_columns", bad).where(F.size("implausible_columns") > 0)
