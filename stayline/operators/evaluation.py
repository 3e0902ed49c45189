"""Quality of hard 0/1 predictions for the positive class, overall and by slice.

Every report is one grouped aggregation of four confusion counts; metrics are
derived from the counts, 0 when their denominator is 0 and NULL for an empty
slice. Slices that must always appear come from a fixed grid joined to the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.scalar import band_label

METRIC_COLUMNS = ("n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "rmse")


def confusion_counts(label: str = "label", predicted: str = "predicted") -> list[Column]:
    y, p = F.col(label), F.col(predicted)
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def metric_columns() -> list[Column]:
    """Metrics from the counts n, tp, fp, fn, tn (all NULL when n is 0)."""
    n, tp, fp, fn, tn = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n", "tp", "fp", "fn", "tn"))
    empty = n == 0

    def guard(c: Column) -> Column:
        return F.when(~empty, c)

    return [
        n.alias("n"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        guard(_ratio((tp + tn).cast("double"), n)).alias("accuracy"),
        guard(_ratio(tp.cast("double"), tp + fp)).alias("precision"),
        guard(_ratio(tp.cast("double"), tp + fn)).alias("recall"),
        guard(_ratio(2.0 * tp, 2 * tp + fp + fn)).alias("f1"),
        guard(F.sqrt((fp + fn) / n)).alias("rmse"),
    ]


def binary_metrics(scored: DataFrame, by: Sequence[str] = (), label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts and metrics per group of ``by`` (one row overall when empty)."""
    counts = scored.groupBy(*by).agg(*confusion_counts(label, predicted))
    return counts.select(*by, *metric_columns())


def metrics_on_grid(scored: DataFrame, grid: DataFrame, keys: Sequence[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Metrics for every row of ``grid`` (a small table of slice keys), empty slices included."""
    counts = scored.groupBy(*keys).agg(*confusion_counts(label, predicted))
    return F.broadcast(grid).join(counts, list(keys), "left").select(*keys, *metric_columns())


def confusion_cells(scored: DataFrame, sets: Sequence[str], set_col: str = "set", label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts per (set, true label, predicted) over both labels: always 4 cells per set."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(s, t, p) for s in sets for t in (0, 1) for p in (0, 1)], f"{set_col} string, true_label int, predicted int")
    counts = scored.groupBy(F.col(set_col), F.col(label).cast("int").alias("true_label"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return F.broadcast(grid).join(counts, [set_col, "true_label", "predicted"], "left").select(
        set_col, "true_label", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def banded_metrics(scored: DataFrame, value: str, bands, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Metrics per left-closed band of ``value``; rows outside every band are left out."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(b[0],) for b in bands], "band string")
    with_band = scored.withColumn("band", band_label(value, bands)).where(F.col("band").isNotNull())
    return metrics_on_grid(with_band, grid, ["band"], label, predicted)


def slice_f1(scored: DataFrame, slices: dict[str, Sequence[int]], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """n and F1 per (slice column, value), all listed values present. One pass:
    each row is exploded into its (column, value) slices, then grouped once."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(c, int(v)) for c, vs in slices.items() for v in vs], "slice_column string, slice_value int")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("slice_column"), F.col(c).cast("int").alias("slice_value")) for c in slices]))
    exploded = scored.select(label, predicted, cells.alias("_s")).select(label, predicted, "_s.*").where(F.col("slice_value").isNotNull())
    return metrics_on_grid(exploded, grid, ["slice_column", "slice_value"], label, predicted).select(
        "slice_column", "slice_value", "n", "f1"
    )
