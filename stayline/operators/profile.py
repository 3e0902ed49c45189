"""Column profiles of a panel: one aggregation pass per report, reshaped long.

Each report is a single ``agg`` over all columns at once (so the scan count does
not grow with the number of columns; exact quartiles take a pass of their own), followed by an ``explode`` of an array of
structs that turns the one wide row into one row per column.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.operators.ordering import running_totals


def unpivot_row(wide: DataFrame, items: Sequence[tuple[str, dict[str, Column]]], key: str = "column_name") -> DataFrame:
    """Turn one wide row into one row per item. ``items`` pairs a key value with
    the output columns (expressions over ``wide``) for that row."""
    structs = [F.struct(F.lit(name).alias(key), *[e.alias(k) for k, e in cols.items()]) for name, cols in items]
    fields = list(items[0][1].keys())
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select(
        F.col(f"_r.{key}").alias(key), *[F.col(f"_r.{f}").alias(f) for f in fields]
    )


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact quartiles per column, interpolated linearly between neighbouring values.

    Equal values are counted first; running totals of the counts then tell which
    value holds a wanted rank, so no task needs all the values of a column.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_v")).select("_v.*")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = running_totals(counts, "column_name", "value", "n")
    sizes = totals.groupBy("column_name").agg(F.max("total").alias("size"))  # one row per column
    ranked = totals.join(F.broadcast(sizes), "column_name")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("total") - F.col("n")) & (rank < F.col("total")), F.col("value")))

    place = {name: (F.col("size") - 1) * F.lit(q) for name, q in QUARTILES.items()}
    found = ranked.groupBy("column_name", "size").agg(
        *[at(F.floor(p)).alias(f"{name}_lo") for name, p in place.items()],
        *[at(F.ceil(p)).alias(f"{name}_hi") for name, p in place.items()],
    )
    lo, hi = (lambda name: F.col(f"{name}_lo")), (lambda name: F.col(f"{name}_hi"))
    return found.select("column_name", *[
        F.when(lo(name) == hi(name), lo(name))
        .otherwise((F.ceil(p) - p) * lo(name) + (p - F.floor(p)) * hi(name)).alias(name)
        for name, p in place.items()
    ])


def describe(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact linear-interpolated quartiles and max of
    numeric columns; count, distinct values, most frequent value (ties to the
    smallest) and its frequency of text columns."""
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).cast("double").alias(f"lo{i}"),
            F.max(c).cast("double").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    null_d, null_l, null_s = F.lit(None).cast("double"), F.lit(None).cast("long"), F.lit(None).cast("string")
    items = [
        (
            c,
            {
                "count": F.col(f"c{i}").cast("long"),
                "mean": F.col(f"m{i}"),
                "std": F.col(f"s{i}"),
                "min": F.col(f"lo{i}"),
                "p25": null_d,
                "p50": null_d,
                "p75": null_d,
                "max": F.col(f"hi{i}"),
                "unique": null_l,
                "top": null_s,
                "freq": null_l,
            },
        )
        for i, c in enumerate(numeric)
    ]
    out = unpivot_row(wide, items)
    out = out.drop(*QUARTILES).join(quartiles(df, numeric), "column_name", "left").select(*out.columns)
    for c in text:
        out = out.unionByName(describe_text(df, c))
    return out


def describe_text(df: DataFrame, c: str) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and its
    frequency of one column: a grouped count, then one aggregate over the groups."""
    freq = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.struct((-F.col("n")).alias("neg_n"), F.col(c).alias("value"))
    null_d = F.lit(None).cast("double")
    return freq.agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col(c), rank_key).alias("top"),
        F.max("n").alias("freq"),
    ).select(
        F.lit(c).alias("column_name"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        null_d.alias("mean"), null_d.alias("std"), null_d.alias("min"),
        null_d.alias("p25"), null_d.alias("p50"), null_d.alias("p75"), null_d.alias("max"),
        F.col("unique").cast("long").alias("unique"),
        F.col("top").cast("string").alias("top"),
        F.col("freq").cast("long").alias("freq"),
    )


def _pair_moments(columns: Sequence[str]):
    """mapInPandas body: per partition, for every ordered pair (x, y) of columns,
    the count, means, centred sums of squares and cross products, and extremes of
    x and y over the rows where both are present."""
    k = len(columns)

    def run(batches):
        shift = None
        acc = None
        for pdf in batches:
            X = pdf[list(columns)].to_numpy(dtype=np.float64, na_value=np.nan)
            if X.shape[0] == 0:
                continue
            M = ~np.isnan(X)
            if shift is None:
                # a per-partition shift keeps the raw sums small (less cancellation)
                with np.errstate(invalid="ignore"):
                    shift = np.nan_to_num(np.nanmean(np.where(M, X, np.nan), axis=0)) if M.any() else np.zeros(k)
                acc = {n: np.zeros((k, k)) for n in ("n", "sx", "sxx", "sxy")}
                acc["lo"] = np.full((k, k), np.inf)
                acc["hi"] = np.full((k, k), -np.inf)
            Mf = M.astype(np.float64)
            X0 = np.where(M, X - shift, 0.0)
            acc["n"] += Mf.T @ Mf
            acc["sx"] += X0.T @ Mf  # [i, j]: sum of column i over rows where i and j are present
            acc["sxx"] += (X0 * X0).T @ Mf
            acc["sxy"] += X0.T @ X0
            for i in range(k):
                both = M[:, [i]] & M
                xi = X[:, [i]]
                acc["lo"][i] = np.minimum(acc["lo"][i], np.where(both, xi, np.inf).min(axis=0))
                acc["hi"][i] = np.maximum(acc["hi"][i], np.where(both, xi, -np.inf).max(axis=0))
        if acc is None:
            return
        rows = []
        for i in range(k):
            for j in range(i):
                n = acc["n"][i, j]
                if n == 0:
                    continue
                sx, sy = acc["sx"][i, j], acc["sx"][j, i]
                rows.append((
                    columns[i], columns[j], int(n),
                    sx / n + shift[i], sy / n + shift[j],
                    acc["sxx"][i, j] - sx * sx / n, acc["sxx"][j, i] - sy * sy / n, acc["sxy"][i, j] - sx * sy / n,
                    acc["lo"][i, j], acc["hi"][i, j], acc["lo"][j, i], acc["hi"][j, i],
                ))
        if rows:
            yield pd.DataFrame(rows, columns=["column_x", "column_y", "n", "mx", "my", "cxx", "cyy", "cxy",
                                              "x_lo", "x_hi", "y_lo", "y_hi"])

    return run


_MOMENTS_SCHEMA = (
    "column_x string, column_y string, n long, mx double, my double, cxx double, cyy double, cxy double, "
    "x_lo double, x_hi double, y_lo double, y_hi double"
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every pair (x later than y in ``columns``) over the rows where
    both are present; NULL when fewer than two pairs or either side is constant.

    One scan: each partition reduces its rows to pairwise moments with numpy
    matrix products (a handful of rows per pair), and partitions are merged per
    pair with the parallel-variance formula. A single aggregate with four
    built-in regression sums per pair would exceed the code-generation limit
    for a few dozen columns."""
    columns = list(columns)
    pairs = df.sparkSession.createDataFrame(
        [(x, y) for (j, y), (i, x) in itertools.product(enumerate(columns), enumerate(columns)) if i > j],
        "column_x string, column_y string",
    )
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(
        _pair_moments(columns), _MOMENTS_SCHEMA
    )
    w = Window.partitionBy("column_x", "column_y")  # partitions x pairs rows, small
    centred = parts.select(
        "*",
        (F.sum(F.col("n") * F.col("mx")).over(w) / F.sum("n").over(w)).alias("pool_mx"),
        (F.sum(F.col("n") * F.col("my")).over(w) / F.sum("n").over(w)).alias("pool_my"),
    )
    merged = centred.groupBy("column_x", "column_y").agg(
        F.sum("n").alias("n"),
        (F.sum("cxx") + F.sum(F.col("n") * (F.col("mx") - F.col("pool_mx")) ** 2)).alias("sxx"),
        (F.sum("cyy") + F.sum(F.col("n") * (F.col("my") - F.col("pool_my")) ** 2)).alias("syy"),
        (F.sum("cxy") + F.sum(F.col("n") * (F.col("mx") - F.col("pool_mx")) * (F.col("my") - F.col("pool_my")))).alias("sxy"),
        (F.min("x_lo") < F.max("x_hi")).alias("x_varies"),
        (F.min("y_lo") < F.max("y_hi")).alias("y_varies"),
    )
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    ok = (F.col("n") >= 2) & F.col("x_varies") & F.col("y_varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return pairs.join(F.broadcast(merged), ["column_x", "column_y"], "left").select(  # one row per pair
        "column_x", "column_y",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_pairs"),
        F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"),
    )