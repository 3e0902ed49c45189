"""Cohort means: the fitted state that fills gaps a stay's own series cannot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A cohort table larger than this is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 100_000


def cohort_means(filled: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per cohort (all keys non-NULL): row count and the mean of each column over
    its non-NULL values. Every filled row counts, so long stays weigh more."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return (
        filled.where(has_key)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in columns])
    )


def impute_from_cohorts(
    df: DataFrame, means: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill remaining NULLs in ``columns`` with the row's cohort mean.

    Rows with a NULL key, an unseen cohort or a NULL mean keep their gap; there
    is no global fallback. The means table has one row per cohort; it is
    broadcast when its row count is within :data:`BROADCAST_ROW_LIMIT`.
    """
    lookup = means.select(*keys, *[F.col(c).alias(f"_mean_{c}") for c in columns])
    if means.count() <= BROADCAST_ROW_LIMIT:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, list(keys), "left")
    out = [
        F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)
