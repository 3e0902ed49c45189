"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating NaN means missing: turn it into NULL (NULL stays NULL)."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def strip_suffix(c: str | Column, suffix: str = ".psv") -> Column:
    """Remove one trailing ``suffix`` (exact, case-sensitive); keep the rest whole."""
    c = col_of(c)
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - F.lit(len(suffix)))).otherwise(c)


def trailing_number(c: str | Column) -> Column:
    """The last run of ASCII digits in a string as a BIGINT; NULL when there is none
    (or when the run does not fit a BIGINT)."""
    digits = F.regexp_extract(col_of(c), r"([0-9]+)[^0-9]*$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def bucket_right_closed(c: str | Column, edges: Sequence[float]) -> Column:
    """Index i of the bin (edges[i], edges[i+1]] holding the value; NULL outside all
    bins or for NULL input."""
    c = col_of(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > F.lit(edges[i])) & (c <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def band_label(c: str | Column, bands: Sequence[tuple[str, float, float]]) -> Column:
    """Name of the left-closed band [lo, hi) holding the value; NULL outside all bands."""
    c = col_of(c)
    expr = None
    for name, lo, hi in bands:
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
