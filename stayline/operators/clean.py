"""Impossible readings corrected or removed, with a record of each change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayline.spec import ALL_MEASURES, DEMOGRAPHICS

CHECKED_COLUMNS = ALL_MEASURES + DEMOGRAPHICS


def plausible(value: Column, bounds: Row) -> Column:
    """Whether a value lies within its bounds, both included; a missing bound excludes nothing."""
    inside = F.lit(True)
    if bounds["lo"] is not None:
        inside &= value >= bounds["lo"]
    if bounds["hi"] is not None:
        inside &= value <= bounds["hi"]
    return inside


def corrected(name: str, bounds: Row) -> Column:
    """The column with implausible values as NULL; a temperature in Fahrenheit becomes one in Celsius."""
    value = F.col(name)
    kept = F.when(plausible(value, bounds), value)
    if name == "Temp":
        celsius = (value - 32) / 1.8
        kept = kept.when(plausible(celsius, bounds), celsius)
    return kept


def clean_panel(panel: DataFrame, catalog: Sequence[Row]) -> DataFrame:
    """The panel with its columns corrected by ``catalog``, rows of (name, lo, hi); columns without one stay as they are."""
    bounds = {row["name"]: row for row in catalog if row["name"] in CHECKED_COLUMNS}
    return panel.select(*[corrected(c, bounds[c]).alias(c) if c in bounds else F.col(c) for c in panel.columns])


def corrections(panel: DataFrame, catalog: Sequence[Row]) -> DataFrame:
    """(patient_id, line_no, column, old_value, new_value) of every value that ``clean_panel`` changes."""
    cells = F.array(*[
        F.struct(F.lit(row["name"]).alias("column"), F.col(row["name"]).cast("double").alias("old_value"),
                 corrected(row["name"], row).cast("double").alias("new_value"))
        for row in catalog if row["name"] in CHECKED_COLUMNS
    ])
    changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return panel.select("patient_id", "line_no", F.inline(changed))
