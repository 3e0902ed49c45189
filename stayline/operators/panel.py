"""From landed chart lines to the merged, onset-truncated panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.ordered import BLOCK, current_versions, dealt_by_block, fill_forward_backward, onset_cut
from stayline.sources.chart import normalise_chart
from stayline.spec import ALL_MEASURES, DEMOGRAPHICS, ICU, NUMERIC_COLUMNS, PanelSpec

PANEL_COLUMNS = ("patient_id", "folder", "line_no") + NUMERIC_COLUMNS

# Columns the fill carries forward and backward: measures and demographics.
FILLED_COLUMNS = ALL_MEASURES + DEMOGRAPHICS


def newest_first() -> list:
    """Version order of a line: latest received_at first, then larger delivery_id."""
    return [F.col("received_at").desc(), F.col("delivery_id").desc()]


def current_lines(chart: DataFrame, spec: PanelSpec = ICU, lines: int = 0) -> DataFrame:
    """One row per (stay, line): the current version, NaN read as NULL.

    ``lines``, where known, is the number of chart lines; many are sorted by more tasks."""
    rows = dealt_by_block(normalise_chart(chart), spec.entity, spec.order, spec.block_lines, lines)
    return current_versions(rows, spec.entity, spec.order, newest_first(), spec.block_lines)


def marked_lines(chart: DataFrame, spec: PanelSpec = ICU, lines: int = 0) -> DataFrame:
    """Current lines with the label-change flag and the truncation verdict."""
    return onset_cut(current_lines(chart, spec, lines), spec.entity, spec.order, spec.label, spec.block_lines)


def merge_panel(chart: DataFrame, spec: PanelSpec = ICU, keep_block: bool = False, lines: int = 0) -> DataFrame:
    """The merged panel: current versions, truncated at onset, one row per kept line.

    With ``keep_block`` the internal block key stays on, so a following ordered
    scan (such as the fill) reuses the partitioning instead of shuffling again.
    """
    out = marked_lines(chart, spec, lines).where("keep")
    cols = list(PANEL_COLUMNS) + ([BLOCK] if keep_block else [])
    return out.select(*cols)


def fill_panel(panel: DataFrame, columns=FILLED_COLUMNS, spec: PanelSpec = ICU) -> DataFrame:
    """Forward then backward fill ``columns`` within each stay, in line order."""
    out = fill_forward_backward(panel, spec.entity, spec.order, columns, spec.block_lines)
    return out.drop(BLOCK) if BLOCK not in panel.columns else out


def label_change_flags(chart: DataFrame, spec: PanelSpec = ICU) -> DataFrame:
    """Per current line, whether its label differs from the previous line's
    (the first line of a stay always counts as a change)."""
    return marked_lines(chart, spec).select(spec.entity, spec.order, spec.label, "changed")


def truncation_report(chart: DataFrame, spec: PanelSpec = ICU) -> DataFrame:
    """Per stay: lines before truncation, lines kept and the rule that applied."""
    return (
        marked_lines(chart, spec)
        .groupBy(spec.entity)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("keep").alias("n_kept"),
            F.first("branch").alias("branch"),
        )
    )


def onset_summary(panel: DataFrame, spec: PanelSpec = ICU) -> DataFrame:
    """Per merged stay: first and last ICU hour, rows, first positive hour, ever positive."""
    positive = F.col(spec.label) == 1
    return panel.groupBy(spec.entity).agg(
        F.first("folder").alias("folder"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(spec.stay_length).alias("first_iculos"),
        F.max(spec.stay_length).alias("last_iculos"),
        F.min_by(spec.stay_length, F.when(positive, F.col(spec.order))).alias("onset_iculos"),
        F.max(spec.label).alias("ever_positive"),
    )
