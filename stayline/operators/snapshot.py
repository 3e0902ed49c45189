"""Reduce each stay's tail to one feature row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.ordered import last_rows


def static_max(static: Sequence[str]) -> list:
    """Maxima of the static columns (NULLs ignored)."""
    return [F.max(c).alias(c) for c in static]


def mean_snapshot(
    df: DataFrame,
    entity: str,
    order: str,
    static: Sequence[str],
    measures: Sequence[str],
    tail: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per stay, over its last ``tail`` lines: maxima of ``static`` and the mean
    of each measure's non-NULL values. ``carry`` columns are constant per stay
    (such as the folder) and are passed through."""
    rows = last_rows(df, entity, order, tail)
    return rows.groupBy(entity).agg(
        *[F.first(c).alias(c) for c in carry],
        *static_max(static),
        *[F.avg(c).alias(c) for c in measures],
    )


def weighted_snapshot(
    df: DataFrame,
    entity: str,
    order: str,
    static: Sequence[str],
    measures: Sequence[str],
    tail: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`mean_snapshot`, but the last line counts twice:
    ``(x_1 + ... + x_(k-1) + 2 x_k) / (k + 1)`` over the k tail lines. An earlier
    NULL adds 0 but still counts in k; a NULL last value gives NULL."""
    rows = last_rows(df, entity, order, tail)
    k = F.count(F.lit(1))

    def weighted(c: str):
        return ((F.coalesce(F.sum(c), F.lit(0.0)) + F.max_by(c, order)) / (k + 1)).cast("double").alias(c)

    return rows.groupBy(entity).agg(
        *[F.first(c).alias(c) for c in carry],
        *static_max(static),
        *[weighted(c) for c in measures],
    )


def onset_tail_snapshot(
    lines: DataFrame,
    entity: str,
    order: str,
    label: str,
    measures: Sequence[str],
    static: Sequence[str] = (),
    tail: int = 10,
    block_lines: int = 4096,
) -> DataFrame:
    """The whole per-entity reduction on any ordered 0/1-labelled panel.

    ``lines`` has one row per (entity, order). Each entity is truncated at label
    onset (the merged-panel rule), its ``measures`` are filled forward then
    backward, and its last ``tail`` lines are reduced to the maxima of
    ``static``, the largest ``order``, the largest label and the mean of each
    measure (NULL when the entity never has a value).
    """
    from stayline.operators.ordered import BLOCK, fill_forward_backward, onset_cut

    kept = onset_cut(lines, entity, order, label, block_lines).where("keep")
    kept = kept.select(entity, order, label, BLOCK, *static, *measures)
    filled = fill_forward_backward(kept, entity, order, measures, block_lines).drop(BLOCK)
    rows = last_rows(filled, entity, order, tail)
    return rows.groupBy(entity).agg(
        *static_max(static),
        F.max(order).alias(order),
        F.max(label).alias(label),
        *[F.avg(c).alias(c) for c in measures],
    )
