"""Order-dependent operators on stay series, built to survive one huge stay.

A stay's lines are ordered by an integer position (``line_no``). The naive plan,
``Window.partitionBy(stay).orderBy(line_no)``, sends every line of a stay to one
task, so a single stay holding a large share of all rows would stall the job.
Every scan here is instead two-level:

1. lines are keyed by ``(stay, line_no div block_lines)`` -- a *block* -- and all
   row-level windows run per block, so a hot stay is spread over many tasks;
2. a small per-block summary (one row per block) is scanned per stay to carry
   values across block edges, and joined back on ``(stay, block)``.

The summary has ``lines / block_lines`` rows, so its per-stay window stays small
even for the hottest stay, and the big side is shuffled once, on the block key.
Aggregations (``groupBy``) combine map-side first, so they are skew-safe as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"

# Lines that one task sorts at most, about 80 MB of them, so that they stay in memory.
LINES_PER_TASK = 250_000

ONE_CHANGE = "one_change"
STARTS_POSITIVE = "starts_positive"
KEPT_ALL = "kept_all"
UNLABELLED = "unlabelled"


def with_block(df: DataFrame, order: str, block_lines: int) -> DataFrame:
    """Add the block key ``order div block_lines``."""
    return df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_lines)).cast("long"))


def dealt_by_block(df: DataFrame, entity: str, order: str, block_lines: int, lines: int) -> DataFrame:
    """``df`` with the block key; many lines are dealt out by (entity, block) to more
    tasks than the session's shuffle partitions, which would sort them on disk.

    ``lines`` is the number of rows. The ordered scans keep this partitioning."""
    if BLOCK not in df.columns:
        df = with_block(df, order, block_lines)
    tasks = -(-lines // LINES_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, entity, BLOCK)


def current_versions(
    rows: DataFrame,
    entity: str,
    order: str,
    newest_first: Sequence[Column],
    block_lines: int,
) -> DataFrame:
    """Keep one row per (entity, order): the first under ``newest_first``.

    Identical repeats collapse to one row. The result carries the block key and
    is partitioned by (entity, block) and sorted by ``order`` within it, which the
    next ordered scan reuses without another shuffle.
    """
    if BLOCK not in rows.columns:
        rows = with_block(rows, order, block_lines)
    w = Window.partitionBy(entity, BLOCK).orderBy(F.col(order).asc(), *newest_first)
    prev = F.lag(order).over(w)
    return (
        rows.withColumn("_prev_line", prev)
        .where(F.col("_prev_line").isNull() | (F.col("_prev_line") != F.col(order)))
        .drop("_prev_line")
    )


def onset_cut(lines: DataFrame, entity: str, order: str, label: str, block_lines: int) -> DataFrame:
    """Mark label changes and decide, per stay, which lines onset truncation keeps.

    ``lines`` has one row per (entity, order). Adds:

    * ``changed``: true on a stay's first line and where the label differs from
      the previous line's;
    * ``keep``: the truncation rule -- exactly two marked lines (first line plus
      one change): keep through the second mark; else a stay starting with label 1
      keeps its first line only; else all lines are kept;
    * ``branch``: which of the three cases applied to the stay.

    A stay with any line lacking a label cannot be judged and keeps every line
    (branch 'unlabelled').
    """
    if BLOCK not in lines.columns:
        lines = with_block(lines, order, block_lines)
    w = Window.partitionBy(entity, BLOCK).orderBy(order)
    rows = lines.withColumn("_prev_label", F.lag(label).over(w))
    inner = F.col("_prev_label").isNotNull() & (F.col(label) != F.col("_prev_label"))

    blocks = rows.groupBy(entity, BLOCK).agg(
        F.min_by(label, order).alias("_b_first_label"),
        F.max_by(label, order).alias("_b_last_label"),
        F.min(order).alias("_b_first_line"),
        F.count_if(inner).alias("_b_inner"),
        F.min(F.when(inner, F.col(order))).alias("_b_first_inner"),
        F.count_if(F.col(label).isNull()).alias("_b_unlabelled"),
    )
    by_block = Window.partitionBy(entity).orderBy(BLOCK)
    whole = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.withColumn("_b_prev_label", F.lag("_b_last_label").over(by_block))
    boundary = F.col("_b_prev_label").isNotNull() & (F.col("_b_first_label") != F.col("_b_prev_label"))
    marks = (
        F.col("_b_inner")
        + F.when(boundary, 1).otherwise(0)
        + F.when(F.col("_b_prev_label").isNull(), 1).otherwise(0)
    )
    first_change = F.least(F.when(boundary, F.col("_b_first_line")), F.col("_b_first_inner"))
    blocks = blocks.select(
        entity,
        BLOCK,
        "_b_prev_label",
        F.sum(marks).over(whole).alias("_n_marks"),
        F.min(first_change).over(whole).alias("_second_mark"),
        F.first("_b_first_label").over(whole).alias("_first_label"),
        F.min("_b_first_line").over(whole).alias("_first_line"),
        F.sum("_b_unlabelled").over(whole).alias("_unlabelled"),
    )

    changed = (
        F.when(F.col("_prev_label").isNotNull(), F.col(label) != F.col("_prev_label"))
        .when(F.col("_b_prev_label").isNotNull(), F.col(label) != F.col("_b_prev_label"))
        .otherwise(F.lit(True))
    )
    one_change = F.col("_n_marks") == 2
    starts_positive = F.col("_first_label") == 1
    keep = (
        F.when(F.col("_unlabelled") > 0, F.lit(True))
        .when(one_change, F.col(order) <= F.col("_second_mark"))
        .when(starts_positive, F.col(order) == F.col("_first_line"))
        .otherwise(F.lit(True))
    )
    branch = (
        F.when(F.col("_unlabelled") > 0, F.lit(UNLABELLED))
        .when(one_change, F.lit(ONE_CHANGE))
        .when(starts_positive, F.lit(STARTS_POSITIVE))
        .otherwise(F.lit(KEPT_ALL))
    )
    return (
        rows.join(blocks, [entity, BLOCK])
        .withColumn("changed", changed)
        .withColumn("keep", keep)
        .withColumn("branch", branch)
        .drop("_prev_label", "_b_prev_label", "_n_marks", "_second_mark", "_first_label", "_first_line", "_unlabelled")
    )


def fill_forward_backward(
    df: DataFrame, entity: str, order: str, columns: Sequence[str], block_lines: int, lines: int = 0
) -> DataFrame:
    """Forward fill each column within its stay, then fill leading gaps backward.

    After a forward fill, only lines before a column's first value in the stay are
    still empty, and a backward fill gives them exactly that first value. So the
    result is ``coalesce(last value at or before the line, first value of the
    stay)``: a per-block running ``last`` plus a carry from earlier blocks, and a
    per-stay ``first`` -- no backward-running window is needed.

    ``lines``, where known, is the number of rows; many are sorted by more tasks.
    """
    if BLOCK not in df.columns:
        df = with_block(df, order, block_lines)
    keep_cols = [c for c in df.columns]
    idx = {c: i for i, c in enumerate(columns)}
    running = Window.partitionBy(entity, BLOCK).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = dealt_by_block(df, entity, order, block_lines, lines).select(
        *keep_cols, *[F.last(c, ignorenulls=True).over(running).alias(f"_ff{idx[c]}") for c in columns]
    )

    def present(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col(order))

    blocks = df.groupBy(entity, BLOCK).agg(
        *[F.max_by(c, present(c)).alias(f"_bl{idx[c]}") for c in columns],
        *[F.min_by(c, present(c)).alias(f"_bf{idx[c]}") for c in columns],
    )
    by_block = Window.partitionBy(entity).orderBy(BLOCK)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = blocks.select(
        entity,
        BLOCK,
        *[F.last(f"_bl{idx[c]}", ignorenulls=True).over(before).alias(f"_cf{idx[c]}") for c in columns],
        *[F.first(f"_bf{idx[c]}", ignorenulls=True).over(whole).alias(f"_sf{idx[c]}") for c in columns],
    )
    filled = {
        c: F.coalesce(F.col(f"_ff{idx[c]}"), F.col(f"_cf{idx[c]}"), F.col(f"_sf{idx[c]}")).alias(c)
        for c in columns
    }
    return local.join(carry, [entity, BLOCK]).select(*[filled.get(c, F.col(c)) for c in keep_cols])


def last_rows(df: DataFrame, entity: str, order: str, n: int) -> DataFrame:
    """Each stay's ``n`` lines with the highest ``order`` (all when fewer).

    ``row_number() <= n`` lets Catalyst insert a partial WindowGroupLimit before
    the shuffle, so every map task forwards at most ``n`` lines per stay and a
    huge stay costs no more than a short one downstream. ``n <= 0`` keeps all.
    """
    if n <= 0:
        return df
    w = Window.partitionBy(entity).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
