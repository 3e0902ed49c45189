"""Histograms and Gaussian kernel density curves of panel variables.

Inputs are long tables ``(variable, population, group, value)``. Per-variable
bounds and per-group statistics are tiny tables (one row per variable and
group) joined back by broadcast; the values themselves are only ever grouped,
so the work is one or two aggregation passes however many variables there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("variable", "population")
# Beyond this many bandwidths a Gaussian is exactly 0 in double precision.
KERNEL_REACH = 39.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def long_values(df: DataFrame, variables, population: str, group) -> DataFrame:
    """Stack ``variables`` of ``df`` into (variable, population, group, value), NULLs dropped."""
    g = F.col(group) if isinstance(group, str) else group
    stacked = df.select(
        g.cast("int").alias("group"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables])).alias("_v"),
    )
    return stacked.select(
        F.col("_v.variable").alias("variable"), F.lit(population).alias("population"), "group", F.col("_v.value").alias("value")
    ).where(F.col("value").isNotNull())


def bounds(values: DataFrame) -> DataFrame:
    """Per (variable, population): min and max over all groups."""
    return values.groupBy(*KEYS).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def histogram(values: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins over the shared [lo, hi] of each (variable, population);
    bin i is [lo + i w, lo + (i + 1) w), the last bin also holds hi, and a single
    value range is widened by 0.5 on each side. Empty bins are emitted with n 0."""
    b = bounds(values)
    same = F.col("lo") == F.col("hi")
    b = b.select(
        *KEYS,
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("blo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("bhi"),
    ).withColumn("w", (F.col("bhi") - F.col("blo")) / F.lit(bins))
    b = F.broadcast(b)  # one row per (variable, population)
    # the quotient may round across an edge, so the value is compared with the edges reported
    near = F.floor((F.col("value") - F.col("blo")) / F.col("w"))
    edge = lambda k: F.col("blo") + k * F.col("w")
    exact = near - (F.col("value") < edge(near)).cast("int") + (F.col("value") >= edge(near + 1)).cast("int")
    binned = values.join(b, list(KEYS)).select(
        *KEYS, "group", F.greatest(F.least(exact, F.lit(bins - 1)), F.lit(0)).cast("int").alias("bin")
    )
    counts = binned.groupBy(*KEYS, "group", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = values.select(*KEYS, "group").distinct().select(*KEYS, "group", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, [*KEYS, "group", "bin"], "left")
        .join(b, list(KEYS))
        .select(
            *KEYS, "group", "bin",
            (F.col("blo") + F.col("bin") * F.col("w")).alias("bin_lo"),
            (F.col("blo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            "w",
        )
    )


def with_density(hist: DataFrame) -> DataFrame:
    """Add density = n / (N w), N the group's values, so density * w sums to 1."""
    from pyspark.sql import Window

    total = F.sum("n").over(Window.partitionBy(*KEYS, "group"))
    return hist.withColumn("density", F.col("n") / (total * F.col("w")))


def group_stats(values: DataFrame) -> DataFrame:
    """Per group: n, sample std and Scott's bandwidth s n^(-1/5); groups with n < 2
    or no spread are left out (they get no curve)."""
    s = values.groupBy(*KEYS, "group").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    return s.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))


def _curves(masses: DataFrame, values: DataFrame, points: int) -> DataFrame:
    """Kernel sums at ``points`` shared points from weighted locations ``masses``
    (variable, population, group, loc, mass). Each location only reaches the
    points within KERNEL_REACH bandwidths, and every point of every group is
    emitted (0 where nothing reaches)."""
    st = F.broadcast(group_stats(values))
    bd = F.broadcast(bounds(values).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1)))
    ctx = st.join(bd, list(KEYS))
    reach = F.col("h") * F.lit(KERNEL_REACH)
    safe_step = F.when(F.col("step") > 0, F.col("step"))
    j_lo = F.coalesce(F.greatest(F.ceil((F.col("loc") - reach - F.col("lo")) / safe_step), F.lit(0)), F.lit(0))
    j_hi = F.coalesce(F.least(F.floor((F.col("loc") + reach - F.col("lo")) / safe_step), F.lit(points - 1)), F.lit(points - 1))
    near = masses.join(F.broadcast(ctx), [*KEYS, "group"]).where(j_lo <= j_hi).select(
        *KEYS, "group", "loc", "mass", "h", "lo", "step",
        F.explode(F.sequence(j_lo.cast("int"), j_hi.cast("int"))).alias("point"),
    )
    x = F.col("lo") + F.col("point") * F.col("step")
    u = (x - F.col("loc")) / F.col("h")
    sums = near.groupBy(*KEYS, "group", "point").agg(F.sum(F.col("mass") * F.exp(-0.5 * u * u)).alias("k"))
    grid = ctx.select(*KEYS, "group", "n", "h", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return grid.join(sums, [*KEYS, "group", "point"], "left").select(
        *KEYS, "group", "point",
        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce("k", F.lit(0.0)) * F.lit(_INV_SQRT_2PI) / (F.col("n") * F.col("h"))).alias("density"),
    )


def kernel_density(values: DataFrame, points: int = 200) -> DataFrame:
    """Exact Gaussian KDE per group on ``points`` points spanning each variable's
    [lo, hi]. Identical values are counted first, so the kernel work grows with
    distinct values, not rows."""
    masses = values.groupBy(*KEYS, "group", F.col("value").alias("loc")).agg(F.count(F.lit(1)).cast("double").alias("mass"))
    return _curves(masses, values, points)


def binned_kernel_density(values: DataFrame, points: int = 200, cells_per_bandwidth: int = 8) -> DataFrame:
    """Gaussian KDE from linearly binned values: each value splits its unit mass
    between the two nearest cells of a grid at most h / ``cells_per_bandwidth``
    wide, so the kernel work grows with the cells in use, not with the rows."""
    st = group_stats(values)
    # The finest bandwidth of a variable fixes its grid; one row per variable.
    grid = (
        st.groupBy(*KEYS).agg(F.min("h").alias("hmin"))
        .join(bounds(values), list(KEYS))
        .withColumn(
            "cells",
            F.greatest(F.ceil((F.col("hi") - F.col("lo")) * cells_per_bandwidth / F.col("hmin")), F.lit(1)),
        )
        .withColumn("delta", F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / F.col("cells")).otherwise(F.lit(1.0)))
    )
    t = (F.col("value") - F.col("lo")) / F.col("delta")
    k = F.floor(t)
    frac = t - k
    split = values.join(F.broadcast(grid.select(*KEYS, "lo", "delta")), list(KEYS)).select(
        *KEYS, "group", "lo", "delta",
        F.explode(F.array(F.struct(k.alias("cell"), (1.0 - frac).alias("mass")), F.struct((k + 1).alias("cell"), frac.alias("mass")))).alias("_m"),
    )
    masses = (
        split.where(F.col("_m.mass") > 0)
        .groupBy(*KEYS, "group", F.col("_m.cell").alias("cell"), "lo", "delta")
        .agg(F.sum("_m.mass").alias("mass"))
        .select(*KEYS, "group", (F.col("lo") + F.col("cell") * F.col("delta")).alias("loc"), "mass")
    )
    return _curves(masses, values, points)
