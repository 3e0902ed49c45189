"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id reachable, itself included.

    Two steps alternate until nothing changes: every id connects its larger
    neighbours to the smallest id it knows, then itself and its smaller neighbours.
    Links shrink to stars, whatever the size of a component; each round is written
    and replaces the one before.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, state = scratch.save(pairs), None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("x")).select("x.*").where("a <> b").distinct()
        new = scratch.save(small)
        scratch.drop(now)
        before, state = state, tuple(new.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        now = new
        if state == before:
            break
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
