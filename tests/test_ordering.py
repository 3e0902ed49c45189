import pytest
from pyspark.sql import functions as F

from stayline.operators.distributions import histogram


def test_values_on_an_edge_lie_in_their_bin(spark):
    values = [7.0 + k / 10 for k in range(121)]
    frame = spark.createDataFrame([("v", "p", 0, x) for x in values], "variable string, population string, group int, value double")
    bins = histogram(frame, 60).orderBy("bin").collect()
    for b in bins:
        inside = [x for x in values if b.bin_lo <= x < b.bin_hi or b.bin == 59 and x >= b.bin_lo]
        assert b.n == len(inside)


def test_tasks_that_sort_lines_grow_with_the_lines(spark):
    from stayline.operators.ordered import LINES_PER_TASK, current_versions, dealt_by_block

    lines = spark.range(1000).select(F.concat(F.lit("p"), F.col("id") % 50).alias("stay"), (F.col("id") / 50).cast("int").alias("line"))
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt_by_block(lines, "stay", "line", 4, LINES_PER_TASK * (few + 5))
    now = current_versions(dealt, "stay", "line", [], 4)
    assert now.rdd.getNumPartitions() == few + 5  # no second shuffle puts them together again
    assert now.count() == 1000
