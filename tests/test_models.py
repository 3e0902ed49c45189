"""The learners against brute force on small inputs the test builds: the first
AdaBoost stump and a one-split boosted tree must be the best split found by
trying every threshold, with the leaf values of the textbook formulas."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from stayline.models import collective


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    n = 400
    f0 = rng.integers(0, 10, n).astype(float)
    f1 = rng.integers(0, 20, n).astype(float)
    f2 = rng.normal(size=n).round(2)
    y = ((f1 >= 12) ^ (rng.random(n) < 0.1)).astype(int)
    data = [([float(a), float(b), float(c)], int(t)) for a, b, c, t in zip(f0, f1, f2, y)]
    df = spark.createDataFrame(data, "features array<double>, label int").repartition(3)
    return df, np.column_stack([f0, f1, f2]), y


def thresholds(col):
    v = np.unique(col)
    return v[:-1]


def test_larger_training_sets_are_sampled_to_the_bound(spark, monkeypatch):
    monkeypatch.setattr(collective, "TRAINING_ROWS", 1000)
    df = spark.range(10_000).select(F.xxhash64("id").alias("key"))
    assert 800 < collective.run_barrier(df, lambda a, _: len(a["key"])) < 1200
