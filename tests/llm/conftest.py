import random

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with a column named like an internal one."""

    def build(rows, partitions=3):
        schema = "doc_id long, text string, id string, place string"
        return spark.createDataFrame([(i, t, "x", None) for i, t in rows], schema).repartition(partitions)

    return build


@pytest.fixture
def prose():
    """Invented text: ``prose(seed, n)`` gives n random words."""

    def build(seed, n):
        r = random.Random(seed)
        return " ".join("".join(r.choice("abcdeè") for _ in range(r.randint(2, 7))) for _ in range(n))

    return build
