import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stayline.llm import language_model as lm


def test_scores_and_counts(documents):
    """Two made-up languages: knowing which one a text is in must pay off on held-out texts."""
    r = random.Random(0)
    stems = ["".join(r.choice("bdkmprt") + r.choice("aeiou") for _ in range(2)) for _ in range(60)]
    endings = (["th", "ing", "ed"], ["eau", "ais", "ent"])
    rows = [(k, " ".join(r.choice(stems) + r.choice(endings[k % 2]) for _ in range(60))) for k in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "Unheard OF"), (None, "bobo"), (1000, "bobo")]
    got = lm.score_texts(documents(rows)).collect()
    assert len(got) == len(rows)

    tokens = lambda t: re.findall("[^\x20\x09-\x0d]+", (t or "").lower()) + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    count = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    n, v = sum(count.values()), len(count)
    expected = sorted(
        (str(i), held(i), len(tokens(t)), sum(count[x] > 0 for x in tokens(t)), n,
         round(sum(math.log10((count[x] + 0.1) / (n + 0.1 * (v + 1))) for x in tokens(t)), 6)) for i, t in rows)
    assert sorted((str(x.id), x.held_out, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 6)) for x in got) == expected
    unseen = [x for x in got if x.held_out and x.n_tokens > 10]
    assert sum(x.score for x in unseen) > sum(x.base_score for x in unseen) + 0.2 * sum(x.n_tokens for x in unseen)


def test_class_probabilities_add_up():
    weights = np.random.default_rng(0).normal(size=(lm.FEATURES, lm.CLASSES))
    assert np.exp(lm.class_log_p(weights, lm.feature_rows(3))).sum(axis=1) == pytest.approx(1)


def test_sums_by_slot():
    """Slots with one row, with some and with very many."""
    r = np.random.default_rng(0)
    column = np.r_[np.repeat([7, 9], [3000, lm.SHORT_RUN]), r.integers(100, 2000, 3000)].astype(np.uint16)
    column = r.permutation(column)
    values = r.normal(size=(len(column), 4))
    slot, total, rows = lm.sums_by_slot(column, values)
    assert sorted(slot) == sorted(set(column))
    assert np.array_equal(rows, np.bincount(column)[slot])
    expected = np.zeros((2000, 4))
    np.add.at(expected, column, values)
    assert total == pytest.approx(expected[slot])


def test_no_documents(documents):
    assert lm.score_texts(documents([])).collect() == []


def test_words_of_one_class_in_another_order_score_differently(documents):
    """Made-up text in which ``tobath`` always follows ``kemith``, never the other way; both have the same ending."""
    r = random.Random(1)
    rows = [(k, " ".join(r.choice(["kemith tobath", "rudoth", "pamith", "dekath"]) for _ in range(80))) for k in range(120)]
    held = [k for k in range(1000, 1200) if zlib.crc32(str(k).encode()) % 10 == 0][:2]
    rows += [(held[0], "rudoth kemith tobath rudoth"), (held[1], "rudoth tobath kemith rudoth")]
    got = {x.id: x for x in lm.score_texts(documents(rows)).collect()}
    usual, swapped = (got[k] for k in held)
    assert usual.base_score == pytest.approx(swapped.base_score)
    assert usual.score > swapped.score + 0.5


def test_tasks_are_added_up_in_two_steps(spark):
    import pyarrow as pa

    def send(batches):
        for batch in batches:
            counts = np.full(4, batch.num_rows, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([counts.tobytes()] * 2)], ["slice", "counts"])

    total = lm.added(spark.range(1000, numPartitions=50).mapInArrow(send, lm.SLICED), np.int64).collect()
    assert sorted(x.slice for x in total) == [0, 1]
    assert all(np.frombuffer(x.counts, dtype=np.int64).tolist() == [1000] * 4 for x in total)
