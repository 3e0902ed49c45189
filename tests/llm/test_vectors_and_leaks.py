import re

import numpy as np
import pytest

from stayline.llm.decontaminate import benchmark_leaks
from stayline.llm.embedding_dedup import linked_vectors
from test_near_dedup import smallest_reachable


@pytest.mark.parametrize("tile_bytes", [1 << 22, 5000])
def test_vector_links_equal_brute_force(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr("stayline.llm.embedding_dedup.TILE_BYTES", tile_bytes)
    r = np.random.default_rng(0)
    base = r.normal(size=(12, 16))
    # spread so that many cosines lie close to the threshold
    near = [base[k % 12] + r.normal(size=16) * 0.33 for k in range(150)]
    rows = [*near, near[0], near[0] * 2, near[1], np.zeros(16), [float("nan")] * 16, [float("inf")] + [1.0] * 15, None, [], [1.0], [2.0]]
    rows = [(k, None if v is None else [float(x) for x in v], "x") for k, v in enumerate(rows)] + [(900, [1.0, None], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string").repartition(3)
    good = {k: np.array(v) for k, v, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a in good for b in good if a < b and len(good[a]) == len(good[b]) and cosine(good[a], good[b]) >= 0.9]
    low = smallest_reachable([k for k, _, _ in rows], links)
    expected = {k: (sum(k in link for link in links), low[k], low[k] == k) for k in low}
    assert {x.id: (x.n_links, x.component_id, x.kept) for x in linked_vectors(frame).collect()} == expected
    assert linked_vectors(frame.limit(0)).collect() == []


def brute_leaks(docs, items):
    words = lambda t: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    out = {}
    for d, text in docs:
        doc = words(text)
        for i, item in items:
            item = words(item)
            held = set()
            for a in range(len(doc) - 12):
                if any(sum(x == y for x, y in zip(doc[a : a + 13], item[b : b + 13])) >= 11 for b in range(len(item) - 12)):
                    held.update(range(a, a + 13))
            if held:
                out[d, i] = (min(held), len(held))
    return out


def test_leaks_equal_brute_force(spark, documents, prose, monkeypatch):
    items = [(k, prose(k, 10 + 3 * k)) for k in range(8)]
    docs = [(0, None), (1, ""), (2, prose(100, 200))]
    for k, (_, text) in enumerate(items):
        w = text.split()
        docs.append((10 + k, prose(50 + k, 40) + " " + text.upper() + "\n" + prose(60 + k, 40)))
        for step in (5, 7, 9):  # exchanged words at this distance
            docs.append((100 * step + k, prose(70 + k, 9) + " " + " ".join("other" if j % step == 2 else x for j, x in enumerate(w))))
    benchmark = spark.createDataFrame([*items, (99, items[7][1]), (50, None)], "item_id long, text string")
    expected = brute_leaks(docs, items)
    assert expected
    for size in (1 << 20, 300):
        monkeypatch.setattr("stayline.llm.decontaminate.BLOCK_BYTES", size)
        got = {(x.doc_id, x.item_id): (x.first_word, x.n_words) for x in benchmark_leaks(documents(docs), benchmark).collect()}
        assert got == expected
    assert benchmark_leaks(documents(docs), benchmark.limit(0)).collect() == []


def test_short_items_are_found_as_a_whole(spark, documents):
    """Made-up questions and documents."""
    items = [(1, "Which river runs through Oldtown?"), (2, "True or false?"), (3, "- - - - - -"), (4, "which river runs through Oldtown"),
             (5, "Name the seven small towns that lie along the northern coast road.")]
    docs = [(10, 'They asked: "Which river runs\nthrough OLDTOWN?" Nobody knew. Which river runs through Oldtown?'), (11, "True or false? * * * * * * *"),
            (12, "Which river runs through Newtown?"), (13, "Name the seven small towns that lie along the northern coast road."), (14, "Which river"),
            (15, "runs through Oldtown?"), (16, None)]
    got = benchmark_leaks(documents(docs, 1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((x.doc_id, x.item_id, x.first_word, x.n_words) for x in got) == [(10, 1, 2, 10), (10, 4, 2, 10), (13, 5, 0, 12)]
