import random
import re

import pytest

from stayline.llm import near_dedup
from stayline.llm.graph import components
from stayline.llm.near_dedup import near_duplicates
from stayline.llm.storage import Scratch


def smallest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, links)
    return {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("words", [4, 5])
def test_groups_equal_brute_force(documents, prose, words):
    r = random.Random(words)
    rows = [(0, None), (1, " "), (2, "a b"), (3, "A\tB"), (4, "b a"), (5, prose(9, 20_000))]
    for group in range(12):
        base = prose(group, r.randint(30, 300)).split()
        for _ in range(r.randint(1, 14)):
            text = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 45))):
                text[r.randrange(len(text))] = "edit" + str(r.random())
            rows.append((len(rows), " ".join(text)))
    r.shuffle(rows)
    got = {x.id: (x.n_shingles, x.component_id, x.kept) for x in near_duplicates(documents(rows), words=words).collect()}
    assert got == brute(rows, words, 80)


def test_a_cluster_cut_into_tiles_stays_whole(documents, prose, monkeypatch):
    monkeypatch.setattr("stayline.llm.near_dedup.TILE_SHINGLES", 400)
    base = prose(1, 120).split()
    rows = [(k, " ".join([*base[: k % 7], "x" + str(k), *base[k % 7 + 1 :]])) for k in range(40)]
    got = near_duplicates(documents(rows)).collect()
    assert {x.component_id for x in got} == {0} and sum(x.kept for x in got) == 1


def test_no_task_gets_a_share_of_a_large_cluster(documents, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 400)
    tile_checker = near_dedup.tile_checker

    def bounded(percent):
        check = tile_checker(percent)

        def run(table):
            assert sum(len(s) // 8 for s in table["shingles"].to_pylist()) < 10 * 400
            return check(table)

        return run

    monkeypatch.setattr(near_dedup, "tile_checker", bounded)
    base = prose(1, 120).split()
    rows = [(k, " ".join([*base[: k % 97], "x" + str(k), *base[k % 97 + 1 :]])) for k in range(400)]
    assert {x.component_id for x in near_duplicates(documents(rows)).collect()} == {0}


def test_groups_within_large_clusters_equal_brute_force(documents, prose, monkeypatch):
    """Chains of texts, each with some more words exchanged, have candidates that are no links."""
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 300)
    r, rows = random.Random(3), []
    for chain in range(3):
        text = prose(chain, 100).split()
        for _ in range(25):
            for _ in range(r.randint(1, 5)):
                text[r.randrange(len(text))] = "edit" + str(r.random())
            rows.append((len(rows), " ".join(text)))
    got = {x.id: (x.n_shingles, x.component_id, x.kept) for x in near_duplicates(documents(rows)).collect()}
    assert got == brute(rows, 5, 80)


def test_missing_and_shared_ids(documents, prose):
    got = near_duplicates(documents([(None, prose(1, 40)), (3, prose(1, 40)), (3, prose(2, 40)), (4, prose(2, 40)), (5, None)])).collect()
    assert sorted((str(x.id), str(x.component_id), x.kept) for x in got) == [
        ("3", "3", True), ("3", "None", False), ("4", "3", False), ("5", "5", True), ("None", "None", True)]
    assert near_duplicates(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    r = random.Random(1)
    order = r.sample(range(300), 300)
    links = [*zip(order[:200], order[1:201]), *zip(order[201:], order[202:])]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {x.id: x.component for x in components(frame, Scratch(spark, "chain")).collect()}
    assert got == smallest_reachable(order, links)
