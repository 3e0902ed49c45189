import re
from collections import defaultdict

import numpy as np
import pytest

from stayline.llm.line_dedup import PerfectHash, remove_frequent_lines
from stayline.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_passages(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if key in seen:
                covered[k : k + window] = [True] * window
            seen.add(key)
        out[i] = (" ".join(w for w, c in zip(words, covered) if not c), len(words), sum(covered))
    return out


def brute_lines(rows, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.fixture
def odd_rows(prose):
    shared, long = prose(1, 45), prose(2, 4000)
    rows = [(0, None), (1, ""), (2, " \t\n "), (3, "one"), (4, shared), (5, shared), (6, prose(3, 9) + " " + shared + "\n" + prose(4, 30)),
            (7, "same " * 70), (8, long), (9, prose(5, 7) + " " + long[700:9000]), (10, shared.upper()), (-3, prose(6, 19)), (11, prose(6, 19))]
    return rows + [(20 + k, prose(30 + k, 12 + k) + "\n " + shared[: 120 + k % 3] + "\r\n" + prose(40 + k // 2, 25)) for k in range(14)]


@pytest.mark.parametrize("window", [13, 20])
def test_passages_equal_brute_force(documents, odd_rows, window):
    got = {r.id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(documents(odd_rows), window=window).collect()}
    assert got == brute_passages(odd_rows, window)


@pytest.mark.parametrize("min_docs", [2, 5])
def test_lines_equal_brute_force(documents, odd_rows, min_docs):
    got = {r.id: (r.text, r.n_lines, r.n_dropped) for r in remove_frequent_lines(documents(odd_rows), min_docs=min_docs).collect()}
    assert got == brute_lines(odd_rows, 40, min_docs)


def test_rows_that_share_an_id_or_have_none(documents, prose):
    a, b = prose(1, 30), prose(2, 30)
    rows = [(None, a), (1, b), (1, a), (1, b)]
    got = sorted((r.id is None, r.n_words, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect())
    assert got == [(False, 30, 0), (False, 30, 30), (False, 30, 30), (True, 30, 0)]
    lines = remove_frequent_lines(documents(rows), min_docs=2).collect()
    assert sorted((r.id is None, r.n_dropped) for r in lines) == [(False, 0), (False, 0), (False, 0), (True, 1)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_a_frequent_line_stays_where_rows_share_the_largest_id(documents, prose, partitions):
    same, without, line = prose(1, 30), prose(2, 30), prose(3, 30)
    rows = [(7, same)] * 5 + [(None, without)] * 5 + [(k, line) for k in (1, 2, 3, 9, 9, 9)]
    got = remove_frequent_lines(documents(rows, partitions)).collect()
    assert sorted((r.id or 0, r.text) for r in got) == sorted(
        [(7, same)] * 5 + [(0, without)] * 5 + [(1, ""), (2, ""), (3, "")] + [(9, line)] * 3)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []
    assert remove_frequent_lines(documents([])).collect() == []


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))
