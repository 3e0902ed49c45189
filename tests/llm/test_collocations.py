"""The phrases found, against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stayline.llm.collocations import collocations


def plain_collocations(rows, top, min_count):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        parts = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (i, j) != (0, len(p)) and count[p[i:j]] <= a}
        scored = []
        for p, a in frequent.items():
            if p in parts:
                continue
            cuts = [(1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def invented_rows():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "New", "york", "don't", "a-b", "de", "en"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(None, None), ("en", ""), ("en", "  \t "), ("fr", "... , ;")]
    for i in range(400):
        found = draw.choices(vocabulary, weights, k=draw.randint(1, 80))
        for at in range(0, len(found), 9):
            found[at:at] = draw.choice([["New", "York", "city"], ["rare", "pair"], [], ["x", "y", "z", "x", "y", "z"]])
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for w in found)
        rows.append((draw.choice(["en", "en", "en", "de", None]), text))
    return rows + rows[5:25]


@pytest.mark.parametrize("top, share", [(5, 1 / 64), (40, 1 / 16), (100_000, 1 / 4)])
def test_equal_to_a_plain_count(spark, top, share):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, key long").repartition(3)
    found = collocations(docs, top=top, min_count=4, first_share=share)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, top, 4)


def test_without_rows_or_phrases(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).collect() == []
    assert collocations(spark.createDataFrame([("en", "too few words")], schema)).collect() == []
