"""Spelling variants, against a comparison of every two words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stayline.llm import spelling
from stayline.llm.spelling import WordIndex, spelling_variants

LETTERS = "abcéÿ×É"


def variants(word):
    """All words one inserted, deleted or replaced letter away."""
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for letter in LETTERS:
        out |= {word[:i] + letter + word[i:] for i in range(len(word) + 1)}
        out |= {word[:i] + letter + word[i + 1 :] for i in range(len(word))}
    return out - {word}


def plain_variants(texts):
    lower = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = variants(word) & counts.keys()
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(rows)


def invented_texts():
    draw = random.Random(3)
    known = ["".join(draw.choices(LETTERS, k=draw.randint(6, 12))) for _ in range(40)] + ["a" * 7, "a" * 8, "a" * 9, "É" * 7, "b" * 700, "b" * 699]
    texts = [None, "", " 12 ", "short words only"]
    for i, word in enumerate(known):
        near = draw.sample(sorted(variants(word)), 12)
        further = [draw.choice(sorted(variants(w))) for w in near]
        found = [word] * (250 if i % 3 == 0 else 9) + near[:6] * 20 + near * 2 + further * 2 + further[:3]
        draw.shuffle(found)
        texts += [" ".join(w.upper() if len(w) % 5 == 0 and w.isascii() else w for w in found[k::4]) for k in range(4)]
    return texts


@pytest.mark.parametrize("block", [50_000, 40])
def test_equal_to_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    texts = invented_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    assert sorted(map(tuple, spelling_variants(docs).collect()), key=lambda r: r[0]) == plain_variants(texts)


def test_index_finds_whole_words_only():
    words = sorted([b"banana", b"bananas", b"cabana", b"nana"])
    index = WordIndex(words)
    query, word = index.near([b"banana"], np.array([0]))
    assert {words[k] for k in word} == {b"bananas"}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("too short",)], "text string")).collect() == []
