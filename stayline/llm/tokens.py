"""Token ids of whole text columns from a public word BPE.

Such a vocabulary (lower case, word ends marked, white space dropped) splits text at white space and at punctuation before it merges
letters, so a text's ids are those of its separate words in order. Words repeat:
each Python worker encodes a word once, keeps its ids and builds every text from
them. The memory for kept words is bounded; when it is full, keeping starts anew,
which changes the time and never the ids.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from stayline.llm.words import IS_SPACE, LOWER, Texts, span_hashes

KEPT_IDS = 16_000_000

# Byte-level BPE spells each byte as one visible sign: itself where Latin-1 has one,
# else the next free sign from 256 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
LATIN = re.compile("[a-zß-öø-ÿ]+")

# Kinds of byte between which the vocabularies always cut: ASCII letters on one
# side, ASCII punctuation on the other. The apostrophe is neither, as it may start
# a contraction; so are digits and all bytes of other characters.
LETTER, MARK, OTHER = 1, 2, 0
KIND = np.zeros(256, dtype=np.uint8)
KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = LETTER
KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != ord("'")]] = MARK


class TokenRuns(NamedTuple):
    """Ids of a run of texts: text ``i`` has ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


class WordTokens:
    """Encodes texts with the word BPE in ``definition`` (the file's content), word by word.

    Kept words sit in a table at the low bits of their hash. ``where`` holds the
    start of a word's ids in the pool and their number in its low 24 bits."""

    SLOTS = 1 << 21

    def __init__(self, definition: str, kept_ids: int = KEPT_IDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept_ids = kept_ids
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(self.SLOTS, dtype=np.uint64)
        self.where = np.zeros(self.SLOTS, dtype=np.int64)
        self.pool = np.empty(1 << 16, dtype=np.uint32)
        self.used = 0

    def encode(self, word: str) -> list[int]:
        """Ids of one word. Plain Latin letters need no normalising and go straight to the merges."""
        low = word.lower()
        if LATIN.fullmatch(low):
            signs = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_SIGNS)
            return [t.id for t in self.tokenizer.model.tokenize(signs)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        """Encode distinct words and keep their ids; returns where they are."""
        ids = [self.encode(word) for word in words]
        lengths = np.array([len(x) for x in ids], dtype=np.int64)
        new = np.array([i for x in ids for i in x], dtype=np.uint32)
        if self.used + len(new) > len(self.pool):
            pool = np.empty(max(2 * len(self.pool), self.used + len(new)), dtype=np.uint32)
            pool[: self.used] = self.pool[: self.used]
            self.pool = pool
        self.pool[self.used : self.used + len(new)] = new
        where = ((self.used + np.cumsum(lengths) - lengths) << 24) | lengths
        self.used += len(new)
        slot = (keys % np.uint64(self.SLOTS)).astype(np.int64)
        self.keys[slot] = keys
        self.where[slot] = where
        # of two new words in one slot the last stays, for both arrays alike
        return where

    def __call__(self, texts: Texts) -> TokenRuns:
        data = texts.data
        raw = data.tobytes()
        if any(s in raw for s in self.specials):
            return self._whole(texts)
        if self.used > self.kept_ids:
            self._forget()
        space, kind = IS_SPACE[data], KIND[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[texts.offsets] = True
        cut[1:-1] |= space[1:] != space[:-1]
        cut[1:-1] |= kind[1:] + kind[:-1] == LETTER + MARK
        edges = np.flatnonzero(cut)
        solid = ~space[edges[:-1]] if len(data) else np.empty(0, dtype=bool)
        starts, stops = edges[:-1][solid], edges[1:][solid]
        keys = span_hashes(LOWER[data], starts, stops)
        slot = (keys % np.uint64(self.SLOTS)).astype(np.int64)
        where = self.where[slot]
        new = np.flatnonzero((self.keys[slot] != keys) | (where == 0))
        if len(new):
            distinct, index, word = np.unique(keys[new], return_index=True, return_inverse=True)
            spans = zip(starts[new[index]].tolist(), stops[new[index]].tolist(), strict=True)
            where[new] = self._learn(distinct, [raw[a:b].decode("utf-8", "replace") for a, b in spans])[word]
        lengths = where & 0xFFFFFF
        total = np.r_[0, np.cumsum(lengths)]
        ids = self.pool[np.arange(total[-1]) + np.repeat((where >> 24) - total[:-1], lengths)]
        return TokenRuns(ids, total[np.searchsorted(starts, texts.offsets)])

    def _whole(self, texts: Texts) -> TokenRuns:
        """Texts that spell out a special token are encoded as they are."""
        raw = texts.data.tobytes()
        got = [
            np.array(self.tokenizer.encode(raw[a:b].decode("utf-8", "replace"), add_special_tokens=False).ids, dtype=np.uint32)
            for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
        ]
        return TokenRuns(np.concatenate(got), np.r_[0, np.cumsum([len(x) for x in got])])


def vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, by default the word BPE in the folder TOKENIZER_DIR.

    It is read once where the job is started and travels with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


_open: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The encoder of this Python worker, kept from task to task."""
    key = hash(definition)
    if key not in _open:
        _open.clear()
        _open[key] = WordTokens(definition)
    return _open[key]
