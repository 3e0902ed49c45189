"""Token ids of whole text columns from a public byte-level BPE.

Such a vocabulary keeps white space. Its split pattern never looks back, and it
always cuts between a visible sign and the white space after it, so a text's ids are
those of its words in order, each with the white space before it. Words repeat: each
Python worker encodes a word once and builds every text from the ids it kept.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from stayline.llm.tokens import BYTE_SIGNS, KEPT_IDS, KIND, LETTER, MARK, TokenRuns, WordTokens
from stayline.llm.words import IS_SPACE, Texts, span_hashes

LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
FIRST_LATIN_BYTE = 0xC3  # starts the two bytes of the signs from À to ÿ, none of which is white space


class ByteTokens(WordTokens):
    """Encodes texts with the byte-level BPE in ``definition`` (the file's content), word by word."""

    def __init__(self, definition: str, kept_ids: int = KEPT_IDS):
        super().__init__(definition, kept_ids)
        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, word: str) -> list[int]:
        """Ids of one word. Latin letters, with or without a space before them, go straight to the merges."""
        if LATIN_WORD.fullmatch(word):
            return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_SIGNS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __call__(self, texts: Texts) -> TokenRuns:
        data = texts.data
        raw = data.tobytes()
        if any(s in raw for s in self.specials):
            return self._whole(texts)
        if self.used > self.kept_ids:
            self._forget()
        kind = KIND[data]
        visible = (data > 0x20) & (data < 0x7F)
        visible[1:] |= data[:-1] == FIRST_LATIN_BYTE
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[texts.offsets] = True
        cut[1:-1] |= IS_SPACE[data[1:]] & visible[:-1]
        cut[1:-1] |= kind[1:] + kind[:-1] == LETTER + MARK
        edges = np.flatnonzero(cut)
        starts, stops = (edges[:-1], edges[1:]) if len(data) else (edges[:0], edges[:0])
        keys = span_hashes(data, starts, stops)
        slot = (keys % np.uint64(self.SLOTS)).astype(np.int64)
        where = self.where[slot]
        new = np.flatnonzero((self.keys[slot] != keys) | (where == 0))
        if len(new):
            distinct, index, word = np.unique(keys[new], return_index=True, return_inverse=True)
            spans = zip(starts[new[index]].tolist(), stops[new[index]].tolist(), strict=True)
            where[new] = self._learn(distinct, [raw[a:b].decode() for a, b in spans])[word]
        lengths = where & 0xFFFFFF
        total = np.r_[0, np.cumsum(lengths)]
        ids = self.pool[np.arange(total[-1]) + np.repeat((where >> 24) - total[:-1], lengths)]
        return TokenRuns(ids, total[np.searchsorted(starts, texts.offsets)])


def byte_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, by default the byte-level BPE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


_open: dict[int, ByteTokens] = {}


def byte_tokens(definition: str) -> ByteTokens:
    """The encoder of this Python worker, kept from task to task."""
    key = hash(definition)
    if key not in _open:
        _open.clear()
        _open[key] = ByteTokens(definition)
    return _open[key]
