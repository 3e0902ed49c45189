import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayline.llm.packing import pack_documents, pack_lengths
from stayline.llm.tokens import WordTokens, vocabulary
from stayline.llm.words import text_chunks

# Made-up text that mixes contractions, marks, other scripts and a special token's name.
SIGNS = "aAbÉé́'st !,.—-1٣ \n\t\x85ςΣİǅẞ<|endoftext|>"
encoder = WordTokens(vocabulary())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=SIGNS, max_size=12), max_size=4))
def test_ids_equal_the_tokenizers_own(texts):
    got = [run.ids[a:b].tolist() for run in map(encoder, text_chunks(pa.array(texts, pa.string()))) for a, b in zip(run.first, run.first[1:])]
    assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_is_valid_and_tight():
    r = random.Random(0)
    lengths = [min(4096, int(r.lognormvariate(6, 1)) + 1) for _ in range(5000)]
    sequence, offset = pack_lengths(lengths, 4096)
    held = defaultdict(list)
    for item, where in enumerate(sequence):
        held[where].append((offset[item], lengths[item]))
    for items in held.values():
        end = 0
        for at, size in sorted(items):
            assert at == end
            end += size
        assert end <= 4096
    assert len(held) <= -(-sum(lengths) // 4096) + 2


def test_pieces_cover_every_document(documents, prose):
    rows = [(1, None), (2, ""), (3, "a"), (4, prose(1, 3000)), (5, prose(2, 100)), (5, prose(2, 100)), (None, prose(3, 50))]
    got = pack_documents(documents(rows), capacity=512).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for k in range(0, len(ids), 512):
            part = ids[k : k + 512]
            expected.append((i or 0, k // 512, k, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)


def test_no_documents(documents):
    assert pack_documents(documents([])).collect() == []
