"""Packed examples hold every id once, keep all limits and need no padding."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayline.llm.byte_tokens import byte_tokens, byte_vocabulary
from stayline.llm.example_packing import Limits, pack_examples, pack_parts
from stayline.llm.words import text_chunks

# invented texts that are hard to split into words
ODD_TEXTS = [
    None, "", " ", "\n\n", "a  b", "x  y \n\n z's  ='s don't  ", "é è  w", "1 2,3 a-b", "tab\t\tx\x0b y", "a <|endoftext|> b",
    "a\x85 b", "ÿ  \n", "I'll 'LL we've'd", "日本 語 　 x", "word " * 3000, "x" * 5000,
]


def plain_ids(texts):
    tokenizer = Tokenizer.from_str(byte_vocabulary())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_those_of_the_tokenizer():
    encode, got = byte_tokens(byte_vocabulary()), []
    for texts in text_chunks(pa.array(ODD_TEXTS)):
        runs = encode(texts)
        got += [runs.ids[a:b].tolist() for a, b in zip(runs.first[:-1], runs.first[1:], strict=True)]
    assert got == plain_ids(ODD_TEXTS)


def check_sequences(rows, wanted, limits):
    """Rows join to the wanted ids of each example, gapless in example and sequence."""
    examples, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        examples[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(examples) == set(wanted)
    for doc_id, parts in examples.items():
        ids = []
        for part in sorted(parts, key=lambda r: r.start):
            assert part.start == len(ids) and part.doc_tokens == len(wanted[doc_id])
            ids += np.frombuffer(part.ids, "<u4").tolist()
        assert ids == wanted[doc_id]
    for parts in sequences.values():
        filled = 0
        for part in sorted(parts, key=lambda r: r.offset):
            assert part.offset == filled and part.length == len(part.ids) // 4 > 0
            filled += part.length
        assert filled <= limits.tokens and len(parts) <= limits.segments
        assert sum(p.loss_tokens for p in parts) <= limits.loss
        yield filled


def test_documents_fill_their_sequences(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumnRenamed("text", "ids")
    rows = pack_examples(docs, text_column="ids").collect()
    wanted = {i: [*ids, 0] for i, ids in enumerate(plain_ids(ODD_TEXTS))}
    filled = list(check_sequences(rows, wanted, Limits()))
    assert all(n & (n - 1) == 0 for n in filled)


def test_prompts_bear_no_loss(spark):
    # invented prompts and answers
    pairs = [(i, "Say it again. " * (i % 40), "Once more. " * (i * 7 % 90)) for i in range(120)]
    docs = spark.createDataFrame([*pairs, (120, None, "No prompt")], "doc_id long, prompt string, text string")
    limits = Limits(tokens=256, segments=5, loss=100)
    rows = pack_examples(docs, prompt_column="prompt", limits=limits).collect()
    asked, answered = plain_ids([p for _, p, _ in pairs] + [""]), plain_ids([t for _, _, t in pairs] + ["No prompt"])
    wanted = {i: [*a, *b, 0] for i, (a, b) in enumerate(zip(asked, answered, strict=True))}
    assert sum(check_sequences(rows, wanted, limits)) == sum(map(len, wanted.values()))
    assert sum(r.loss_tokens for r in rows) == sum(len(b) + 1 for b in answered)


def test_whole_examples_stay_whole():
    length = np.random.default_rng(1).integers(1, 1025, 3000)
    packed = pack_parts(length, np.zeros(3000, dtype=np.int64), Limits(), cut=False)
    assert sorted(s.part for sequence in packed for s in sequence) == list(range(3000))
    assert all(sum(s.length for s in sequence) <= 1024 for sequence in packed)
    assert len(packed) <= 1.01 * length.sum() / 1024 + 1


def test_no_rows(spark):
    assert pack_examples(spark.createDataFrame([], "doc_id long, text string")).collect() == []
