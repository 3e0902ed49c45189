import os
import re

import numpy as np
from tokenizers import Tokenizer

from stayline.llm.training_order import permute, read_records, training_order, write_shards


def test_every_size_is_permuted():
    for size in (1, 2, 3, 17, 1000, 70_001):
        assert sorted(permute(np.arange(size), size, 5)) == list(range(size))
    assert list(permute(np.arange(100), 100, 1)) != list(permute(np.arange(100), 100, 2))


def test_documents_come_back_from_the_shards(spark, documents, prose, tmp_path):
    rows = [(k, prose(k, 5 + 31 * (k % 9))) for k in range(60)] + [(100, None), (101, ""), (102, prose(1, 3000))]
    ordered = training_order(documents(rows), length=64, per_shard=10).cache()
    write_shards(ordered, str(tmp_path / "shards"))
    shards = {}
    for file in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(str(tmp_path / "shards")).where("length > 0").collect():
        number = int(re.search(r"shard=(\d+)", file.path)[1])
        assert number not in shards
        shards[number] = read_records(file.content, 64)
    parts, slots = {}, []
    for x in ordered.collect():
        slots.append(x.slot)
        ids, at = shards[x.slot // 10][x.slot % 10], 0
        assert ids.tobytes() == bytes(x.ids)
        for doc, start, n in zip(x.doc_ids, x.starts, x.lengths):
            parts[doc, start] = ids[at : at + n].tolist()
            at += n
        assert at == x.n_ids
    assert slots == list(range(len(slots)))
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, text in rows:
        got = [i for (d, _), ids in sorted(parts.items()) if d == doc for i in ids]
        assert got == own.encode(text or "", add_special_tokens=False).ids + [1]


def test_no_documents_and_missing_ids(documents):
    assert training_order(documents([])).collect() == []
    (row,) = training_order(documents([(None, "a"), (3, None)], 1), length=8).collect()
    assert sorted(row.doc_ids, key=str) == [3, None] and row.n_ids == 3
