"""Remove lines that many documents share, keeping each in one document.

A line's key is the line without white space at its ends and with A-Z in lower
case. Keys of at least ``MIN_CHARS`` characters found in at least ``MIN_DOCS``
documents lose all their lines except in the document with the largest id.

Lines are never joined to documents. The distinct key hashes are dealt to shards;
each shard builds a minimal perfect hash over its keys, which numbers them without
gaps and without storing them, and with it two plain arrays: in how many documents
a key occurs and which of them has the largest id. The documents' hashes probe these
arrays, and only what must go returns to the documents.

A key met in ``MIN_DOCS`` documents within one task is surely frequent: all its
lines there but one are settled at once, and one entry with their number goes to
the shard. A line that every document holds thus adds a few entries for each task.

Every row counts as a document, also when rows share an id; rows that share the
largest id all keep the line. Null or empty text is one empty line. Rows without an
id count as having the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.llm.packets import pack, place_of, place_of_column, places, text_bytes, unpack
from stayline.llm.storage import Scratch
from stayline.llm.words import IS_SPACE, LOWER, Texts, mix, span_hashes, text_chunks

MIN_CHARS = 40
MIN_DOCS = 5
NO_ID = -(1 << 63)

ENTRIES = pa.schema([("place", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary()), ("counts", pa.binary())])
DROPS = pa.schema([("place", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary())])


class PerfectHash:
    """A minimal perfect hash: distinct 64-bit keys become the numbers 0 to n - 1.

    Each level is a bit array; a key sits in the first level where no other key
    shares its place, and its number is the count of set bits before it."""

    SPARE = 2  # places for each key of a level

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(keys)
        done = 0
        while len(keys):
            place = self._place(keys, len(self.levels), self.SPARE * len(keys) + 1)
            alone = np.bincount(place, minlength=self.SPARE * len(keys) + 1) == 1
            rank = (np.cumsum(alone) - alone + done).astype(np.uint32)
            self.levels.append((alone, rank))
            done += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], dtype=np.uint64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; keys outside the set get any number, or -1."""
        number = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            here = alone[place]
            number[left[here]] = rank[place[here]]
            left = left[~here]
        return number


class LineCounts:
    """Counts and largest ids of lines, found by perfect hash and confirmed by a fingerprint."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray):
        distinct = np.unique(keys)
        self.number = PerfectHash(distinct)
        self.fingerprint = np.zeros(len(distinct), dtype=np.uint32)
        self.fingerprint[self.number(distinct)] = distinct.astype(np.uint32)
        self.documents = np.zeros(len(distinct), dtype=np.int64)
        self.largest = np.full(len(distinct), NO_ID, dtype=np.int64)
        at = self.number(keys)
        np.add.at(self.documents, at, counts)
        np.maximum.at(self.largest, at, ids)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, largest id) of each key; 0 documents for an unknown one."""
        if not self.number.size:
            return np.zeros(len(keys), dtype=np.int64), np.full(len(keys), NO_ID, dtype=np.int64)
        at = self.number(keys)
        known = (at >= 0) & (self.fingerprint[at] == keys.astype(np.uint32))
        return np.where(known, self.documents[at], 0), self.largest[at]


class Lines(NamedTuple):
    """Lines of a run of texts: text ``i`` has lines ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray


def split_lines(texts: Texts) -> Lines:
    breaks = np.flatnonzero(texts.data == 0x0A)
    first = np.searchsorted(breaks, texts.offsets) + np.arange(len(texts.offsets))
    starts, stops = np.empty(int(first[-1]), dtype=np.int64), np.empty(int(first[-1]), dtype=np.int64)
    opens, closes = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    opens[first[:-1]] = closes[first[1:] - 1] = True
    starts[opens], starts[~opens] = texts.offsets[:-1], breaks + 1
    stops[closes], stops[~closes] = texts.offsets[1:], breaks
    return Lines(starts, stops, first)


def line_keys(texts: Texts, lines: Lines, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the lines whose key is long enough, and the hashes of those keys."""
    solid = np.flatnonzero(~IS_SPACE[texts.data])
    a, b = np.searchsorted(solid, lines.starts), np.searchsorted(solid, lines.stops)
    some = np.flatnonzero(b > a)
    starts, stops = solid[a[some]], solid[b[some] - 1] + 1
    chars = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
    long = chars[stops] - chars[starts] >= min_chars
    return some[long], span_hashes(LOWER[texts.data], starts[long], stops[long])


def key_finder(min_chars: int, min_docs: int, shards: int):
    """Distinct keys of each document; of a key frequent within the chunk, the largest id speaks for all."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = np.asarray(batch.column(0))
            for texts in text_chunks(batch.column(1)):
                lines = split_lines(texts)
                at, keys = line_keys(texts, lines, min_chars)
                row = np.searchsorted(lines.first, at, "right") - 1
                order = np.lexsort((row, keys))
                keys, row = keys[order], row[order]
                new = np.r_[np.ones(min(len(keys), 1), dtype=bool), (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])]
                keys, ids = keys[new], all_ids[texts.first_row + row[new]]
                order = np.lexsort((ids, keys))
                keys, ids = keys[order], ids[order]
                # rows that share key and id are one entry, so only a key's last entry has its largest id
                one = np.ones(min(len(keys), 1), dtype=bool)
                first = np.flatnonzero(np.r_[one, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
                rows = np.diff(np.r_[first, len(keys)])
                keys, ids = keys[first], ids[first]
                first = np.flatnonzero(np.r_[one, keys[1:] != keys[:-1]])
                entries = np.diff(np.r_[first, len(keys)])
                n = np.repeat(np.add.reduceat(rows, first) if len(first) else rows, entries)
                last = np.r_[keys[1:] != keys[:-1], one]
                # entries that count 0 are settled
                counts = np.where(n >= min_docs, np.where(last, n, 0), rows).astype(np.int64)
                place = np.where(counts > 0, place_of(keys, shards), place_of(ids, shards))
                yield pack(ENTRIES, place, (keys, ids, counts))

    return find


def frequent_lines(min_docs: int, blocks: int):
    """Of one shard: the (id, key) pairs whose lines go, packed by block of documents."""

    def find(table: pa.Table) -> pa.Table:
        keys, ids, counts = unpack(table["keys"], np.uint64), unpack(table["ids"], np.int64), unpack(table["counts"], np.int64)
        settled, open_ = counts == 0, counts > 0
        index = LineCounts(keys[open_], ids[open_], counts[open_])
        documents, largest = index.probe(keys[open_])
        gone = (documents >= min_docs) & (ids[open_] < largest)
        keys = np.concatenate([keys[open_][gone], keys[settled]])
        ids = np.concatenate([ids[open_][gone], ids[settled]])
        return pa.Table.from_batches([pack(DROPS, place_of(ids, blocks), (keys, ids))])

    return find


def line_cutter(min_chars: int):
    """The texts of a block without the lines that must go."""

    def cut(docs: pa.Table, drops: pa.Table) -> pa.Table:
        gone_keys, gone_ids = unpack(drops["keys"], np.uint64), unpack(drops["ids"], np.int64)
        gone = np.unique(mix(gone_keys ^ mix(gone_ids.astype(np.uint64))))
        all_ids = np.asarray(docs["id"].combine_chunks())
        column = docs["text"].combine_chunks()
        kept_text: list[str | None] = []
        n_lines, n_dropped = [], []
        for texts in text_chunks(column):
            lines = split_lines(texts)
            at, keys = line_keys(texts, lines, min_chars)
            row = np.searchsorted(lines.first, at, "right") - 1
            ids = all_ids[texts.first_row + row]
            drop = np.zeros(len(lines.starts), dtype=bool)
            drop[at] = np.isin(mix(keys ^ mix(ids.astype(np.uint64))), gone)
            dropped = np.diff(np.r_[0, np.cumsum(drop)][lines.first])
            n_lines.append(np.diff(lines.first))
            n_dropped.append(dropped)
            data = texts.data.tobytes()
            for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
                if dropped[i]:
                    here = [k for k in range(lines.first[i], lines.first[i + 1]) if not drop[k]]
                    kept_text.append(b"\n".join(data[lines.starts[k] : lines.stops[k]] for k in here).decode("utf-8", "replace"))
                else:
                    kept_text.append(data[a:b].decode("utf-8", "replace"))
        empty = [np.empty(0, dtype=np.int64)]
        return pa.table({
            "id": pa.array(all_ids, pa.int64()), "text": pa.array(kept_text, pa.string()),
            "n_lines": np.concatenate(n_lines or empty), "n_dropped": np.concatenate(n_dropped or empty), "row": docs["row"],
        })

    return cut


def remove_frequent_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """One row per document: ``id``, ``text`` (the kept lines joined by a line break),
    ``n_lines`` before dropping, ``n_dropped``, and ``row`` with the other columns of ``docs``."""
    scratch = Scratch(docs.sparkSession, "lines")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"), others.alias("row"))
    n = places(text_bytes(docs, "text"))
    found = docs.select("id", "text").mapInArrow(key_finder(min_chars, min_docs, n), "place int, keys binary, ids binary, counts binary")
    drops = scratch.save(found.groupBy("place").applyInArrow(frequent_lines(min_docs, n), "place int, keys binary, ids binary"))
    blocks = docs.withColumn("place", place_of_column(F.col("id"), n))
    schema = StructType.fromDDL("id long, text string, n_lines long, n_dropped long").add("row", docs.schema["row"].dataType)
    kept = blocks.groupBy("place").cogroup(drops.groupBy("place")).applyInArrow(line_cutter(min_chars), schema)
    return kept.withColumn("id", F.expr(f"nullif(id, {NO_ID + 1} - 1)"))
