"""Remove passages that already occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. A window is a repeat when
the same words also start earlier: in a document with a smaller id, or earlier in
the same one. Every word that lies in a repeat is removed.

Hashing every window of a large corpus and shuffling all of them would move more
bytes than the text has. Instead, short anchors are hashed only where the word
number modulo ``PERIOD`` is in ``COVER``, a difference cover: any two word numbers
have a common shift below ``PERIOD`` that takes both into the cover. Two equal
windows therefore always share an anchor at the same place inside them. Windows
are hashed only around anchors that occur more than once.

Three passes, each keyed by blocks of documents so that texts are read as arrays:

1. anchors of all documents, counted by bucket of their hash;
2. full windows around the shared anchors, ordered by bucket of their hash;
3. the words that repeats cover, cut from the texts.

An anchor or window met many times within one task is settled there, and one
entry speaks for it in its bucket, so a passage that a third of all documents
hold weighs no more than one entry for each task.

Rows without text have no words. Rows that share an id count as consecutive parts
of one document, in the order of their texts; rows without an id share the
smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.packets import pack, place_of, place_of_column, places, text_bytes, unpack
from stayline.llm.storage import Scratch
from stayline.llm.words import split_words, span_hashes, text_chunks, window_hashes, window_owner

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
NO_ID = -(1 << 63)

SPOTS = pa.schema([("place", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary())])
ENTRIES = pa.schema(
    [("place", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary()), ("settled", pa.bool_())]
)
SPOTS_SQL = "place int, ids binary, starts binary"
ENTRIES_SQL = "place int, keys binary, ids binary, starts binary, settled boolean"


def first_of_equal(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, True at the first of each value."""
    return np.r_[np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1]]


def entries(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, settled: bool, buckets: int) -> pa.RecordBatch:
    """Packed entries: open ones go to the bucket of their key, settled ones are spread by document."""
    place = place_of(ids if settled else keys, buckets)
    keys = keys[:0] if settled else keys
    columns = (np.zeros(len(ids), dtype=np.uint8) if settled else keys, ids, starts)
    return pack(ENTRIES, place, columns, settled=settled)


def anchor_finder(window: int, buckets: int):
    """Anchors of whole documents, one entry for each hash of a chunk; the rest are settled as shared."""
    length = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = np.asarray(batch.column(0))
            for texts in text_chunks(batch.column(1)):
                words = split_words(texts)
                starts, owner = window_owner(words.first, length)
                at = starts - words.first[owner]
                use = in_cover[at % PERIOD] & (np.diff(words.first)[owner] >= window)
                starts, owner, at = starts[use], owner[use], at[use].astype(np.int32)
                keys = window_hashes(span_hashes(texts.data, words.starts, words.stops), length)[starts]
                ids = all_ids[texts.first_row + owner]
                order = np.argsort(keys)
                first = first_of_equal(keys[order])
                many = ~first | np.r_[~first[1:], np.zeros(min(len(first), 1), dtype=bool)]
                one, shared = np.sort(order[first]), np.sort(order[many])
                yield entries(keys[one], ids[one], at[one], False, buckets)
                yield entries(keys[shared], ids[shared], at[shared], True, buckets)

    return find


def split_entries(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    settled = table.column("settled")
    return table.filter(pa.compute.invert(settled)), table.filter(settled)


def shared_anchors(blocks: int):
    """Of one bucket: where the anchors lie that occur more than once."""

    def find(table: pa.Table) -> pa.Table:
        open_, settled = split_entries(table)
        keys, ids, at = unpack(open_["keys"], np.uint64), unpack(open_["ids"], np.int64), unpack(open_["starts"], np.int32)
        order = np.argsort(keys)
        first = first_of_equal(keys[order])
        many = order[~first | np.r_[~first[1:], np.zeros(min(len(first), 1), dtype=bool)]]
        ids = np.concatenate([ids[many], unpack(settled["ids"], np.int64)])
        at = np.concatenate([at[many], unpack(settled["starts"], np.int32)])
        return pa.Table.from_batches([pack(SPOTS, place_of(ids, blocks), (ids, at))])

    return find


class Block:
    """Texts of one block in id order, with every word addressed by id and number.

    ``base[i]`` is added to the number of a word within row ``i``: 0, but for rows
    that share an id the words of the rows before."""

    def __init__(self, table: pa.Table):
        ids = np.asarray(table["id"].combine_chunks())
        if len(np.unique(ids)) < len(ids):
            table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        else:
            table = table.take(pa.array(np.argsort(ids)))
        self.ids = np.asarray(table["id"].combine_chunks())
        self.text = table["text"].cast(pa.large_string()).combine_chunks()

    def chunks(self):
        """(texts, words, base) for each run of rows."""
        last_id, held = None, 0
        for texts in text_chunks(self.text):
            words = split_words(texts)
            ids = self.ids[texts.first_row : texts.first_row + len(texts)]
            counts = np.diff(words.first)
            begun = np.cumsum(counts) - counts
            new = first_of_equal(ids)
            base = begun - begun[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
            if len(ids) and ids[0] == last_id:
                base[ids == last_id] += held
            else:
                held = 0
            if len(ids):
                held = int(base[-1] + counts[-1])
                last_id = ids[-1]
            yield texts, words, ids, base


def mark(spot_ids: np.ndarray, spots: np.ndarray, ids: np.ndarray, first: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Word numbers, within the chunk, of the (id, number) spots that fall into its rows.

    ``spot_ids`` is sorted; rows of the chunk are in id order."""
    counts = np.diff(first)
    lo, hi = np.searchsorted(spot_ids, ids, "left"), np.searchsorted(spot_ids, ids, "right")
    n = hi - lo
    row = np.repeat(np.arange(len(ids)), n)
    spot = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n - lo, n)
    at = spots[spot] - base[row]
    ok = (at >= 0) & (at < counts[row])
    return first[row[ok]] + at[ok]


def spots_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, at = unpack(table["ids"], np.int64), unpack(table["starts"], np.int32)
    order = np.argsort(ids, kind="stable")
    return ids[order], at[order]


def windows_near_anchors(window: int, buckets: int):
    """Hashes of the windows that hold a shared anchor; all but a block's earliest of each are settled."""
    length = window - PERIOD + 1

    def find(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        spot_ids, spots = spots_of(anchors)
        keys_, ids_, at_ = [], [], []
        for texts, words, ids, base in Block(docs).chunks():
            n = int(words.first[-1])
            # an anchor's number counts from its own row, so the base plays no part here
            found = np.unique(mark(spot_ids, spots, ids, words.first, np.zeros_like(base)))
            change = np.zeros(n + 1, dtype=np.int32)
            np.add.at(change, np.maximum(found - (window - length), 0), 1)
            np.add.at(change, np.minimum(found + 1, n), -1)
            starts, owner = window_owner(words.first, window)
            near = np.cumsum(change[:-1])[starts] > 0
            starts, owner = starts[near], owner[near]
            keys_.append(window_hashes(span_hashes(texts.data, words.starts, words.stops), window)[starts])
            ids_.append(ids[owner])
            at_.append((starts - words.first[owner] + base[owner]).astype(np.int32))
        keys, ids, at = (np.concatenate(x) if x else np.empty(0, dtype=t) for x, t in ((keys_, np.uint64), (ids_, np.int64), (at_, np.int32)))
        order = np.argsort(keys, kind="stable")  # rows came in (id, number) order
        first = first_of_equal(keys[order])
        one, later = np.sort(order[first]), np.sort(order[~first])
        return pa.Table.from_batches(
            [entries(keys[one], ids[one], at[one], False, buckets), entries(keys[later], ids[later], at[later], True, buckets)]
        )

    return find


def repeated_windows(blocks: int):
    """Of one bucket: every window but the earliest of equal ones."""

    def find(table: pa.Table) -> pa.Table:
        open_, settled = split_entries(table)
        keys, ids, at = unpack(open_["keys"], np.uint64), unpack(open_["ids"], np.int64), unpack(open_["starts"], np.int32)
        order = np.lexsort((at, ids, keys))
        later = order[~first_of_equal(keys[order])]
        ids = np.concatenate([ids[later], unpack(settled["ids"], np.int64)])
        at = np.concatenate([at[later], unpack(settled["starts"], np.int32)])
        return pa.Table.from_batches([pack(SPOTS, place_of(ids, blocks), (ids, at))])

    return find


KEPT = pa.schema([("id", pa.int64()), ("text", pa.large_string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def cutter(window: int):
    """The texts of a block without the words that repeats cover."""

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        spot_ids, spots = spots_of(repeats)
        out = []
        for texts, words, ids, base in Block(docs).chunks():
            n = int(words.first[-1])
            change = np.zeros(n + 1, dtype=np.int32)
            found = mark(spot_ids, spots, ids, words.first, base)
            np.add.at(change, found, 1)
            np.add.at(change, np.minimum(found + window, n), -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            lengths = words.stops[kept] - words.starts[kept] + 1  # and a space after each word
            ends = np.cumsum(lengths)
            data = np.full(int(ends[-1]) if len(ends) else 0, 0x20, dtype=np.uint8)
            place = np.arange(int((lengths - 1).sum()))
            before = np.cumsum(lengths - 1) - (lengths - 1)
            data[place + np.repeat(np.arange(len(kept)), lengths - 1)] = texts.data[
                place + np.repeat(words.starts[kept] - before, lengths - 1)
            ]
            row_first = np.searchsorted(kept, words.first)
            edges = np.r_[0, ends][row_first]
            text = [
                bytes(data[a : b - 1]).decode("utf-8", "replace") if b > a else "" for a, b in zip(edges[:-1], edges[1:], strict=True)
            ]
            total = np.diff(words.first)
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(text, pa.large_string()), pa.array(total), pa.array(total - np.diff(row_first))], schema=KEPT
            ))
        return pa.Table.from_batches(out, schema=KEPT).cast(pa.schema([f if f.name != "text" else pa.field("text", pa.string()) for f in KEPT]))

    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``.

    ``window`` is the length in words from which a repeat counts, at least ``PERIOD``.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    scratch = Scratch(docs.sparkSession, "repeats")
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    n = places(text_bytes(docs, "text"))
    blocks = docs.withColumn("place", place_of_column(F.col("id"), n))

    anchors = docs.mapInArrow(anchor_finder(window, n), ENTRIES_SQL)
    shared = scratch.save(anchors.groupBy("place").applyInArrow(shared_anchors(n), SPOTS_SQL))
    near = blocks.groupBy("place").cogroup(shared.groupBy("place")).applyInArrow(windows_near_anchors(window, n), ENTRIES_SQL)
    repeats = scratch.save(near.groupBy("place").applyInArrow(repeated_windows(n), SPOTS_SQL))
    scratch.drop(shared)
    kept = blocks.groupBy("place").cogroup(repeats.groupBy("place")).applyInArrow(cutter(window), "id long, text string, n_words long, n_removed long")
    return kept.withColumn("id", F.expr(f"nullif(id, {NO_ID + 1} - 1)"))
