"""Find documents that hold passages of a benchmark, also with some words exchanged.

A leak is a window of ``WINDOW`` consecutive words that document and benchmark item
share in the same order with at most two words exchanged; A-Z count in lower case.

Windows are hashed under 13 fixed masks, each of which ignores four of the 13 word
positions. Any two positions are ignored together by one of the masks, so a window
with up to two exchanged words always meets its original under some mask. Every hit
is then compared word by word.

The benchmark is the stated set of questions: it is taken in blocks of bounded size,
each of which travels to the documents, so texts are never shuffled. Items with
the same text count as the one with the smallest id.

An item shorter than a window is a leak where a document holds all its words in order,
none exchanged; ASCII punctuation around a word does not count there, so a quoted question
is found. Items of fewer than ``SHORTEST`` words, not counting bare punctuation, are never
matched: phrases like "true or false?" also stand in documents that saw no benchmark.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.packets import place_of_column, places, text_bytes
from stayline.llm.words import IS_SPACE, LOWER, Texts, multipliers, span_hashes, split_words, text_chunks, window_hashes, window_owner

WINDOW = 13
IGNORED = (0, 1, 3, 9)  # its 13 shifts modulo 13 ignore every pair of positions
EXCHANGED = 2
SHORTEST = 5
BLOCK_BYTES = 1 << 20
FILTER_BITS = 23


IS_BARE = IS_SPACE.copy()
IS_BARE[[ord(c) for c in string.punctuation]] = True


def masked_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, a hash of every window of ``words``."""
    n = max(0, len(words) - WINDOW + 1)
    parts = [words[k : k + n] * factor for k, factor in enumerate(multipliers(WINDOW))]
    total = reduce(np.add, parts)
    for shift, own in enumerate(multipliers(2 * WINDOW)[WINDOW:]):
        masked = total + own
        for k in IGNORED:
            masked -= parts[(k + shift) % WINDOW]
        yield masked


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return span_hashes(LOWER[texts.data], words.starts, words.stops), words.first


def bare_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation around them, and which words have anything else."""
    words = split_words(texts)
    solid = np.flatnonzero(~IS_BARE[texts.data])
    a, b = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.stops)
    some = b > a
    hashes = np.zeros(len(some), dtype=np.uint64)
    hashes[some] = span_hashes(LOWER[texts.data], solid[a[some]], solid[b[some] - 1] + 1)
    return hashes, some


class Benchmark:
    """The seeds of some items: sorted hashes, the window of each, and a filter before them."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, dtype=np.int64)
        (run,) = text_chunks(pa.array(texts or [""], pa.string()), limit=1 << 62)
        self.words, first = word_hashes(run)
        starts, self.owner = window_owner(first, WINDOW)
        self.starts = starts
        self.seeds = np.concatenate([h[starts] for h in masked_hashes(self.words)])
        order = np.argsort(self.seeds)
        self.seeds, self.window = self.seeds[order], order % max(1, len(starts))
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True
        bare, some = bare_hashes(run)
        length, solid = np.diff(first), np.diff(np.r_[0, np.cumsum(some)][first])
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by length: sorted hashes of whole items, and the items
        for size in range(SHORTEST, WINDOW):
            items = np.flatnonzero((length == size) & (solid >= SHORTEST))
            if len(items):
                whole = window_hashes(bare, size)[first[items]]
                order = np.argsort(whole)
                self.short[size] = whole[order], items[order]

    def whole_items(self, texts: Texts, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(text, item, word number, words) of every short item that a text holds."""
        bare = bare_hashes(texts)[0] if self.short else None
        for size, (whole, items) in self.short.items():
            starts, owner = window_owner(first, size)
            found = window_hashes(bare, size)[starts]
            lo, hi = (np.searchsorted(whole, found, side) for side in ("left", "right"))
            n = hi - lo
            where = np.repeat(np.arange(len(found)), n)
            item = items[np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n - lo, n)]
            yield owner[where], item, starts[where] - first[owner[where]], np.full(len(where), size)

    def leaks(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, word number) of every window that an item also holds."""
        starts, owner = window_owner(first, WINDOW)
        rows, items, at = [], [], []
        for masked in masked_hashes(words) if len(starts) else ():
            masked = masked[starts]
            maybe = np.flatnonzero(self.filter[masked >> np.uint64(64 - FILTER_BITS)])
            lo, hi = (np.searchsorted(self.seeds, masked[maybe], side) for side in ("left", "right"))
            n = hi - lo
            where = np.repeat(maybe, n)
            window = self.window[np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n - lo, n)]
            steps = np.arange(WINDOW)
            same = words[starts[where][:, None] + steps] == self.words[self.starts[window][:, None] + steps]
            ok = same.sum(axis=1) >= WINDOW - EXCHANGED
            where, window = where[ok], window[ok]
            rows.append(owner[where])
            items.append(self.owner[window])
            at.append(starts[where] - first[owner[where]])
        if not rows:
            return (np.empty(0, dtype=np.int64),) * 3
        return np.concatenate(rows), np.concatenate(items), np.concatenate(at)


def leak_finder(ids: list[int], texts: list[str]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(ids, texts)
        for batch in batches:
            for run in text_chunks(batch.column(1)):
                words, first = word_hashes(run)
                row, item, at = benchmark.leaks(words, first)
                found = [(row, item, at, np.full(len(row), WINDOW)), *benchmark.whole_items(run, first)]
                row, item, at, size = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.lexsort((at, item, row))
                row, item, at, size = row[order], item[order], at[order], size[order]
                new = np.flatnonzero(np.r_[np.ones(min(len(row), 1), dtype=bool), (row[1:] != row[:-1]) | (item[1:] != item[:-1])])
                # words covered: each window adds what the one before did not reach
                gain = np.minimum(np.diff(at, prepend=-WINDOW), size)
                gain[new] = size[new]
                covered = np.add.reduceat(gain, new) if len(new) else gain[:0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(run.first_row + row[new])), pa.array(benchmark.ids[item[new]]), pa.array(at[new]), pa.array(covered)],
                    ["doc_id", "item_id", "first_word", "n_words"],
                )

    return find


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and item it holds passages of: ``doc_id``, ``item_id``, ``first_word``
    (number of the document's first word in a leak) and ``n_words`` (its words in leaks).

    Clean documents have no row, nor do null or empty texts. Each row of ``docs`` counts on
    its own, also when ids repeat or are null; items without an id have the id null."""
    docs = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("item"))
    items = items.where("item is not null").groupBy("item").agg(F.min("id").alias("id"))
    blocks = places(text_bytes(items, "item"), BLOCK_BYTES)
    schema = "doc_id long, item_id long, first_word long, n_words long"
    found = []
    for block in range(blocks):  # each holds about BLOCK_BYTES of the benchmark
        part = items.where(place_of_column(F.xxhash64("item"), blocks) == block).collect()
        missing = -(1 << 63)
        known = docs.mapInArrow(leak_finder([missing if r.id is None else r.id for r in part], [r.item for r in part]), schema)
        found.append(known.withColumn("item_id", F.expr(f"nullif(item_id, {missing + 1} - 1)")))
    return reduce(DataFrame.union, found)
