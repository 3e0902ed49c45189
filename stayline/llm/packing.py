"""Pack tokenised documents into as few training sequences as possible.

A document is its token ids and one end id. Only documents longer than a sequence
are cut, into full sequences and a rest. What is left to pack are lengths, so only
they are shuffled, never texts or ids.

Packing matches large items first: of those above a third of the capacity at most
two fit together, so the largest takes the largest partner that still fits. Smaller
items then go, longest first, where they leave the smallest gap. Items are dealt to
groups by hash; each group is packed on its own and ends with at most a few
sequences that are not full, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import Scratch
from stayline.llm.tokens import vocabulary, word_tokens
from stayline.llm.words import text_chunks

CAPACITY = 4096
END_ID = 1
GROUP_ITEMS = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_maker(definition: str, capacity: int, end_id: int):
    """Pieces of every document, with a checksum of each piece's ids."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(definition)
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                runs = encode(texts)
                n = len(texts)
                # one end id after each document's ids
                ids = np.full(len(runs.ids) + n, end_id, dtype="<u4")
                first = runs.first + np.arange(n + 1)
                inner = np.ones(len(ids), dtype=bool)
                inner[first[1:] - 1] = False
                ids[inner] = runs.ids
                size = np.diff(first)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                begin = first[row] + start
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts.first_row + row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return make


class Shelf:
    """Things kept by size, with the nearest filled size found from a bit set."""

    def __init__(self):
        self.at: dict[int, list[int]] = {}
        self.filled = 0

    def put(self, size: int, thing: int) -> None:
        self.at.setdefault(size, []).append(thing)
        self.filled |= 1 << size

    def take(self, size: int) -> int:
        things = self.at[size]
        thing = things.pop()
        if not things:
            self.filled ^= 1 << size
        return thing

    def largest(self, limit: int) -> int:
        """The largest filled size up to ``limit``, or -1."""
        return (self.filled & ((2 << limit) - 1)).bit_length() - 1

    def smallest(self, least: int) -> int:
        """The smallest filled size from ``least`` on, or -1."""
        above = self.filled >> least
        return least + (above & -above).bit_length() - 1 if above else -1


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each item; every length is from 1 to ``capacity``."""
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    n_large = next((k for k, i in enumerate(order) if 3 * lengths[i] <= capacity), len(order))
    large, gaps, used = Shelf(), Shelf(), 0
    for i in reversed(order[:n_large]):
        large.put(lengths[i], i)
    while large.filled:
        size = large.largest(capacity)
        i = large.take(size)
        sequence[i], left = used, capacity - size
        if 3 * left > capacity and (partner := large.largest(left)) > 0:
            k = large.take(partner)
            sequence[k], offset[k] = used, size
            left -= partner
        if left:
            gaps.put(left, used)
        used += 1
    for i in order[n_large:]:
        size = lengths[i]
        gap = gaps.smallest(size)
        if gap < 0:
            gap, bin_ = capacity, used
            used += 1
        else:
            bin_ = gaps.take(gap)
        sequence[i], offset[i] = bin_, capacity - gap
        if gap > size:
            gaps.put(gap - size, bin_)
    return sequence, offset


def group_packer(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(table["length"].to_pylist(), capacity)
        group = table["group"][0].as_py()
        return (
            table.drop_columns(["group"])
            .append_column("sequence_id", pa.array(np.array(sequence, dtype=np.int64) + (group << 32)))
            .append_column("offset", pa.array(offset, pa.int64()))
        )

    return pack


def pack_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None,
    capacity: int = CAPACITY, end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset`` in the sequence, gapless from 0.

    Null or empty text is the end id alone. Every row is a document of its own, also when
    ids repeat or are null. ``tokenizer`` is the path of a word BPE file.
    """
    scratch = Scratch(docs.sparkSession, "pieces")
    docs = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    pieces = scratch.save(docs.mapInArrow(piece_maker(vocabulary(tokenizer), capacity, end_id), PIECES))
    groups = max(1, -(-pieces.count() // GROUP_ITEMS))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(group_packer(capacity), f"{PIECES}, sequence_id long, offset long")
