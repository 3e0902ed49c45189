"""Pack instruction examples into sequences under several limits at once.

An example is the ids of its prompt, of its text and one end id. Only the ids after the
prompt bear loss. A sequence has limits on its ids, on its segments (examples or parts
of them) and on its loss-bearing ids, so packing is a bin packing of vectors: into
the open sequence goes, of the examples that fit, the one whose needs have the largest
dot product with what the sequence has left.

When none fits whole, the longest is cut to fill the gap and its rest waits for a
later sequence. A sequence that can't be filled, because a limit is met or nothing is
left, is cut back to a power of two, a length that trainers keep without padding. So
no sequence is padded. With ``cut`` off, only examples that break a limit alone are
cut, and gaps stay.

Examples are dealt to groups by hash, as many as their bytes and number ask for, and
each group is packed on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.byte_tokens import byte_tokens, byte_vocabulary
from stayline.llm.packets import BLOCK_BYTES, places
from stayline.llm.words import text_chunks

END_ID = 0
GROUP_EXAMPLES = 20_000

PARTS = "doc_id long, start long, length long, prompt long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, sequence_id long, offset long"


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss: int = 1024


def part_maker(definition: str, limits: Limits, end_id: int):
    """Ids of every example, in parts that each fit an empty sequence."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokens(definition)
        names = [column.split()[0] for column in PARTS.split(", ")]
        for batch in batches:
            for texts in text_chunks(batch.column(2)):
                runs = encode(texts)
                rows = batch.slice(texts.first_row, len(texts))
                # prompts are as many as the texts of this chunk, whatever their length
                prompts = [encode(part) for part in text_chunks(rows.column(1))]
                asked = [p.ids[a:b] for p in prompts for a, b in zip(p.first[:-1], p.first[1:], strict=True)]
                out: list[list] = [[] for _ in names]
                for i, doc_id in enumerate(rows.column(0).to_pylist()):
                    ids = np.r_[asked[i], runs.ids[runs.first[i] : runs.first[i + 1]], end_id].astype("<u4")
                    start = 0
                    while start < len(ids):
                        prompt = max(0, len(asked[i]) - start)
                        stop = min(len(ids), start + min(limits.tokens, prompt + limits.loss))
                        part = (doc_id, start, stop - start, min(prompt, stop - start), len(ids), ids[start:stop].tobytes())
                        for column, value in zip(out, part, strict=True):
                            column.append(value)
                        start = stop
                types = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)

    return make


class Segment(NamedTuple):
    """``length`` ids of part ``part`` from its id ``begin`` on."""

    part: int
    begin: int
    length: int


class Waiting:
    """Parts not placed yet, kept by kind: how many ids they have and how many of these, at the start, bear no loss."""

    def __init__(self, length: np.ndarray, prompt: np.ndarray):
        kinds, kind = np.unique(np.stack([length, prompt], axis=1), axis=0, return_inverse=True)
        self.tokens, self.prompt = kinds[:, 0].copy(), kinds[:, 1].copy()
        self.of = {(int(t), int(p)): k for k, (t, p) in enumerate(kinds)}
        self.parts: list[list[tuple[int, int]]] = [[] for _ in kinds]
        for part, k in enumerate(kind.ravel().tolist()):
            self.parts[k].append((part, 0))
        self.some = np.ones(len(kinds), dtype=bool)
        self.left = int(length.sum())

    def put(self, part: int, begin: int, tokens: int, prompt: int) -> None:
        """The ids of ``part`` from ``begin`` on wait again."""
        k = self.of.setdefault((tokens, prompt), len(self.parts))
        if k == len(self.parts):
            self.tokens, self.prompt = np.append(self.tokens, tokens), np.append(self.prompt, prompt)
            self.parts.append([])
            self.some = np.append(self.some, True)
        self.parts[k].append((part, begin))
        self.some[k] = True
        self.left += tokens

    def take(self, kind: int, size: int) -> Segment:
        """The first ``size`` ids of a part of this kind; its rest waits on."""
        part, begin = self.parts[kind].pop()
        self.some[kind] = bool(self.parts[kind])
        tokens, prompt = int(self.tokens[kind]), int(self.prompt[kind])
        self.left -= tokens
        if size < tokens:
            self.put(part, begin + size, tokens - size, max(0, prompt - size))
        return Segment(part, begin, size)


def pack_parts(length: np.ndarray, prompt: np.ndarray, limits: Limits, cut: bool = True) -> list[list[Segment]]:
    """Sequences of segments that hold each id of each part once.

    ``prompt``: how many ids at a part's start bear no loss."""
    waiting, out = Waiting(length, prompt), []
    while waiting.left:
        sequence: list[Segment] = []
        room, loss_room = limits.tokens, limits.loss
        while room and waiting.left and len(sequence) < limits.segments:
            tokens, asked = waiting.tokens, waiting.prompt
            loss = tokens - asked
            fits = waiting.some & (tokens <= room) & (loss <= loss_room)
            if fits.any():
                # each segment takes one place, so the places left weigh the same for all
                gain = tokens * (room / limits.tokens**2) + loss * (loss_room / limits.loss**2)
                kind = int(np.argmax(np.where(fits, gain, -1.0)))
                size = int(tokens[kind])
            elif cut:
                head = np.where(waiting.some, np.minimum(np.minimum(tokens, room), asked + loss_room), 0)
                kind = int(np.argmax(head * (limits.tokens + 1) + np.where(waiting.some, tokens, 0)))
                size = int(head[kind])
            else:
                break
            if not size:
                break
            loss_room -= max(0, size - int(asked[kind]))
            room -= size
            sequence.append(waiting.take(kind, size))
        filled = limits.tokens - room
        spare = filled - (1 << (filled.bit_length() - 1)) if cut and room else 0
        while spare:
            part, begin, size = sequence.pop()
            back = min(spare, size)
            spare -= back
            keep = size - back
            waiting.put(part, begin + keep, back, min(back, max(0, int(prompt[part]) - begin - keep)))
            if keep:
                sequence.append(Segment(part, begin, keep))
        out.append(sequence)
    return out


def group_packer(limits: Limits, cut: bool):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        column = {c: table[c].to_numpy() for c in ("start", "length", "prompt", "doc_tokens")}
        ids, doc_ids, group = table["ids"].to_pylist(), table["doc_id"].combine_chunks(), table["group"][0].as_py()
        found = pack_parts(column["length"], column["prompt"], limits, cut)
        part, begin, length = np.array([s for sequence in found for s in sequence], dtype=np.int64).T
        size = np.array([len(sequence) for sequence in found])
        before = np.cumsum(length) - length
        first = np.repeat(before[np.cumsum(size) - size], size)
        return pa.table({
            "doc_id": doc_ids.take(pa.array(part)), "start": column["start"][part] + begin, "length": length,
            "loss_tokens": length - np.clip(column["prompt"][part] - begin, 0, length), "doc_tokens": column["doc_tokens"][part],
            "ids": pa.array([ids[i][4 * a : 4 * (a + n)] for i, a, n in zip(part.tolist(), begin.tolist(), length.tolist(), strict=True)], pa.binary()),
            "sequence_id": np.repeat(np.arange(len(found)) + (group << 32), size), "offset": before - first,
        })

    return pack


def pack_examples(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None,
    tokenizer: str | None = None, limits: Limits = Limits(), end_id: int = END_ID, cut: bool = True,
) -> DataFrame:
    """One row per segment: ``doc_id``, ``start`` (ids of its example before it), ``length``,
    ``loss_tokens``, ``doc_tokens`` (ids of the whole example), ``ids`` (little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` in the sequence, gapless from 0.

    A null or empty text is the end id alone, a null prompt none. Every row is an example
    of its own, also when ids repeat or are null. Without ``prompt_column`` all ids bear
    loss. ``tokenizer`` is the path of a byte-level BPE file.
    """
    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), prompt.alias("prompt"), F.col(text_column).alias("text"))
    total = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    groups = max(places(total["bytes"] or 0, BLOCK_BYTES), places(total["n"], GROUP_EXAMPLES))
    parts = docs.mapInArrow(part_maker(byte_vocabulary(tokenizer), limits, end_id), PARTS)
    dealt = parts.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(group_packer(limits, cut), PACKED)
