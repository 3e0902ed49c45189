"""Log probability of texts under a hashed maximum-entropy language model.

The model factors a word into its class, a part of that class and the word within it:

    p(word | before) = p(class | before) * p(part | class, before) * p(word | class, part)

The first two are softmaxes over hashed features of the words before: the last word, the
one before it with the last skipped, and for the class both together. The class also
depends on the classes of the last three words, the part on its share of the class. The last factor is the smoothed share of
the word within its part, where every part keeps a share for words never seen, so all
outcomes add up to 1.

Classes come from the corpus: word endings whose neighbours are alike share one. Their
softmax is fitted first, from counts of each class after each three classes, which hold
all that it depends on. The weights of words are then fitted in passes over all training
tokens. In a pass, each task updates a copy of the weights along the gradient of its own
texts, and the copies are averaged, each weight by the tokens that moved it. Tasks send
arrays of a fixed size, added up in two steps. Exact word counts, which have no fixed
size, stay spread over buckets and meet the texts block by block.

A text is its words, A-Z in lower case, and one end. Null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.packets import pack, packed_lengths, place_of, place_of_column, places, text_bytes, unpack
from stayline.llm.storage import Scratch
from stayline.llm.words import LOWER, Texts, mix, span_hashes, split_words, text_chunks

CLASSES = 32  # class 0 is the end of a text, also before its first word
ENDINGS = 512
FEATURES = 4096
UPDATES, RATE = 30, 0.3
SMOOTHING = 0.1
PARTS = 32  # of a class, by a hash of the word; as many as classes, so both softmaxes share their code
SLOTS = 1 << 14  # hashed features of words, for each softmax
PASSES, PACE, STEP_TOKENS = 2, 0.3, 16384
SHORT_RUN = 24
SLICES = 32
NO_ID = -(1 << 63)
END_KEY = np.uint64(0)

Arrays = Iterator[pa.RecordBatch]


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending, first token of each text) with an end after each text's words."""
    words = split_words(texts)
    lower = LOWER[texts.data]
    n = len(texts)
    first = words.first + np.arange(n + 1)
    inner = np.ones(int(first[-1]), dtype=bool)
    inner[first[1:] - 1] = False
    keys = np.full(len(inner), END_KEY)
    keys[inner] = np.maximum(span_hashes(lower, words.starts, words.stops), np.uint64(1))
    ending = np.full(len(inner), ENDINGS)
    last = lower[words.stops - 1].astype(np.uint64) if len(words.stops) else np.empty(0, dtype=np.uint64)
    second = np.where(words.stops - words.starts > 1, lower[np.maximum(words.stops - 2, 0)] if len(lower) else 0, 0).astype(np.uint64)
    ending[inner] = (mix(last * np.uint64(256) + second) % np.uint64(ENDINGS)).astype(np.int64)
    return keys, ending, first


def shifted(classes: np.ndarray, first: np.ndarray, by: int) -> np.ndarray:
    """The class ``by`` tokens before each token, 0 before a text's start."""
    out = np.zeros_like(classes)
    out[by:] = classes[:-by] if len(classes) > by else 0
    number = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    out[number < by] = 0
    return out


def classes_before(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes of the three tokens before each token, as one number."""
    one, two, three = (shifted(own, first, k) for k in (1, 2, 3))
    return (three * CLASSES + two) * CLASSES + one


def summed(size: int, count_chunk, slices: int):
    """A map over (text) that adds up one array of counts per task and sends it in slices."""

    def run(batches: Arrays) -> Arrays:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                total += np.bincount(count_chunk(texts), minlength=size)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices), pa.int32()), pa.array([x.tobytes() for x in total.reshape(slices, -1)])], ["slice", "counts"])

    return run


SLICED = "slice int, counts binary"


def added(parts: DataFrame, kind: type) -> DataFrame:
    """The sum of the tasks' arrays, slice by slice.

    Task n first meets about 2 * sqrt(n) others, then these sums meet, so no group takes a row of every task."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype=kind) for x in table["counts"].to_pylist())
        return pa.table({"slice": table["slice"].slice(0, 1), "counts": pa.array([total.tobytes()])})

    lots = parts.withColumn("lot", F.floor(F.sqrt(F.spark_partition_id())))
    return lots.groupBy("lot", "slice").applyInArrow(add, SLICED).groupBy("slice").applyInArrow(add, SLICED)


def part_of(keys: np.ndarray) -> np.ndarray:
    """The part of its class that a word lies in; the end of a text is alone in its class."""
    return np.where(keys == END_KEY, 0, mix(keys + np.uint64(31)) % np.uint64(PARTS)).astype(np.int64)


def learn_classes(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The class of each ending, from which endings stand beside it over the whole training text,
    and the log probability of each part (columns) within its class."""
    size, width = ENDINGS + 1, ENDINGS + 1 + PARTS

    def pairs_and_parts(texts: Texts) -> np.ndarray:
        keys, ending, _ = tokens(texts)
        return np.concatenate([ending[:-1] * width + ending[1:], ending * width + size + part_of(keys)])

    sums = added(train.mapInArrow(summed(size * width, pairs_and_parts, size), SLICED), np.int64)
    table = sums.toArrow().sort_by("slice")  # ENDINGS + 1 rows of a fixed size
    classes = np.ones(size, dtype=np.int64)
    classes[ENDINGS] = 0
    if not len(table):
        return classes, np.full((CLASSES, PARTS), -np.log(PARTS), dtype=np.float32)
    counts = np.stack([np.frombuffer(x, dtype=np.int64) for x in table["counts"].to_pylist()]).astype(float)
    counts, in_part = counts[:, :size], counts[:, size:]
    weight = counts[:ENDINGS].sum(axis=1)
    profile = np.sqrt(np.hstack([counts[:ENDINGS], counts[:, :ENDINGS].T]))
    profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
    # weighted k-means from the most frequent endings
    centre = profile[np.argsort(-weight, kind="stable")[: CLASSES - 1]]
    for _ in range(25):
        own = (profile @ centre.T).argmax(axis=1)
        for k in range(len(centre)):
            member = own == k
            if weight[member].sum() > 0:
                middle = (profile[member] * weight[member, None]).sum(axis=0)
                centre[k] = middle / np.linalg.norm(middle)
    classes[:ENDINGS] = own + 1
    shares = np.ones((CLASSES, PARTS))
    np.add.at(shares, classes, in_part)
    return classes, np.log(shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)


def feature_rows(third: int) -> np.ndarray:
    """Hashed features of the contexts (third, second, first before), one column per kind."""
    second, first = np.divmod(np.arange(CLASSES * CLASSES), CLASSES)
    third = np.full_like(first, third)
    none = np.full_like(first, CLASSES)
    kinds = [(none, none, none), (first, none, none), (none, second, none), (none, none, third), (first, second, none), (first, none, third),
             (none, second, third), (first, second, third)]
    code = np.stack([(a * 64 + b) * 64 + c for a, b, c in kinds], axis=1).astype(np.uint64)
    return (mix(code + np.uint64(7)) % np.uint64(FEATURES)).astype(np.int64)


def class_log_p(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log probability of each class in each context."""
    score = weights[rows].sum(axis=1)
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def gradient_of(weights: np.ndarray):
    """The gradient of the log likelihood over a task's slices of the counts."""

    def run(batches: Arrays) -> Arrays:
        total = np.zeros_like(weights)
        for batch in batches:
            for third, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen = np.frombuffer(counts, dtype=np.int64).reshape(-1, CLASSES)
                rows = feature_rows(third)
                gap = seen - seen.sum(axis=1, keepdims=True) * np.exp(class_log_p(weights, rows))
                for kind in rows.T:
                    np.add.at(total, kind, gap)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total.tobytes()])], ["slice", "counts"])

    return run


def train_classes(train: DataFrame, classes: np.ndarray, scratch: Scratch) -> np.ndarray:
    """Log probability of each class (columns) after each three classes, by gradient updates over all tokens."""

    def contexts(texts: Texts) -> np.ndarray:
        _, ending, first = tokens(texts)
        own = classes[ending]
        return classes_before(own, first) * CLASSES + own

    counted = train.mapInArrow(summed(CLASSES**4, contexts, CLASSES), SLICED)
    counts = scratch.save(added(counted, np.int64))
    weights, speed, size = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
    for step in range(1, UPDATES + 1):
        parts = counts.mapInArrow(gradient_of(weights), SLICED).toArrow()["counts"].to_pylist()  # up to CLASSES arrays of fixed size
        gradient = sum((np.frombuffer(x).reshape(weights.shape) for x in parts), np.zeros_like(weights))
        gradient /= max(1.0, np.abs(gradient).max())
        speed, size = 0.9 * speed + 0.1 * gradient, 0.98 * size + 0.02 * gradient**2
        move = (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.98**step)) + 1e-4)
        weights = weights + RATE / np.sqrt(step) * move
    return np.concatenate([class_log_p(weights, feature_rows(third)) for third in range(CLASSES)]).astype(np.float32)


def word_features(keys: np.ndarray, own: np.ndarray, first: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Slots of the features of each token's class, and of its part given the class."""
    last, skip = (mix(shifted(keys, first, k) + np.uint64(k)) for k in (1, 2))
    given = mix(own.astype(np.uint64) + np.uint64(3))
    slots = lambda *codes: [(mix(code) % np.uint64(SLOTS)).astype(np.uint16) for code in codes]
    return slots(last, skip, last + skip * np.uint64(3)), slots(given + last, given + skip)


def probabilities(weights: np.ndarray, slots: list[np.ndarray], score: np.ndarray) -> np.ndarray:
    """The softmax of ``score``, which is overwritten, plus the weights of the features."""
    for column in slots:
        score += weights.take(column, axis=0)
    np.exp(np.clip(score, -60, 60, out=score), out=score)
    score /= np.einsum("ij->i", score)[:, None]  # a matrix product would start threads that wait for each other
    return score


def sums_by_slot(column: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct slots of a column of up to STEP_TOKENS rows, the sum of their ``values`` and their number of rows.

    Most slots have few rows, so the first rows of all slots are added at once, then the second ones
    and so on; the few slots with more than SHORT_RUN rows are ended one by one."""
    order = np.argsort(column, kind="stable")
    runs = column[order]
    heads = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    lengths = np.diff(np.r_[heads, len(runs)])
    longest_first = np.argsort((STEP_TOKENS - lengths).astype(np.uint16), kind="stable")
    heads, lengths = heads[longest_first], lengths[longest_first]
    total = values.take(order[heads], axis=0)
    for k, more in enumerate(np.searchsorted(-lengths, -np.arange(1, SHORT_RUN)).tolist(), 1):  # slots with over k rows
        if not more:
            break
        total[:more] += values.take(order[heads[:more] + k], axis=0)
    for k in range(np.searchsorted(-lengths, -SHORT_RUN)):
        total[k] += values.take(order[heads[k] + SHORT_RUN : heads[k] + lengths[k]], axis=0).sum(axis=0)
    return runs[heads], total, lengths


def word_learner(classes: np.ndarray, log_p: np.ndarray, part_log_p: np.ndarray, weights: np.ndarray, size: np.ndarray):
    """One pass over a task's texts: for each slot its change, size of gradients and tokens."""

    def run(batches: Arrays) -> Arrays:
        now, sizes, seen = weights.copy(), size.copy(), np.zeros(size.shape, dtype=np.float32)
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                keys, ending, first = tokens(texts)
                own = classes[ending]
                before, features = classes_before(own, first), word_features(keys, own, first)
                for start in range(0, len(keys), STEP_TOKENS):
                    step = slice(start, start + STEP_TOKENS)
                    inner = np.flatnonzero(own[step]) + start  # an end has no parts
                    for k, (rows, target, score) in enumerate([
                        (step, own[step], log_p.take(before[step], axis=0)), (inner, part_of(keys[inner]), part_log_p.take(own[inner], axis=0))]):
                        slots = [column[rows] for column in features[k]]
                        gap = probabilities(now[k], slots, score)
                        gap[np.arange(len(gap)), target] -= 1
                        for column in slots if len(gap) else []:
                            slot, total, rows_of = sums_by_slot(column, gap)
                            size_now = sizes[k].take(slot) + np.einsum("ij,ij->i", total, total)
                            total *= (PACE / np.sqrt(size_now))[:, None]
                            sizes[k][slot] = size_now
                            seen[k][slot] += rows_of
                            now[k][slot] = now[k].take(slot, axis=0) - total
        if seen.any():
            sent = np.concatenate([(now - weights) * seen[..., None], (sizes * seen)[..., None], seen[..., None]], axis=2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in sent.reshape(SLICES, -1)])], ["slice", "counts"])

    return run


def train_words(train: DataFrame, classes: np.ndarray, log_p: np.ndarray, part_log_p: np.ndarray) -> np.ndarray:
    """The weights of the features of words, for the class and for its part."""
    weights, size = np.zeros((2, SLOTS, CLASSES), dtype=np.float32), np.full((2, SLOTS), 1e-6, dtype=np.float32)
    for _ in range(PASSES):
        learned = train.mapInArrow(word_learner(classes, log_p, part_log_p, weights, size), SLICED)
        table = added(learned, np.float32).toArrow().sort_by("slice")  # SLICES rows of a fixed size
        if len(table):
            sums = np.concatenate([np.frombuffer(x, dtype=np.float32) for x in table["counts"].to_pylist()]).reshape(2, SLOTS, -1)
            seen = np.maximum(sums[..., -1], 1)
            weights = weights + sums[..., :CLASSES] / seen[..., None]
            size = np.where(sums[..., -1] > 0, sums[..., -2] / seen, size)
    return weights


COUNTED = pa.schema([("place", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("classes", pa.binary()), ("block", pa.int32())])
COUNTED_SQL = "place int, keys binary, counts binary, classes binary, block int"


def word_counter(classes: np.ndarray, buckets: int):
    """Distinct words of a block with their number in training texts, by bucket of their hash."""

    def run(table: pa.Table) -> pa.Table:
        keys, counts, kinds = [], [], []
        held = np.asarray(table["held_out"].combine_chunks())
        for texts in text_chunks(table["text"].combine_chunks()):
            key, ending, first = tokens(texts)
            training = np.repeat(~held[texts.first_row : texts.first_row + len(texts)], np.diff(first))
            distinct, index, word = np.unique(key, return_index=True, return_inverse=True)
            keys.append(distinct)
            counts.append(np.bincount(word, training, len(distinct)).astype(np.int64))
            kinds.append(classes[ending[index]].astype(np.uint8))
        distinct, index, word = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        count = np.bincount(word, np.concatenate(counts), len(distinct)).astype(np.int64)
        block = table["place"][0].as_py()
        return pa.Table.from_batches([pack(COUNTED, place_of(distinct, buckets), (distinct, count, np.concatenate(kinds)[index]), block=block)])

    return run


def corpus_counts(table: pa.Table) -> pa.Table:
    """Of one bucket: the corpus count of each word, sent to every block that holds it.

    One more row, for block -1, has the tokens and distinct words of each part of a class."""
    keys, counts, kinds = unpack(table["keys"], np.uint64), unpack(table["counts"], np.int64), unpack(table["classes"], np.uint8)
    distinct, index, word = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(word, counts, len(distinct)).astype(np.int64)
    kind = kinds[index]
    blocks = np.repeat(np.asarray(table["block"].combine_chunks()), packed_lengths(table["keys"], np.uint64))
    replies = pack(COUNTED, blocks, (keys, total[word], kinds), block=0)
    part = kind.astype(np.int64) * PARTS + part_of(distinct)
    sums = np.stack([np.bincount(part, total, CLASSES * PARTS), np.bincount(part, total > 0, CLASSES * PARTS)]).astype(np.int64)
    stats = pa.RecordBatch.from_arrays(
        [pa.array([-1], pa.int32()), pa.array([b""]), pa.array([sums.tobytes()]), pa.array([b""]), pa.array([0], pa.int32())], schema=COUNTED)
    return pa.Table.from_batches([replies, stats])


def context_log_p(
    log_p: np.ndarray, part_log_p: np.ndarray, weights: np.ndarray, keys: np.ndarray, own: np.ndarray, part: np.ndarray, first: np.ndarray,
) -> np.ndarray:
    """Log10 probability of each token's class and part after the tokens before it."""
    before, (for_class, for_part) = classes_before(own, first), word_features(keys, own, first)
    out = np.zeros(len(keys))
    for start in range(0, len(keys), STEP_TOKENS):
        step = slice(start, start + STEP_TOKENS)
        row = np.arange(len(keys[step]))
        p_class = probabilities(weights[0], [x[step] for x in for_class], log_p.take(before[step], axis=0))[row, own[step]]
        p_part = probabilities(weights[1], [x[step] for x in for_part], part_log_p.take(own[step], axis=0))[row, part[step]]
        out[step] = np.log10(p_class) + np.where(own[step] == 0, 0, np.log10(p_part))
    return out


SCORED = "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def text_scorer(
    classes: np.ndarray, log_p: np.ndarray, part_log_p: np.ndarray, weights: np.ndarray, part_tokens: np.ndarray, part_words: np.ndarray,
):
    """Scores of all texts of a block, from the counts of its words."""
    part_total = part_tokens + SMOOTHING * (part_words + 1)
    total = part_tokens.sum() + SMOOTHING * (part_words.sum() + 1)

    def run(docs: pa.Table, counted: pa.Table) -> pa.Table:
        known, counts = unpack(counted["keys"], np.uint64), unpack(counted["counts"], np.int64)
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        out = []
        for texts in text_chunks(docs["text"].combine_chunks()):
            key, ending, first = tokens(texts)
            count = counts[np.searchsorted(known, key)]
            own, part = classes[ending], part_of(key)
            p = np.log10((count + SMOOTHING) / part_total[own * PARTS + part]) + context_log_p(log_p, part_log_p, weights, key, own, part, first)
            add = lambda x: np.add.reduceat(x, first[:-1])
            out.append((np.diff(first), add((count > 0).astype(np.int64)), add(np.log10((count + SMOOTHING) / total)), add(p)))
        n, n_known, base, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.empty(0),) * 4
        return pa.table({
            "id": docs["id"], "held_out": docs["held_out"], "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "base_score": pa.array(base, pa.float64()), "score": pa.array(score, pa.float64())})

    return run


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``: the text's log10 probability under
    smoothed word counts and under the model.

    The model learns from documents whose id, as text, has a CRC-32 that 10 doesn't divide; the
    others are held out. Rows without an id are learned from; rows that share one are scored each."""
    scratch = Scratch(docs.sparkSession, "language-model")
    key = F.col(id_column).cast("long")
    held = F.coalesce(F.crc32(key.cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = docs.select(F.coalesce(key, F.lit(NO_ID)).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), held.alias("held_out"))
    train = docs.where("not held_out").select("text")
    classes, part_log_p = learn_classes(train)

    n = places(text_bytes(docs, "text"))
    blocks = docs.withColumn("place", place_of_column(F.col("id"), n))
    # counted before the training, during which Spark can delete the shuffle files of the count
    counted = scratch.save(
        blocks.groupBy("place").applyInArrow(word_counter(classes, n), COUNTED_SQL).groupBy("place").applyInArrow(corpus_counts, COUNTED_SQL))
    stats = counted.where("place = -1").select("counts").toArrow()["counts"].to_pylist()  # one small row for each bucket
    tokens_, words_ = sum((np.frombuffer(x, dtype=np.int64).reshape(2, -1) for x in stats), np.zeros((2, CLASSES * PARTS), dtype=np.int64))

    log_p = train_classes(train, classes, scratch)
    weights = train_words(train, classes, log_p, part_log_p)
    replies = counted.where("place >= 0").groupBy("place")
    scored = blocks.groupBy("place").cogroup(replies).applyInArrow(text_scorer(classes, log_p, part_log_p, weights, tokens_, words_), SCORED)
    return scored.select(
        F.expr(f"nullif(id, {NO_ID + 1} - 1)").alias("id"), "held_out", "n_tokens", "n_known", F.lit(int(tokens_.sum())).cast("long").alias("train_tokens"),
        "base_score", "score")
