"""Phrases whose words occur together far more often than apart, for each language.

A phrase has two to five words in one piece of text between punctuation marks. Cut in
two, it scores ``1000 * a * n / (l * r)``: its own count, all words of the language, and
the counts of both parts. Its weakest cut counts. A phrase that always has the same
word before or after it is only a part of a longer one and is dropped.

The search is best first. A cut after the first word scores at most ``1000 * n / l``, as
the rest occurs at least as often as the phrase; a cut before the last word is bound
likewise. So the count of a phrase's first word, and that of its last, bound its score,
and rare words promise most:

1. All words are counted. In each language the rarest frequent words are opened first.
2. Phrases that start and end with open words are grown and counted; then the parts of
   those that are frequent and stand alone.
3. A language is settled when the bound of every word not opened is below the score of
   its last wanted phrase. Otherwise more words are opened: those that this score leaves
   possible, or twice the share of the text when there are too few phrases.

Rounds don't read the texts again but a table of their frequent words as 64-bit keys.
Tasks learn which words are open from filters of fixed size. A filter lets some other
words pass; they add phrases with true counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.keyfilter import KeyFilter, key_filter
from stayline.llm.storage import Scratch
from stayline.llm.words import LOWER, Texts, mix, multipliers, span_hashes, text_chunks

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
FIRST_SHARE = 1 / 16
CHUNK_BYTES = 1 << 20
NO_LANGUAGE = "und"

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[0x20, 0x09]] = True


class Pieces:
    """Words of a run of texts; ``joined[i]``: word ``i + 1`` follows word ``i`` in the same piece."""

    def __init__(self, texts: Texts, languages: np.ndarray):
        self.data = LOWER[texts.data]
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~IS_GAP[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[texts.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.text = np.searchsorted(texts.offsets, self.starts, side="right") - 1
        breaks = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(IS_BREAK[self.data], out=breaks[1:])
        piece = breaks[self.starts]
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        # the same word of two languages has two keys
        self.keys = mix(span_hashes(self.data, self.starts, self.stops) + languages[self.text])

    def codes(self, usable: KeyFilter, texts: int) -> pa.Array:
        """For each text, the keys of its words with 0 after each piece and in place of words that are not usable."""
        ends = np.ones(len(self.keys), dtype=np.int64)
        ends[:-1] = ~self.joined
        place = np.arange(len(self.keys)) + np.cumsum(ends) - ends
        codes = np.zeros(len(self.keys) + int(ends.sum()), dtype=np.uint64)
        codes[place] = np.where(usable.passes(self.keys), self.keys, 0)
        first = np.r_[place, len(codes)][np.searchsorted(self.text, np.arange(texts + 1))]
        return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer((8 * first).astype(np.int32)), pa.py_buffer(codes)])


def phrase_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Keys of phrases given by the keys of their first, second, ... words; one word keeps its own."""
    if len(words) == 1:
        return words[0]
    total = np.zeros(len(words[0]), dtype=np.uint64)
    for keys, factor in zip(words, multipliers(len(words)), strict=True):
        total += keys * factor
    return mix(total)


def phrases(codes: np.ndarray, words: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of all phrases of so many words whose first and last may be ends."""
    n = max(0, len(codes) - words + 1)
    good = ends[:n] & ends[words - 1 : words - 1 + n]
    for k in range(words):
        good &= codes[k : k + n] != 0
    at = np.flatnonzero(good)
    return at, phrase_keys([codes[at + k] for k in range(words)])


def language_keys(languages: pa.Array) -> np.ndarray:
    """A key for each language, unlike that of a word with the same letters."""
    return np.concatenate([mix(span_hashes(t.data, t.offsets[:-1], t.offsets[1:])) for t in text_chunks(languages)] or [np.empty(0, np.uint64)])


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Pieces, pa.Array]]:
    """The words of (lang, text) rows in runs of bounded size, with the language of each text."""
    for batch in batches:
        keys = language_keys(batch.column(0))
        for texts in text_chunks(batch.column(1), CHUNK_BYTES):
            rows = slice(texts.first_row, texts.first_row + len(texts))
            yield Pieces(texts, keys[rows]), batch.column(0)[rows]


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each stands first, and how often it occurs."""
    return np.unique(keys, return_index=True, return_counts=True)


def signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, key, n) of the words of each run of texts; the null word has the number of all words."""
    names = ["lang", "word", "key", "n"]
    for pieces, languages in pieces_of(batches):
        keys, first, n = tally(pieces.keys)
        raw = pieces.data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(pieces.starts[first].tolist(), pieces.stops[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([languages.take(pa.array(pieces.text[first])), pa.array(words, pa.string()), signed(keys), pa.array(n)], names)
        per_text = np.bincount(pieces.text, minlength=len(languages))
        none = pa.nulls(len(languages), pa.int64())
        yield pa.RecordBatch.from_arrays([languages, none.cast(pa.string()), none, pa.array(per_text)], names)


def text_coder(usable: KeyFilter):
    """The usable words of each text as one binary value, see :meth:`Pieces.codes`."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces, languages in pieces_of(batches):
            yield pa.RecordBatch.from_arrays([pieces.codes(usable, len(languages))], ["codes"])

    return code


def code_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of whole texts in runs of bounded size; a longer text is a run of its own."""
    for batch in batches:
        column = batch.column(0).cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
            if offsets[stop] > offsets[row]:
                yield np.frombuffer(data, dtype=np.uint64, count=(offsets[stop] - offsets[row]) // 8, offset=offsets[row])
            row = stop


WORD_KEYS = [f"word{k}" for k in range(LONGEST)]
SIDES = ["before_low", "before_high", "after_low", "after_high"]


def phrase_counter(open_words: KeyFilter):
    """(key, n) of the phrases between open words in each run of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in code_runs(batches):
            ends = open_words.passes(codes)
            for words in range(2, LONGEST + 1):
                keys, _, n = tally(phrases(codes, words, ends)[1])
                yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], ["key", "n"])

    return count


def phrase_describer(open_words: KeyFilter, wanted: KeyFilter):
    """The keys of a wanted phrase's words (null beyond the last), and the least and largest key of the
    words before and after it (0: none, or a rare word)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in code_runs(batches):
            ends = open_words.passes(codes)
            around = np.r_[0, codes.view(np.int64), 0]
            for words in range(2, LONGEST + 1):
                at, keys = phrases(codes, words, ends)
                hit = wanted.passes(keys)
                at, keys = at[hit], keys[hit]
                if not len(at):
                    continue
                order = np.argsort(keys, kind="stable")
                at, keys = at[order], keys[order]
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                sides = [edge.reduceat(side, first) for side in (around[at], around[at + words + 1]) for edge in (np.minimum, np.maximum)]
                own = [signed(codes[at[first] + k]) if k < words else pa.nulls(len(first), pa.int64()) for k in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([signed(keys[first]), *map(pa.array, sides), *own], ["key", *SIDES, *WORD_KEYS])

    return describe


def cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every way to cut each phrase (key, its words' keys) in two: the keys of both parts and how many words they have."""
    names = ["key", "cut", "left", "right", "right_words"]
    for batch in batches:
        size = LONGEST - sum(np.asarray(column.is_null()).astype(int) for column in batch.columns[1:])
        for words in range(2, LONGEST + 1):
            rows = batch.filter(pa.array(size == words))
            own = [np.asarray(column).astype(np.int64).view(np.uint64) for column in rows.columns[1 : words + 1]]
            for cut in range(1, words):
                sizes = [pa.array(np.full(len(rows), n, np.int32)) for n in (cut, words - cut)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), sizes[0], signed(phrase_keys(own[:cut])), signed(phrase_keys(own[cut:])), sizes[1]], names)


def part_counter(wanted: KeyFilter):
    """Counts the phrases of two words or more that the filter lets pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in code_runs(batches):
            for words in range(2, LONGEST):
                _, keys = phrases(codes, words, np.ones(len(codes), dtype=bool))
                keys, _, n = tally(keys[wanted.passes(keys)])
                yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], ["key", "n"])

    return count


def first_limits(words: DataFrame, totals: DataFrame, share: float) -> DataFrame:
    """Per language (lang, n_words, open_to): words up to the count ``open_to`` make up about ``share`` of its text.

    Counts are taken by quarter powers of two, so a language has a few hundred steps at most."""
    step = F.ceil(F.log2("n") * 4)
    steps = words.groupBy("lang", step.alias("step")).agg(F.sum("n").alias("n"), F.max("n").alias("top"))
    reach = F.sum("n").over(Window.partitionBy("lang").orderBy("step"))
    enough = steps.withColumn("reach", reach).join(totals, "lang").groupBy("lang", "n_words").agg(
        F.min(F.when(F.col("reach") >= share * F.col("n_words"), F.col("top"))).alias("enough"), F.max("top").alias("all"))
    return enough.select("lang", "n_words", F.coalesce("enough", "all").alias("open_to"))


def best_of(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, with their ``rank``; a first choice is made in shares of a language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod("key", F.lit(64))).orderBy(*order)
    some = phrases.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def spelled(found: DataFrame, words: DataFrame) -> DataFrame:
    """(key, lang, phrase) of phrases given by their words' keys."""
    each = found.select("key", F.posexplode(F.array(*WORD_KEYS)).alias("place", "word_key")).join(
        words.select(F.col("key").alias("word_key"), "lang", "word"), "word_key")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    return each.groupBy("key").agg(F.first("lang").alias("lang"), text.alias("phrase"))


def scored_phrases(coded: DataFrame, words: DataFrame, limits: DataFrame, min_count: int, scratch: Scratch) -> DataFrame:
    """All frequent phrases between open words that stand alone, with the counts and score of their weakest cut."""
    open_words = key_filter(words.join(limits, "lang").where(F.col("n") <= F.col("open_to")), F.col("key"))
    frequent = coded.mapInArrow(phrase_counter(open_words), "key long, n long").groupBy("key").agg(F.sum("n").alias("a"))
    frequent = scratch.save(frequent.where(F.col("a") >= min_count))
    columns = ["key", *SIDES, *WORD_KEYS]
    details = coded.mapInArrow(phrase_describer(open_words, key_filter(frequent, F.col("key"))), ", ".join(f"{c} long" for c in columns))
    grown = details.groupBy("key").agg(*[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in columns[1:]]).join(frequent, "key")
    always = lambda side: (F.col(f"{side}_low") == F.col(f"{side}_high")) & (F.col(f"{side}_low") != 0)
    # a phrase of full length has no longer one
    alone = F.col(WORD_KEYS[-1]).isNotNull() | ~(always("before") | always("after"))
    grown = scratch.save(grown.where(alone).select("key", "a", *WORD_KEYS))
    alone = grown.select("key", "a").join(spelled(grown, words), "key")

    cuts = scratch.save(grown.drop("a").mapInArrow(cut_phrases, "key long, cut int, left long, right long, right_words int"))
    parts = cuts.select(F.when(F.col("cut") > 1, F.col("left")).alias("key")).union(cuts.select(F.when(F.col("right_words") > 1, F.col("right"))))
    parts = scratch.save(parts.where("key is not null").distinct())
    counted = coded.mapInArrow(part_counter(key_filter(parts, F.col("key"))), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    known = scratch.save(counted.join(parts, "key", "left_semi").union(words.select("key", "n")))

    wide = lambda c: F.col(c).cast("decimal(19,0)")
    n_of = lambda side, name: known.select(F.col("key").alias(side), F.col("n").alias(name))
    rated = cuts.join(n_of("left", "l"), "left").join(n_of("right", "r"), "right").join(alone, "key").join(limits, "lang")
    rated = rated.withColumn("above", (wide("a") * wide("n_words")).cast("decimal(34,0)")).withColumn("below", wide("l") * wide("r"))
    rated = rated.withColumn("score", F.expr("(above * 1000BD) div below"))  # the products may pass 64 bits
    weakest = F.min_by(F.struct("l", "r"), F.struct("score", "cut"))
    return rated.groupBy("key").agg(
        F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.first("a").alias("a"), F.first("n_words").alias("n"),
        F.min("score").alias("score"), weakest.alias("parts")).select("key", "lang", "phrase", "a", "parts.l", "parts.r", "n", "score")


def collocations(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", top: int = TOP, min_count: int = MIN_COUNT,
    first_share: float = FIRST_SHARE,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the two parts of its weakest cut, the language's words ``n`` and ``score``.

    A-Z count as lower case. A null or empty text has no words; a null language is ``und``.
    Equal scores are ordered by ``a``, then by phrase. Repeated rows count as often as they
    occur. A language with fewer phrases returns them all.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col(language_column), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = docs.mapInArrow(count_words, "lang string, word string, key long, n long")
    counted = counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    counted = scratch.save(counted.where(F.col("key").isNull() | (F.col("n") >= min_count)))
    words, totals = counted.where("key is not null"), counted.where("key is null").select("lang", F.col("n").alias("n_words"))

    coded = scratch.save(docs.mapInArrow(text_coder(key_filter(words, F.col("key"))), "codes binary"))

    share, settled = first_share, []
    limits = scratch.save(first_limits(words, totals, share))
    while not limits.isEmpty():
        found = scratch.save(best_of(scored_phrases(coded, words, limits, min_count, scratch), top))
        last = found.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        # the least count of a word not opened yet bounds what is missing
        closed = words.join(limits, "lang").where(F.col("n") > F.col("open_to")).groupBy("lang").agg(F.min("n").alias("next"))
        state = limits.join(last, "lang", "left").join(closed, "lang", "left")
        possible = F.expr("n_words * 1000BD div last")
        done = F.col("next").isNull() | F.coalesce(F.col("next") > F.col("possible"), F.lit(False))
        state = scratch.save(state.withColumn("possible", possible).withColumn("done", done))
        settled.append(found.join(state.where("done").select("lang"), "lang", "left_semi"))
        share *= 4
        wider = first_limits(words, totals, share).select("lang", F.col("open_to").alias("wider"))
        limits = scratch.save(state.where("not done").join(wider, "lang").select(
            "lang", "n_words", F.coalesce("possible", F.greatest("wider", "next")).alias("open_to")))
    result = settled[0] if settled else docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    for more in settled[1:]:
        result = result.union(more)
    return result.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
