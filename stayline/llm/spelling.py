"""Groups of spelling variants: rare words that differ in one letter from a far more frequent one.

Words are runs of Latin letters, A-Z in lower case, counted over all texts. Two are near if one
inserted, deleted or replaced letter tells them apart. All near pairs come from a search
scheme on FM-indexes:

1. Halve a word. One error leaves one half as it is, so that half is matched exactly,
   from the word's edge inwards, and the search goes on across the other half, allowing
   one error. An index of the words finds equal second halves; one of the words
   written backwards finds equal first halves.
2. A state of the search is the interval of ranks of all suffixes that start with what is
   matched. Words are delimited, so a search that ends in a delimiter has matched a
   whole word. All words of a task move on together, one letter a step.
3. A match has the word's last three letters (or first, in the second index), so only words
   that share them are searched in one index. Groups are dealt to tasks by their
   size; a large one is indexed in blocks, and its words search all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import Scratch
from stayline.llm.words import LOWER, Texts, span_hashes, text_chunks

SHORTEST = 7
MIN_COUNT = 2
FACTOR = 10
EDGE = 3  # letters that two near words of SHORTEST letters or more share at one end at least
BLOCK_WORDS = 50_000
STATES = 2_000_000

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LATIN_LEAD = 0xC3  # first of the two bytes of the letters from À to ÿ


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of Latin letters starts and stops, and how many letters it has."""
    data = texts.data
    lead = data == LATIN_LEAD
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = IS_LETTER[data] | lead
    inside[2:-1] |= lead[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    leads = np.r_[0, np.cumsum(lead)]
    return starts, stops, stops - starts - (leads[stops] - leads[starts])


def word_counter(shortest: int):
    """(word, n) of the words of ``shortest`` letters or more in each run of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                starts, stops, letters = letter_runs(texts)
                long = letters >= shortest
                starts, stops, data = starts[long], stops[long], LOWER[texts.data]
                _, first, n = np.unique(span_hashes(data, starts, stops), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], ["word", "n"])

    return count


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``first[i]`` to ``first[i] + count[i] - 1`` for each i, and that i."""
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + np.repeat(first - (np.cumsum(count) - count), count), owner


class WordIndex:
    """An FM-index of distinct words, given as sorted Latin-1 bytes.

    The text is every word between delimiters (0). Row ``i`` of the sorted suffixes has
    ``before[i]`` in front of it. The first rows are the delimiters, in the words' order."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        self.size, self.words = len(text), len(words)
        places = np.arange(self.size)
        ends = np.flatnonzero(text == 0)
        end = ends[np.searchsorted(ends, places)]
        # rank by the first letters up to the delimiter, twice as many each time; equal suffixes keep the words' order
        rank, known = np.unique(text, return_inverse=True)[1], 1
        while known <= int((end - places).max()):
            later = places + known
            _, rank = np.unique(rank * (self.size + 1) + np.where(later <= end, rank[np.minimum(later, self.size - 1)] + 1, 0), return_inverse=True)
            known *= 2
        order = np.argsort(rank, kind="stable")
        self.before = text[order - 1]
        rows = np.arange(self.size)
        rows[0] = self.size  # nothing stands before the first delimiter: its turn comes last
        self.turns = np.sort(self.before.astype(np.int64) * (self.size + 1) + rows)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of suffixes that put ``letter`` before those from ``low`` to ``high``."""
        base = letter.astype(np.int64) * (self.size + 1)
        return np.searchsorted(self.turns, base + low), np.searchsorted(self.turns, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for every letter that stands before some suffix of each interval; intervals are apart."""
        rows, owner = spread(low, high - low)
        found = np.unique(owner * 256 + self.before[rows])
        found = found[found % 256 > 0]
        return found // 256, found % 256

    def finish(self, query: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) where the letters from ``place`` down to the query's delimiter stand before the interval."""
        found = []
        while len(query):
            letter = letters[place]
            alive = (high - low > 1) | (self.before[low] == letter)
            query, place, letter = query[alive], place[alive], letter[alive]
            low, high = self.extend(letter, low[alive], high[alive])
            done = (letter == 0) & (high > low)
            found.append((query[done], low[done]))
            alive = (letter != 0) & (high > low)
            query, place, low, high = query[alive], place[alive] - 1, low[alive], high[alive]
        parts = list(zip(*found, strict=True)) or [[np.empty(0, np.int64)]] * 2
        return np.concatenate(parts[0]), np.concatenate(parts[1])

    def near(self, queries: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) pairs one letter apart, where the error lies before the query's last ``exact`` letters.

        The word has another letter in one place, or one more; words with one less find the query themselves."""
        letters = np.frombuffer(b"\0" + b"\0".join(queries) + b"\0", dtype=np.uint8)
        delimiters = np.flatnonzero(letters == 0)
        query, place = np.arange(len(queries)), delimiters[1:] - 1
        low, high = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), self.words + 1)
        matched, pairs = 0, [(np.empty(0, np.int64), np.empty(0, np.int64))]
        while len(query):
            branch = np.flatnonzero(exact[query] <= matched)
            intervals, of = np.unique(low[branch] * (self.size + 1) + high[branch], return_inverse=True)
            owner, letter = self.letters_before(intervals // (self.size + 1), intervals % (self.size + 1))
            first = np.searchsorted(owner, np.arange(len(intervals) + 1))
            below, above = self.extend(letter, (intervals // (self.size + 1))[owner], (intervals % (self.size + 1))[owner])
            count = np.diff(first)[of]
            for part in np.array_split(np.arange(len(branch)), 1 + int(count.sum()) // STATES):
                way, state = spread(first[of[part]], count[part])
                state = branch[part][state]
                own = letters[place[state]]
                pairs.append(self.finish(query[state], place[state], below[way], above[way], letters))
                other = (own != 0) & (own != letter[way])
                pairs.append(self.finish(query[state[other]], place[state[other]] - 1, below[way[other]], above[way[other]], letters))
            own = letters[place]
            low, high = self.extend(own, low, high)
            alive = (own != 0) & (high > low)
            query, place, low, high = query[alive], place[alive] - 1, low[alive], high[alive]
            matched += 1
        found, words = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return found, words


def near_words(table: pa.Table) -> pa.Table:
    """(word, near, n) of all near pairs that the words of one task find in their index, in both directions."""
    backwards = bool(table["backwards"][0].as_py())
    spelled = [w.encode("latin-1") for w in table["spelled"].to_pylist()]
    n = table["n"].to_numpy()
    rows = np.array(sorted(np.flatnonzero(table["indexed"].to_numpy(zero_copy_only=False)).tolist(), key=spelled.__getitem__), dtype=np.int64)
    if not len(rows):
        return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    size = np.array([len(w) for w in spelled])
    query, word = WordIndex([spelled[i] for i in rows]).near(spelled, size // 2 if backwards else size - size // 2)
    found = rows[word]
    longer = size[found] > size[query]
    a, b = np.r_[query, found[longer]], np.r_[found, query[longer]]
    text = table["spelled"].combine_chunks()
    text = pa.array([w[::-1] for w in text.to_pylist()], pa.string()) if backwards else text
    return pa.table({"word": text.take(pa.array(a)), "near": text.take(pa.array(b)), "n": n[b]})


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, n): every two near words of (word, n) in both directions, some of them repeated; ``n`` counts the near one."""
    sides = words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    sides = sides.select("n", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"))
    sides = sides.withColumn("edge", F.substring("spelled", -EDGE, EDGE))
    # at most one row for each three letters
    groups = sides.groupBy("backwards", "edge").agg(F.ceil(F.count("*") / F.lit(BLOCK_WORDS)).cast("int").alias("blocks"))
    bins = -(-words.count() // BLOCK_WORDS) or 1
    own = F.pmod(F.xxhash64("spelled"), "blocks")
    dealt = sides.join(F.broadcast(groups), ["backwards", "edge"]).withColumn("own", own).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    bin_ = F.pmod(F.xxhash64("edge", "block"), F.lit(bins))
    dealt = dealt.select("backwards", bin_.alias("bin"), "spelled", "n", (F.col("own") == F.col("block")).alias("indexed"))
    return dealt.groupBy("backwards", "bin").applyInArrow(near_words, "word string, near string, n long")


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): where following ``form`` from each word ends. Each round doubles the steps taken."""
    reached = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = scratch.save(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST, min_count: int = MIN_COUNT, factor: int = FACTOR,
) -> DataFrame:
    """One row per word of ``shortest`` letters (7 at least) that occurs ``min_count`` times or more.

    ``word``; ``form``, its most frequent near word if that occurs ``factor`` times as often, else
    null (ties: the first in code-point order); ``root``, where following forms from the word ends,
    itself without one; ``n``, its occurrences; ``n_near``, how many words are near it; ``form_n``,
    the form's occurrences. Null and empty texts have no words. Repeated rows count as often as they occur.
    """
    if shortest < SHORTEST or factor < 2:
        raise ValueError(f"words need {SHORTEST} letters or more, and a form at least twice the occurrences")
    scratch = Scratch(docs.sparkSession, "spelling")
    counts = docs.select(F.col(text_column)).mapInArrow(word_counter(shortest), "word string, n long")
    words = scratch.save(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    # few words are near any one: other letters in its places, or one letter more or less
    near = near_pairs(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("n")).alias("less"), "near")).alias("near"))
    best = F.array_min("near")
    joined = words.join(near.select("word", F.size("near").cast("long").alias("n_near"), best.alias("best")), "word", "left")
    fits = -F.col("best.less") >= factor * F.col("n")
    joined = scratch.save(joined.select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, -F.col("best.less")).alias("form_n")))
    roots = last_forms(joined.where("form is not null"), scratch)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
