"""Choose documents that read like a target set, by importance resampling.

Two generative models of hashed words and word pairs are counted: one of the target
(labelled good documents) and one of the raw text (all documents). Their log ratio
says how much more likely an n-gram is in the target; n-grams too rare to tell stay
near 0. A document is described by its mean log ratio, and by the sum and rate of
its words that are strongly untypical of the target, so that a few telling words
count in a long text too. Labelled documents turn these into log odds, the document's
importance weight. A document of the target is compared with the rest of the target,
without its own counts, so that it looks like any text not seen before.

Documents are then drawn without replacement by weight: Gumbel noise is added to each
log weight, divided by ``TEMPERATURE``, and the highest ``k`` stay. ``k`` is the number
of documents with even odds or better.

At most ``LABELLED`` labelled documents are used, chosen by a hash of their id. All
documents are counted, scored and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import Scratch
from stayline.llm.words import LOWER, span_hashes, split_words, text_chunks, window_hashes, window_owner

LABELLED = 50_000
BUCKETS, SLICES = 1 << 19, 64  # the first half for words, the second for pairs
PRIOR = 2.0  # expected count in the target from which an n-gram starts to tell
TELLING = -2.0
TEMPERATURE = 0.1
FEATURES = ("mean_ratio", "telling_sum", "telling_rate")


def ngrams(texts) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word and word pair."""
    words = split_words(texts)
    hashes = span_hashes(LOWER[texts.data], words.starts, words.stops)
    buckets, owners = [], []
    for size in (1, 2):
        starts, owner = window_owner(words.first, size)
        buckets.append((window_hashes(hashes, size)[starts] % np.uint64(BUCKETS // 2)).astype(np.int64) + (size - 1) * (BUCKETS // 2))
        owners.append(owner)
    return np.concatenate(buckets), np.concatenate(owners)


def gram_counter(target: np.ndarray):
    """Counts of a task's documents, sent once at its end in slices of buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(-(1 << 63)))
            for texts in text_chunks(batch.column(1)):
                bucket, owner = ngrams(texts)
                raw += np.bincount(bucket, minlength=BUCKETS)
                chosen = np.isin(ids[texts.first_row : texts.first_row + len(texts)], target)
                good += np.bincount(bucket[chosen[owner]], minlength=BUCKETS)
        if raw.any():
            parts = lambda x: pa.array(x.reshape(SLICES, -1).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), parts(raw), parts(good)], ["slice", "raw", "good"])

    return count


def add_slices(table: pa.Table) -> pa.Table:
    total = lambda c: pa.array([np.asarray(table[c].combine_chunks().flatten()).reshape(len(table), -1).sum(axis=0).tolist()], pa.list_(pa.int64()))
    return pa.table({"slice": table["slice"].slice(0, 1), "raw": total("raw"), "good": total("good")})


def log_ratio(good: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.log((good + PRIOR) / (expected + PRIOR))


def document_scorer(target: np.ndarray, good: np.ndarray, expected: np.ndarray):
    """The three features of every document and its number of n-grams.

    ``good`` and ``expected`` are the counts of each bucket in the target and those that
    the raw text lets expect there."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = log_ratio(good, expected)
        total = max(1, good.sum())
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(-(1 << 63)))
            for texts in text_chunks(batch.column(1)):
                bucket, owner = ngrams(texts)
                n = np.bincount(owner, minlength=len(texts))
                some = np.maximum(n, 1)
                ratios = ratio[bucket]
                own = np.flatnonzero(np.isin(ids[texts.first_row : texts.first_row + len(texts)], target)[owner])
                if len(own):
                    _, gram, count = np.unique(owner[own] * BUCKETS + bucket[own], return_inverse=True, return_counts=True)
                    ratios[own] = log_ratio(good[bucket[own]] - count[gram], expected[bucket[own]] * (1 - n[owner[own]] / total))
                telling = np.where((ratios < TELLING) & (bucket < BUCKETS // 2), ratios, 0)
                mean = np.bincount(owner, ratios, len(texts)) / some
                against = -np.bincount(owner, telling, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(n), pa.array(mean), pa.array(np.log1p(against)),
                     pa.array(np.log1p(100 * against / some))],
                    ["id", "n", *FEATURES],
                )

    return score


def choose_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", good: str = "quality = 1 and toxic = 0", seed: int = 0
) -> DataFrame:
    """One row per document: ``id``, ``log_weight`` (log odds of being like the target),
    ``draw`` (with noise) and ``kept``.

    ``good`` is a condition on ``labels`` that holds for target documents; where it is
    null the label is not used. Documents without words have no weight and are not kept.
    Without labels of both kinds there is no target, and every document with words is kept.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.expr(good).alias("good")).where("id is not null and good is not null")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(LABELLED).toPandas().drop_duplicates("id")
    noise = -F.log(-F.log((F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)))

    target = chosen.loc[chosen.good.astype(bool), "id"].to_numpy(dtype=np.int64)
    sums = docs.mapInArrow(gram_counter(target), "slice int, raw array<long>, good array<long>")
    sums = sums.groupBy("slice").applyInArrow(add_slices, "slice int, raw array<long>, good array<long>").toArrow().sort_by("slice")
    counts = lambda c: np.asarray(sums[c].combine_chunks().flatten()) if len(sums) else np.zeros(BUCKETS)
    expected = counts("raw") / max(1, counts("raw").sum()) * counts("good").sum()

    scores = scratch.save(docs.mapInArrow(document_scorer(target, counts("good"), expected), "id long, n long, " + ", ".join(f"{f} double" for f in FEATURES)))
    if chosen.good.nunique() < 2 or not len(target):
        return scores.select("id", F.lit(0.0).alias("log_weight"), noise.alias("draw"), (F.col("n") > 0).alias("kept"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scores)
    marks = docs.sparkSession.createDataFrame(chosen.assign(label=chosen.good.astype(float))[["id", "label"]], "id long, label double")
    seen = features.where("n > 0").join(F.broadcast(marks), "id")  # at most LABELLED rows
    if seen.agg(F.count_distinct("label")).first()[0] < 2:
        return scores.select("id", F.lit(0.0).alias("log_weight"), noise.alias("draw"), (F.col("n") > 0).alias("kept"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(seen.select("features", "label"))
    weighed = model.transform(features).select(
        "id", F.when(F.col("n") > 0, vector_to_array("rawPrediction")[1]).alias("log_weight"))
    drawn = weighed.withColumn("draw", F.col("log_weight") / TEMPERATURE + noise)
    n, k = drawn.agg(F.count("log_weight"), F.count_if(F.col("log_weight") >= 0)).first()
    lowest = drawn.agg(F.percentile_approx("draw", 1 - k / max(1, n), 100_000)).first()[0]
    return drawn.withColumn("kept", F.coalesce(F.col("draw") > F.lit(lowest), F.lit(False)) if k < n else F.col("log_weight").isNotNull())
