"""Each operator applied to the tables of a folder, with what a reader of its result needs.

Every job is a function of (spark, folder) and covers whole tables. Where documents
are rewritten, the job returns counts and a checksum of the new text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.collocations import collocations
from stayline.llm.decontaminate import benchmark_leaks
from stayline.llm.embedding_dedup import linked_vectors
from stayline.llm.example_packing import pack_examples
from stayline.llm.language_model import score_texts
from stayline.llm.line_dedup import remove_frequent_lines
from stayline.llm.near_dedup import near_duplicates
from stayline.llm.packing import pack_documents
from stayline.llm.page_text import page_texts
from stayline.llm.quality import choose_documents
from stayline.llm.substring_dedup import remove_repeated_passages
from stayline.llm.training_order import training_order


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_digest(column: str = "text"):
    return F.sha2(F.col(column).cast("binary"), 256).alias("kept_sha256")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that occur earlier in the corpus."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", text_digest())


def frequent_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that five or more documents share, but for one copy."""
    kept = remove_frequent_lines(table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", text_digest())


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 percent or more."""
    found = near_duplicates(table(spark, folder, "documents"), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def linked_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return linked_vectors(table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with exchanged words."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_texts(table(spark, folder, "pages"))


def chosen_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled good and not toxic."""
    return choose_documents(table(spark, folder, "documents"), table(spark, folder, "labels")).withColumnRenamed("id", "doc_id")


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    return score_texts(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def training_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in their training order."""
    return training_order(table(spark, folder, "documents"))


def packed_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in sequences of up to 1024 tokens that need no padding."""
    packed = pack_examples(table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations(table(spark, folder, "documents"))
