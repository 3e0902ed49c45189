"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept, as a table written and read again, so a lost
executor costs part of one stage at most. Once a stage is saved, its intermediate tables
and its input from the stage before are deleted. All but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.decontaminate import benchmark_leaks
from stayline.llm.line_dedup import remove_frequent_lines
from stayline.llm.near_dedup import near_duplicates
from stayline.llm.packing import pack_documents
from stayline.llm.quality import choose_documents
from stayline.llm.storage import Scratch
from stayline.session import temporary_tables


def only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose id is in the first column of ``ids``, or with ``left_anti`` those whose is not."""
    ids = ids.select(F.col(ids.columns[0]).alias("_chosen"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_chosen")), how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the labelled good ones; junk and toxic text goes."""
    chosen = choose_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return only(docs, chosen.where("kept"))


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many share; ``n_chars`` follows the text."""
    kept = remove_frequent_lines(docs)
    values = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[values.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return only(docs, near_duplicates(docs).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return only(docs, benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_frequent_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables(spark):
            kept = scratch.save(stage(spark, docs, folder))
        scratch.drop(docs)
        docs = kept
    return docs
