"""Intermediate tables in the shared working folder.

A table written once cuts the lineage: a lost executor repeats only the tasks it
was running, never the steps before. Each call writes to a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.session import _fs, stage_folder


class Scratch:
    """Tables written by one run of one operator; ``drop`` deletes those no longer read."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = stage_folder(spark, name)
        self.tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = f"{self.root}/{len(self.tables)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((saved, path))
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete tables that ``save`` wrote and that nothing reads any more."""
        for df, path in self.tables:
            if any(df is x for x in saved):
                where, fs = _fs(self.spark, path)
                fs.delete(where, True)
