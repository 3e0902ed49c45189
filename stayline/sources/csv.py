"""Merged panels kept as comma-separated files with a header line.

Fields belong to columns by header name. Each column of a panel is optional but the
stay's id and the line number. A record with more or fewer fields than the header is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.session import stored
from stayline.spec import ICU, INTEGER_COLUMNS, NUMERIC_COLUMNS

RECORD = "_record"


def read_panel_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of the file or folder of equally laid out files at ``path``.

    Quoted fields may hold commas, doubled quotes, line breaks and outer spaces. An empty field,
    or one that is no number in a numeric column, is NULL; other columns are left out.
    ``rejected`` has each rejected record's text as ``record``."""
    # a record may span lines, so Spark reads each file as a whole: large panels need several files
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    names = reader.csv(path).columns
    missing = {ICU.entity, ICU.order} - set(names)
    if missing:
        raise ValueError(f"{path} has no column {sorted(missing)}")
    schema = ", ".join(f"`{name}` string" for name in [*names, RECORD])
    # stored whole: Spark counts a record's fields only where all columns are read
    records = stored(reader.option("enforceSchema", False).option("columnNameOfCorruptRecord", RECORD).schema(schema).csv(path), "csv_records")
    number = lambda c: F.col(c).try_cast("double").cast("int" if c in (*INTEGER_COLUMNS, ICU.order) else "double").alias(c)
    rows = records.where(F.col(RECORD).isNull()).select(
        ICU.entity, number(ICU.order), *[number(c) for c in NUMERIC_COLUMNS if c in names])
    return rows, records.where(F.col(RECORD).isNotNull()).select(F.col(RECORD).alias("record"))
