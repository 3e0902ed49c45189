"""The landed chart lines: one row per data line of one delivered chunk of a stay file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayline.functions.scalar import nan_to_null, strip_suffix
from stayline.spec import ALL_MEASURES, INTEGER_COLUMNS, NUMERIC_COLUMNS


def _numeric_field(name: str) -> T.StructField:
    return T.StructField(name, T.IntegerType() if name in INTEGER_COLUMNS else T.DoubleType())


CHART_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [_numeric_field(c) for c in NUMERIC_COLUMNS]
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [_numeric_field(c) for c in NUMERIC_COLUMNS]
)

DOUBLE_COLUMNS = tuple(c for c in NUMERIC_COLUMNS if c not in INTEGER_COLUMNS)


def read_chart_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the chart lines with an explicit schema (no inference, no schema merge)."""
    return spark.read.schema(CHART_ROWS_SCHEMA).parquet(path)


def normalise_chart(rows: DataFrame) -> DataFrame:
    """Stay id from the file name (one trailing '.psv' removed) and NaN as NULL.

    Keeps delivery_id and received_at so that versions can still be told apart.
    """
    return rows.select(
        strip_suffix("file_name").alias("patient_id"),
        "folder", "line_no", "delivery_id", "received_at",
        *[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in NUMERIC_COLUMNS],
    )


__all__ = [
    "ALL_MEASURES",
    "CHART_ROWS_SCHEMA",
    "PANEL_SCHEMA",
    "normalise_chart",
    "read_chart_rows",
]
