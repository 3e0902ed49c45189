"""Z-scoring with training statistics (population standard deviation)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


def zscore_fit(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: non-NULL count, mean and population std over them.

    A std of 0 (constant column) or an empty column gets scale 1, as does a
    feature with no values (whose mean is NULL). One aggregation pass, then the
    wide row is unpivoted to one row per feature.
    """
    aggs = []
    for i, c in enumerate(features):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_pop(c).alias(f"s{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("std"),
                )
                for i, c in enumerate(features)
            ]
        )
    ).alias("r")
    scale = F.when((F.col("r.std").isNull()) | (F.col("r.std") == 0) | (F.col("r.n") == 0), F.lit(1.0)).otherwise(
        F.col("r.std")
    )
    return wide.select(rows).select(
        F.col("r.feature").alias("feature"),
        F.col("r.n").cast("long").alias("n"),
        F.col("r.mean").alias("mean"),
        scale.alias("scale"),
    )


class ZScaler:
    """Fitted scaling statistics; applied as plain column arithmetic."""

    def __init__(self, stats: dict[str, tuple[float | None, float]]):
        self.stats = stats  # feature -> (mean, scale)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> ZScaler:
        return cls.from_table(zscore_fit(df, features))

    @classmethod
    def from_table(cls, table: DataFrame) -> ZScaler:
        # One row per feature: a bounded, model-sized result.
        return cls({r["feature"]: (r["mean"], r["scale"]) for r in table.collect()})

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, None, m, s) for f, (m, s) in self.stats.items()]
        return spark.createDataFrame(rows, STATS_SCHEMA).drop("n")

    def expr(self, source: str, feature: str | None = None):
        mean, scale = self.stats[feature or source]
        if mean is None:
            return F.lit(None).cast("double")
        return ((F.col(source) - F.lit(mean)) / F.lit(scale)).cast("double")

    def transform(self, df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
        """Scale every fitted feature present in ``df``. ``mapping`` names a new
        output column for a source column (e.g. ICULOS -> ICULOS_scaled)."""
        mapping = mapping or {}
        out = df
        for feature in self.stats:
            source = mapping.get(feature, feature)
            if source in df.columns:
                out = out.withColumn(feature, self.expr(source, feature))
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ZScaler:
        return cls.from_table(spark.read.parquet(path))
