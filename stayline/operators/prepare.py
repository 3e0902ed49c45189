"""Preparation of a merged panel for modelling: keep model columns, bucket age,
fill within stays, then fill what is left from the training cohort means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.scalar import bucket_right_closed
from stayline.operators.cohort import cohort_means, impute_from_cohorts
from stayline.operators.ordered import BLOCK, fill_forward_backward
from stayline.spec import ICU, PanelSpec


def model_rows(panel: DataFrame, spec: PanelSpec = ICU) -> DataFrame:
    """Model columns plus the right-closed age group (bucketing comes before filling).

    ``folder`` (and the block key of an ordered scan) ride along when present."""
    keep = [c for c in ("folder", BLOCK) if c in panel.columns]
    cols = [spec.entity, spec.order, *spec.measures, spec.age, spec.gender, spec.stay_length, spec.label]
    return panel.select(*cols, *keep).withColumn(spec.age_group, bucket_right_closed(spec.age, spec.age_edges))


def filled_rows(panel: DataFrame, spec: PanelSpec = ICU, lines: int = 0) -> DataFrame:
    """Model rows filled forward, then backward, within each stay. ``lines``, where
    known, is the number of rows; many are sorted by more tasks."""
    rows = model_rows(panel, spec)
    fill = [*spec.measures, spec.age, spec.gender, spec.stay_length, spec.label, spec.age_group]
    return fill_forward_backward(rows, spec.entity, spec.order, fill, spec.block_lines, lines).drop(BLOCK)


def mean_columns(spec: PanelSpec = ICU) -> list[str]:
    """Columns whose cohort means are kept as state."""
    return [*spec.measures, spec.age, spec.stay_length, spec.label]


def imputed_columns(spec: PanelSpec = ICU) -> list[str]:
    """Columns whose remaining gaps take the cohort mean."""
    return [*spec.measures, spec.age]


class Preparation:
    """Fitted preparation state: the training cohort means."""

    def __init__(self, means: DataFrame, spec: PanelSpec = ICU):
        self.means = means
        self.spec = spec

    @classmethod
    def fit(cls, train_panel: DataFrame, spec: PanelSpec = ICU) -> Preparation:
        """Learn cohort means on filled training rows. The table has one row per
        (age group, gender) cohort, so it is collected and re-created as a small
        local table that later joins broadcast without recomputing the panel."""
        return cls.fit_filled(filled_rows(train_panel, spec), spec)

    @classmethod
    def fit_filled(cls, filled: DataFrame, spec: PanelSpec = ICU) -> Preparation:
        """Like :meth:`fit`, on training rows that :func:`filled_rows` has filled already."""
        spark = filled.sparkSession
        means = cohort_means(filled, spec.cohort, mean_columns(spec))
        local = means.collect()
        return cls(spark.createDataFrame(local, means.schema), spec)

    def transform(self, panel: DataFrame) -> DataFrame:
        """Prepared rows: filled within stays, then gaps of the measures and Age
        filled from the cohort means."""
        return self.transform_filled(filled_rows(panel, self.spec))

    def transform_filled(self, filled: DataFrame) -> DataFrame:
        """Like :meth:`transform`, on rows that :func:`filled_rows` has filled already."""
        return impute_from_cohorts(filled, self.means, self.spec.cohort, imputed_columns(self.spec))

    def save(self, path: str) -> None:
        self.means.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: PanelSpec = ICU) -> Preparation:
        return cls(spark.read.parquet(path), spec)


def prepared_columns(df: DataFrame, spec: PanelSpec = ICU) -> DataFrame:
    return df.select(*spec.prepared_columns)


def stay_length_band_counts(panel: DataFrame, bands, spec: PanelSpec = ICU) -> DataFrame:
    """Stays per (folder, band) of stay length (max ICULOS), empty bands included."""
    from stayline.functions.scalar import band_label

    stays = panel.groupBy(spec.entity).agg(
        F.first("folder").alias("folder"),
        F.max(spec.stay_length).alias("_len"),
        F.max(spec.label).alias("_pos"),
    )
    counted = (
        stays.withColumn("band", band_label("_len", bands))
        .where(F.col("band").isNotNull())
        .groupBy("folder", "band")
        .agg(F.count(F.lit(1)).alias("n_stays"), F.count_if(F.col("_pos") == 1).alias("n_positive"))
    )
    grid = stays.select("folder").distinct().select(
        "folder", F.explode(F.array(*[F.lit(b[0]) for b in bands])).alias("band")
    )
    return grid.join(counted, ["folder", "band"], "left").select(
        "folder", "band",
        F.coalesce("n_stays", F.lit(0)).cast("long").alias("n_stays"),
        F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"),
    )
