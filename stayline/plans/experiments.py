"""Train, evaluate and persist the three classifiers on per-stay snapshots.

Every experiment fits the preparation and scaling on the 'train' stays only,
trains on the 'train' feature rows, reports metrics and confusion counts for
both folders, saves the model (and, for the boosted model, the preparation and
scaling state next to it), and writes the scored 'test' table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.models import adaboost as A
from stayline.models import boosting as B
from stayline.models import forest as RF
from stayline.operators import evaluation as E
from stayline.operators.prepare import Preparation
from stayline.operators.scaling import ZScaler
from stayline.plans.features import ZSCORE_COLUMNS, feature_vector, scaled_snapshots
from stayline.plans.panel import chart_path
from stayline.session import is_complete, table_path, write_table
from stayline.spec import ICU

FEATURES = list(ICU.feature_order)  # age group, gender, 14 scaled means, scaled stay length
WEIGHTED_FEATURES = [ICU.age_group, ICU.gender, *ICU.measures]  # stay length left out
WEIGHTED_SCALED_FEATURES = [ICU.age_group, ICU.gender, *ICU.measures, ICU.stay_length]
WEIGHTED_COLUMNS = ("patient_id", "age_group", "Gender", "ICULOS", "SepsisLabel") + ICU.measures

BOOSTED = B.Params(n_trees=200, max_depth=6, rate=0.05, positive_weight=8.0, step_cap=2.0)
BOOSTED_WEIGHTED = B.Params(n_trees=150, max_depth=6, rate=0.3, positive_weight=12.0, step_cap=None)


def model_dir(spark: SparkSession, name: str, folder: str) -> str:
    return table_path(spark, f"models/{name}", chart_path(folder))


def with_features(scaled: DataFrame, names) -> DataFrame:
    return scaled.withColumn("features", feature_vector(scaled, names)).withColumn("label", F.col("SepsisLabel").cast("int"))


def evaluation_tables(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metrics per set, confusion cells per set) of a scored table of both folders."""
    sets = scored.withColumn("set", F.col("folder"))
    grid = scored.sparkSession.createDataFrame([("train",), ("test",)], "set string")
    return E.metrics_on_grid(sets, grid, ["set"]), E.confusion_cells(sets, ("train", "test"))


def finish(spark: SparkSession, name: str, folder: str, scored: DataFrame, columns) -> DataFrame:
    """Write the scored stays of both folders once, derive the metrics and the
    confusion counts from that table, and return the scored 'test' stays."""
    base = model_dir(spark, name, folder)
    write_table(scored.select(*columns, "folder", "predicted"), f"{base}/scored", partition_by=("folder",))
    stored = spark.read.parquet(f"{base}/scored").withColumn("label", F.col("SepsisLabel").cast("int"))
    metrics, cells = evaluation_tables(stored)
    write_table(metrics, f"{base}/metrics")
    write_table(cells, f"{base}/confusion")
    return spark.read.parquet(f"{base}/scored").where(F.col("folder") == "test").select(*columns, "predicted")


def experiment_inputs(spark: SparkSession, folder: str, weighted: bool = False, in_place: bool = False):
    scaled, scaler, prep = scaled_snapshots(spark, folder, weighted=weighted, in_place=in_place)
    return scaled, scaler, prep


# ---------------------------------------------------------------- forest


def forest_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted random forest: 170 trees, depth 7, sqrt features per split."""
    scaled, _, _ = experiment_inputs(spark, folder)
    data = with_features(scaled, FEATURES)
    model = RF.fit_forest(data.where(F.col("folder") == "train"), num_trees=170, max_depth=7)
    model.write().overwrite().save(f"{model_dir(spark, 'forest', folder)}/model")
    return finish(spark, "forest", folder, RF.predict_forest(model, data), ZSCORE_COLUMNS)


# ---------------------------------------------------------------- adaboost


def _adaboost(spark, folder, name, weighted: bool) -> DataFrame:
    scaled, _, _ = experiment_inputs(spark, folder, weighted=weighted)
    names = WEIGHTED_FEATURES if weighted else FEATURES
    data = with_features(scaled, names)
    model = A.fit_adaboost(data.where(F.col("folder") == "train"), names, rounds=170, rate=1.0)
    model.save(spark, f"{model_dir(spark, name, folder)}/model")
    columns = WEIGHTED_COLUMNS if weighted else ZSCORE_COLUMNS
    return finish(spark, name, folder, model.transform(data), columns)


def adaboost_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Real AdaBoost, 170 rounds of stumps at rate 1."""
    return _adaboost(spark, folder, "adaboost", weighted=False)


def adaboost_weighted_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """AdaBoost on last-hour-weighted snapshots, without stay length as a feature."""
    return _adaboost(spark, folder, "adaboost_weighted", weighted=True)


# ---------------------------------------------------------------- boosted trees


def save_state(spark: SparkSession, path: str, prep: Preparation, scaler: ZScaler, model: B.BoostedModel) -> None:
    """Preparation means, scaling statistics and the model in one directory."""
    prep.save(f"{path}/cohort_means")
    scaler.save(spark, f"{path}/scaler")
    model.save(spark, f"{path}/model")
    spark.createDataFrame([("complete",)], "status string").coalesce(1).write.mode("overwrite").parquet(f"{path}/state_complete")


def load_state(spark: SparkSession, path: str) -> tuple[Preparation, ZScaler, B.BoostedModel]:
    return Preparation.load(spark, f"{path}/cohort_means"), ZScaler.load(spark, f"{path}/scaler"), B.BoostedModel.load(spark, f"{path}/model")


def boosted_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Second-order boosted trees (200 trees, depth 6, rate 0.05, positives x8, step cap 2),
    saved together with the cohort means and scaling statistics."""
    scaled, scaler, prep = experiment_inputs(spark, folder)
    data = with_features(scaled, FEATURES)
    model = B.fit_boosted(data.where(F.col("folder") == "train"), FEATURES, BOOSTED)
    save_state(spark, model_dir(spark, "boosted", folder), prep, scaler, model)
    return finish(spark, "boosted", folder, model.transform(data), ZSCORE_COLUMNS)


def boosted_weighted_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on last-hour-weighted snapshots with ICULOS scaled in place
    (150 trees, depth 6, rate 0.3, positives x12, no step cap)."""
    scaled, _, _ = experiment_inputs(spark, folder, weighted=True, in_place=True)
    data = with_features(scaled, WEIGHTED_SCALED_FEATURES)
    model = B.fit_boosted(data.where(F.col("folder") == "train"), WEIGHTED_SCALED_FEATURES, BOOSTED_WEIGHTED)
    model.save(spark, f"{model_dir(spark, 'boosted_weighted', folder)}/model")
    return finish(spark, "boosted_weighted", folder, model.transform(data), WEIGHTED_COLUMNS)


# ---------------------------------------------------------------- saved models


EXPERIMENTS = {"forest": forest_experiment_job, "adaboost": adaboost_experiment_job, "boosted": boosted_experiment_job}


def train_missing(spark: SparkSession, folder: str, *names: str) -> None:
    """The training step of a run: fits those of the named models that no run has saved yet."""
    for name in names:
        if not is_complete(spark, f"{model_dir(spark, name, folder)}/scored"):
            EXPERIMENTS[name](spark, folder)


def saved_model_dir(spark: SparkSession, name: str, folder: str) -> str:
    """Directory of a model saved by its experiment. Never trains: it is an error if there is none."""
    path = model_dir(spark, name, folder)
    if not is_complete(spark, f"{path}/scored"):
        raise FileNotFoundError(f"no saved {name} model for {folder}: run its experiment first")
    return path
