"""Evaluation reports over a scored stay table.

The jobs here score the stays with a fixed rule (scaled heart rate at least 0.5
predicts 1), so every report has an exact answer; the experiments use the same
functions on a trained model's predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.operators import evaluation as E
from stayline.plans.features import ZSCORE_CTE, scaled_snapshots
from stayline.spec import STAY_BANDS, ZSCORE_BANDS

SETS = ("train", "test")
GROUP_SLICES = {"Gender": (0, 1), "age_group": (0, 1, 2, 3, 4, 5)}


def rule_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled snapshots of both folders with set, label and the rule's prediction."""
    scaled, _, _ = scaled_snapshots(spark, folder)
    return scaled.select(
        "*",
        F.col("folder").alias("set"),
        F.col("SepsisLabel").alias("label"),
        F.when(F.col("HR") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def set_metrics(scored: DataFrame) -> DataFrame:
    grid = scored.sparkSession.createDataFrame([(s,) for s in SETS], "set string")
    return E.metrics_on_grid(scored, grid, ["set"])


def zscore_band_f1(scored: DataFrame) -> DataFrame:
    parts = []
    for var in ("HR", "Temp"):
        m = E.banded_metrics(scored, var, ZSCORE_BANDS).select(F.lit(var).alias("variable"), "band", "n", "f1")
        parts.append(m)
    return parts[0].unionByName(parts[1])


def binary_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and RMSE per set."""
    return set_metrics(rule_scored(spark, folder))


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """All four (true, predicted) cells per set."""
    return E.confusion_cells(rule_scored(spark, folder), SETS)


def metrics_by_stay_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of held-out stays per length-of-stay band."""
    test = rule_scored(spark, folder).where(F.col("set") == "test")
    return E.banded_metrics(test, "ICULOS", STAY_BANDS)


def f1_by_zscore_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of held-out stays per band of scaled heart rate and temperature."""
    return zscore_band_f1(rule_scored(spark, folder).where(F.col("set") == "test"))


def f1_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of held-out stays per gender and per age group."""
    return E.slice_f1(rule_scored(spark, folder).where(F.col("set") == "test"), GROUP_SLICES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_RULE_CTE = f"""{ZSCORE_CTE}, scored AS (
  SELECT *, folder AS set, SepsisLabel AS label, CASE WHEN HR >= 0.5 THEN 1 ELSE 0 END AS predicted FROM scaled
)"""


def _metrics_sql(n="n", tp="tp", fp="fp", fn="fn", tn="tn"):
    return f"""{n} AS n, {tp} AS tp, {fp} AS fp, {fn} AS fn, {tn} AS tn,
  CASE WHEN {n} > 0 THEN ({tp} + {tn}) / {n} END AS accuracy,
  CASE WHEN {n} > 0 THEN CASE WHEN {tp} + {fp} > 0 THEN {tp} / ({tp} + {fp}) ELSE 0 END END AS precision,
  CASE WHEN {n} > 0 THEN CASE WHEN {tp} + {fn} > 0 THEN {tp} / ({tp} + {fn}) ELSE 0 END END AS recall,
  CASE WHEN {n} > 0 THEN CASE WHEN 2 * {tp} + {fp} + {fn} > 0 THEN 2 * {tp} / (2 * {tp} + {fp} + {fn}) ELSE 0 END END AS f1,
  CASE WHEN {n} > 0 THEN sqrt(({fp} + {fn}) / {n}) END AS rmse"""


_COUNTS = """count(s.label) AS n, count_if(s.label = 1 AND s.predicted = 1) AS tp, count_if(s.label <> 1 AND s.predicted = 1) AS fp,
  count_if(s.label = 1 AND s.predicted <> 1) AS fn, count_if(s.label <> 1 AND s.predicted <> 1) AS tn"""

BINARY_METRICS_SQL = f"""WITH {_RULE_CTE}, c AS (
  SELECT g.set, {_COUNTS} FROM (VALUES ('train'), ('test')) g(set) LEFT JOIN scored s ON s.set = g.set GROUP BY g.set)
SELECT set, {_metrics_sql()} FROM c"""

CONFUSION_MATRIX_SQL = f"""WITH {_RULE_CTE}
SELECT g.set, g.true_label, g.predicted, count(s.label) AS n
FROM (SELECT * FROM (VALUES ('train'), ('test')) a(set), (VALUES (0), (1)) b(true_label), (VALUES (0), (1)) c(predicted)) g
LEFT JOIN scored s ON s.set = g.set AND s.label = g.true_label AND s.predicted = g.predicted
GROUP BY ALL"""

METRICS_BY_STAY_BAND_SQL = f"""WITH {_RULE_CTE}, banded AS (
  SELECT *, CASE WHEN ICULOS >= 0 AND ICULOS < 30 THEN '[0,30)' WHEN ICULOS >= 30 AND ICULOS < 55 THEN '[30,55)'
                 WHEN ICULOS >= 55 AND ICULOS < 400 THEN '[55,400)' END AS band
  FROM scored WHERE set = 'test'
), c AS (
  SELECT g.band, {_COUNTS} FROM (VALUES ('[0,30)'), ('[30,55)'), ('[55,400)')) g(band)
  LEFT JOIN banded s ON s.band = g.band GROUP BY g.band)
SELECT band, {_metrics_sql()} FROM c"""

_ZB = " ".join(f"WHEN v >= {lo} AND v < {hi} THEN '{name}'" for name, lo, hi in ZSCORE_BANDS)
F1_BY_ZSCORE_BAND_SQL = f"""WITH {_RULE_CTE}, vals AS (
  SELECT 'HR' AS variable, HR AS v, label, predicted FROM scored WHERE set = 'test'
  UNION ALL SELECT 'Temp', Temp, label, predicted FROM scored WHERE set = 'test'
), banded AS (SELECT *, CASE {_ZB} END AS band FROM vals
), grid AS (
  SELECT * FROM (VALUES ('HR'), ('Temp')) a(variable), (VALUES {", ".join(f"('{b[0]}')" for b in ZSCORE_BANDS)}) b(band)
), c AS (
  SELECT g.variable, g.band, {_COUNTS} FROM grid g LEFT JOIN banded s ON s.variable = g.variable AND s.band = g.band GROUP BY ALL)
SELECT variable, band, n, CASE WHEN n > 0 THEN CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END END AS f1 FROM c"""

F1_BY_GROUP_SQL = f"""WITH {_RULE_CTE}, vals AS (
  SELECT 'Gender' AS slice_column, Gender AS slice_value, label, predicted FROM scored WHERE set = 'test'
  UNION ALL SELECT 'age_group', age_group, label, predicted FROM scored WHERE set = 'test'
), grid AS (
  SELECT 'Gender' AS slice_column, unnest([0, 1]) AS slice_value
  UNION ALL SELECT 'age_group', unnest([0, 1, 2, 3, 4, 5])
), c AS (
  SELECT g.slice_column, g.slice_value, {_COUNTS} FROM grid g
  LEFT JOIN vals s ON s.slice_column = g.slice_column AND s.slice_value = g.slice_value GROUP BY ALL)
SELECT slice_column, slice_value, n, CASE WHEN n > 0 THEN CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END END AS f1 FROM c"""
