"""Jobs from the merged panel to per-stay feature rows: preparation, snapshots,
scaling, feature vectors, class weights and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.scalar import bucket_right_closed
from stayline.operators.ordered import last_rows
from stayline.operators.ordering import with_positions
from stayline.operators.prepare import Preparation, filled_rows, prepared_columns, stay_length_band_counts
from stayline.operators.scaling import ZScaler, zscore_fit
from stayline.operators.snapshot import mean_snapshot, weighted_snapshot
from stayline.plans.panel import CURRENT_LINES_CTE, FILLED_PANEL_CTE, chart_path, stored_panel, train_panel
from stayline.session import is_complete, stored, table_path, write_once
from stayline.sources.csv import read_panel_csv
from stayline.spec import AGE_EDGES, ALL_MEASURES, ICU, STAY_BANDS, PanelSpec

SNAPSHOT_COLUMNS = ("patient_id", "folder") + ICU.static + ICU.measures


def state_path(spark: SparkSession, name: str, folder: str) -> str:
    """Where fitted state derived from ``folder``'s chart lines is kept."""
    return table_path(spark, f"state/{name}", chart_path(folder))


def filled_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel's model columns filled within each stay, stored once per input:
    the cohort means and every prepared table start from the same filled rows."""
    path = table_path(spark, "filled_panel", chart_path(folder))
    panel = stored_panel(spark, folder)
    if not is_complete(spark, path):
        write_once(filled_rows(panel, lines=panel.count()), path, partition_by=("folder",))
    schema = filled_rows(panel).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def filled_part(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Filled rows of the 'train' or the 'test' folder (partition-pruned at the scan)."""
    return filled_panel(spark, folder).where(F.col("folder") == name)


def fit_preparation(spark: SparkSession, folder: str, spec: PanelSpec = ICU) -> Preparation:
    """Cohort means fitted on the 'train' stays only, stored once per input as
    scoring state and read back on later calls."""
    path = state_path(spark, "cohort_means", folder)
    if not is_complete(spark, path):
        write_once(Preparation.fit_filled(filled_part(spark, folder, "train"), spec).means, path)
    return Preparation.load(spark, path, spec)


def stored_snapshots(spark: SparkSession, folder: str, weighted: bool = False) -> DataFrame:
    """Per-stay snapshots of both folders, built once per input and stored, so
    scaling, training and tuning reuse them without re-running the preparation."""
    path = table_path(spark, "weighted_snapshot" if weighted else "mean_snapshot", chart_path(folder))
    if not is_complete(spark, path):
        write_once(snapshots(prepared_panel(spark, folder), weighted=weighted), path)
    return spark.read.parquet(path)


def prepared_panel(spark: SparkSession, folder: str, prep: Preparation | None = None) -> DataFrame:
    """Both folders prepared with the training state, rows tagged with their folder."""
    prep = prep or fit_preparation(spark, folder)
    return prep.transform_filled(filled_panel(spark, folder))


def snapshots(prepared: DataFrame, weighted: bool = False, spec: PanelSpec = ICU) -> DataFrame:
    """One row per stay over its last ``spec.tail`` prepared lines."""
    reduce = weighted_snapshot if weighted else mean_snapshot
    out = reduce(prepared, spec.entity, spec.order, spec.static, spec.measures, spec.tail, carry=("folder",))
    return out.select(*SNAPSHOT_COLUMNS)


def fit_scaler(snapshot: DataFrame, spec: PanelSpec = ICU, in_place: bool = False) -> ZScaler:
    """Scaling statistics from the 'train' snapshot rows only."""
    train = snapshot.where(F.col("folder") == "train")
    if in_place:
        return ZScaler.fit(train, [*spec.measures, spec.stay_length])
    return ZScaler.fit(train.withColumn(f"{spec.stay_length}_scaled", F.col(spec.stay_length)), spec.scaled_features)


def scale(snapshot: DataFrame, scaler: ZScaler, spec: PanelSpec = ICU) -> DataFrame:
    """Scaled measure means plus ``ICULOS_scaled``; raw ICULOS is kept."""
    out = scaler.transform(snapshot, {f"{spec.stay_length}_scaled": spec.stay_length})
    return out


def feature_vector(df: DataFrame, features, spec: PanelSpec = ICU) -> F.Column:
    """The fixed-order feature array: a NULL category becomes -1, a NULL scaled
    value 0 (the training mean)."""
    cats = {spec.age_group, spec.gender}
    return F.array(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(-1.0 if c in cats else 0.0))
            for c in features
        ]
    )


def feature_rows(scaled: DataFrame, features=None, spec: PanelSpec = ICU) -> DataFrame:
    features = list(features or spec.feature_order)
    return scaled.select(
        spec.entity, "folder", feature_vector(scaled, features, spec).alias("features"),
        F.col(spec.label).cast("int").alias("label"),
    )


def balanced_weights(train_snapshot: DataFrame, label: str = "SepsisLabel") -> DataFrame:
    """Per label value: stays and the balanced weight N / (2 n)."""
    from pyspark.sql import Window

    counts = train_snapshot.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # at most one row per label value
    return counts.select("label", "n", (total / (2.0 * F.col("n"))).alias("weight"))


def stratified_folds(train_snapshot: DataFrame, k: int = 3, label: str = "SepsisLabel", entity: str = "patient_id") -> DataFrame:
    """Deterministic folds 0..k-1 whose sizes differ by at most one within each label.

    Stays are put in a fixed pseudo-random order (hash of the id, then the id),
    numbered within their label by a distributed global ordering, and dealt out
    round-robin.
    """
    stays = train_snapshot.select(entity, F.col(label).cast("int").alias("label"))
    ordered = with_positions(stays, [F.col("label").asc_nulls_last(), F.xxhash64(entity).asc(), F.col(entity).asc()])
    firsts = ordered.groupBy("label").agg(F.min("position").alias("_first"))
    return (
        ordered.join(F.broadcast(firsts), "label", "left")  # one row per label value
        .select(entity, "label", F.pmod(F.col("position") - F.col("_first"), F.lit(k)).cast("int").alias("fold"))
    )


# ---------------------------------------------------------------- jobs


def cohort_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training cohort means per (age group, gender), persisted as scoring state."""
    prep = fit_preparation(spark, folder)
    return prep.means.select("age_group", "Gender", "n_rows", *ICU.measures, "Age", "ICULOS", "SepsisLabel")


def prepare_train_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training stays: model columns, age group, filled within stays and from cohort means."""
    prep = fit_preparation(spark, folder)
    return prepared_columns(prep.transform_filled(filled_part(spark, folder, "train")))


def prepare_holdout_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out stays prepared like training ones, gaps filled from training means only."""
    prep = fit_preparation(spark, folder)
    return prepared_columns(prep.transform_filled(filled_part(spark, folder, "test")))


def prepare_csv_panels(spark: SparkSession, train: str, test: str) -> DataFrame:
    """Both merged panels, read from CSV files and prepared with the training means, tagged with their folder.

    A model measure that either panel lacks is left out. Rejected records are stored as a table of their own."""
    (train_rows, train_bad), (test_rows, test_bad) = (read_panel_csv(spark, path) for path in (train, test))
    stored(train_bad.withColumn("folder", F.lit("train")).union(test_bad.withColumn("folder", F.lit("test"))), "csv_quarantine")
    spec = ICU.among(set(train_rows.columns) & set(test_rows.columns))
    prep = Preparation.fit(train_rows, spec)
    parts = [prepared_columns(prep.transform(rows), spec).select(F.lit(name).alias("folder"), "*") for name, rows in (("train", train_rows), ("test", test_rows))]
    return parts[0].union(parts[1])


def last_n_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared training stay's last ten lines (all when fewer)."""
    prep = fit_preparation(spark, folder)
    rows = prepared_columns(prep.transform_filled(filled_part(spark, folder, "train")))
    return last_rows(rows, ICU.entity, ICU.order, ICU.tail)


def entity_static_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay, maxima of age group, gender, length of stay and label over its tail."""
    return stored_snapshots(spark, folder).select("patient_id", "folder", *ICU.static)


def entity_mean_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay: static maxima plus the mean of each model measure over its tail."""
    return stored_snapshots(spark, folder)


def entity_weighted_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay: static maxima plus last-hour-weighted means over its tail."""
    return stored_snapshots(spark, folder, weighted=True)


def filled_tail_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay, up to onset: the mean of each gap-filled measure over its last ten hours."""
    from stayline.operators.panel import fill_panel
    from stayline.spec import ALL_MEASURES

    filled = fill_panel(stored_panel(spark, folder))
    tail = last_rows(filled, "patient_id", "line_no", ICU.tail)
    return tail.groupBy("patient_id").agg(
        F.first("folder").alias("folder"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("ICULOS").alias("ICULOS"),
        F.max("SepsisLabel").alias("SepsisLabel"),
        *[F.avg(c).alias(c) for c in ALL_MEASURES],
    )


def scaled_snapshots(spark: SparkSession, folder: str, weighted: bool = False, in_place: bool = False):
    """(scaled snapshot of both folders, scaler, preparation)."""
    prep = fit_preparation(spark, folder)
    snap = stored_snapshots(spark, folder, weighted=weighted)
    scaler = fit_scaler(snap, in_place=in_place)
    if in_place:
        return scaler.transform(snap), scaler, prep
    return scale(snap, scaler), scaler, prep


ZSCORE_COLUMNS = ("patient_id", "age_group", "Gender", "ICULOS", "SepsisLabel") + ICU.measures + ("ICULOS_scaled",)


def zscore_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population std of each scaled feature on the training snapshot, persisted."""
    snap = stored_snapshots(spark, folder).where(F.col("folder") == "train")
    stats = zscore_fit(snap.withColumn("ICULOS_scaled", F.col("ICULOS")), ICU.scaled_features)
    local = spark.createDataFrame(stats.collect(), stats.schema)  # one row per feature
    local.coalesce(1).write.mode("overwrite").parquet(state_path(spark, "zscore", folder))
    return local


def zscore_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of both folders scaled with training statistics."""
    scaled, _, _ = scaled_snapshots(spark, folder)
    return scaled.select(*ZSCORE_COLUMNS)


def feature_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay: the 17-feature vector in fixed order, with no gaps, and the label."""
    scaled, _, _ = scaled_snapshots(spark, folder)
    return feature_rows(scaled)


def class_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training stays."""
    snap = stored_snapshots(spark, folder).where(F.col("folder") == "train")
    return balanced_weights(snap)


def stratified_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three class-balanced, deterministic folds of the training stays."""
    snap = stored_snapshots(spark, folder).where(F.col("folder") == "train")
    return stratified_folds(snap)


def stay_band_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per folder and length-of-stay band, empty bands included."""
    return stay_length_band_counts(stored_panel(spark, folder), STAY_BANDS)


def cohort_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, rows and positive stays per folder, age group and gender (NULL groups kept)."""
    panel = stored_panel(spark, folder)
    stays = panel.groupBy("patient_id").agg(
        F.first("folder").alias("folder"),
        F.min_by("Age", "line_no").alias("Age"),
        F.min_by("Gender", "line_no").alias("Gender"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("SepsisLabel").alias("pos"),
    )
    return (
        stays.withColumn("age_group", bucket_right_closed("Age", AGE_EDGES))
        .groupBy("folder", "age_group", "Gender")
        .agg(
            F.count(F.lit(1)).alias("n_stays"),
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.count_if(F.col("pos") == 1).alias("n_positive"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic jobs above.

_M14 = ICU.measures
_PREP_COLS = list(_M14) + ["Age", "Gender", "ICULOS", "SepsisLabel", "age_group"]
_AGE_GROUP = """CASE WHEN Age > 0 AND Age <= 18 THEN 0 WHEN Age > 18 AND Age <= 30 THEN 1
  WHEN Age > 30 AND Age <= 50 THEN 2 WHEN Age > 50 AND Age <= 70 THEN 3
  WHEN Age > 70 AND Age <= 90 THEN 4 WHEN Age > 90 AND Age <= 100 THEN 5 END"""


def _ff(c):
    return (f"last_value({c} IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY line_no "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}")


def _bf(c):
    return (f"coalesce({c}, first_value({c} IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY line_no "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}")


PREPARED_CTE = f"""{CURRENT_LINES_CTE}, modelled AS (
  SELECT patient_id, folder, line_no, {", ".join(_M14)}, Age, Gender, ICULOS, SepsisLabel,
         CAST({_AGE_GROUP} AS INTEGER) AS age_group FROM merged
), ff AS (
  SELECT patient_id, folder, line_no, {", ".join(_ff(c) for c in _PREP_COLS)} FROM modelled
), filled AS (
  SELECT patient_id, folder, line_no, {", ".join(_bf(c) for c in _PREP_COLS)} FROM ff
), means AS (
  SELECT age_group, Gender, count(*) AS n_rows,
         {", ".join(f"avg({c}) AS {c}" for c in list(_M14) + ["Age", "ICULOS", "SepsisLabel"])}
  FROM filled WHERE folder = 'train' AND age_group IS NOT NULL AND Gender IS NOT NULL
  GROUP BY age_group, Gender
), prepared AS (
  SELECT f.patient_id, f.folder, f.line_no,
         {", ".join(f"coalesce(f.{c}, m.{c}) AS {c}" for c in list(_M14) + ["Age"])},
         f.Gender, f.ICULOS, f.SepsisLabel, f.age_group
  FROM filled f LEFT JOIN means m ON f.age_group = m.age_group AND f.Gender = m.Gender
), tail AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY line_no DESC) AS rk
                 FROM prepared) WHERE rk <= 10
), snapshot AS (
  SELECT patient_id, any_value(folder) AS folder, max(age_group) AS age_group, max(Gender) AS Gender,
         max(ICULOS) AS ICULOS, max(SepsisLabel) AS SepsisLabel,
         {", ".join(f"avg({c}) AS {c}" for c in _M14)}
  FROM tail GROUP BY patient_id
)"""

COHORT_MEANS_SQL = f"WITH {PREPARED_CTE} SELECT * FROM means"

_PREPARED_SELECT = ", ".join(["patient_id", "line_no", *_M14, "Age", "Gender", "ICULOS", "SepsisLabel", "age_group"])
PREPARE_TRAIN_PANEL_SQL = f"WITH {PREPARED_CTE} SELECT {_PREPARED_SELECT} FROM prepared WHERE folder = 'train'"
PREPARE_HOLDOUT_PANEL_SQL = f"WITH {PREPARED_CTE} SELECT {_PREPARED_SELECT} FROM prepared WHERE folder = 'test'"
LAST_N_ROWS_SQL = f"WITH {PREPARED_CTE} SELECT {_PREPARED_SELECT} FROM tail WHERE folder = 'train'"
ENTITY_STATIC_MAX_SQL = f"""WITH {PREPARED_CTE}
SELECT patient_id, folder, age_group, Gender, ICULOS, SepsisLabel FROM snapshot"""
ENTITY_MEAN_SNAPSHOT_SQL = f"WITH {PREPARED_CTE} SELECT * FROM snapshot"
ENTITY_WEIGHTED_SNAPSHOT_SQL = f"""WITH {PREPARED_CTE}
SELECT patient_id, any_value(folder) AS folder, max(age_group) AS age_group, max(Gender) AS Gender,
       max(ICULOS) AS ICULOS, max(SepsisLabel) AS SepsisLabel,
       {", ".join(f"(coalesce(sum({c}), 0) + arg_max_null({c}, line_no)) / (count(*) + 1) AS {c}" for c in _M14)}
FROM tail GROUP BY patient_id"""

_SCALED = list(_M14) + ["ICULOS_scaled"]
ZSCORE_CTE = f"""{PREPARED_CTE}, feats AS (
  SELECT *, CAST(ICULOS AS DOUBLE) AS ICULOS_scaled FROM snapshot
), stats AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, "
      f"CASE WHEN count({c}) = 0 OR stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1.0 "
      f"ELSE stddev_pop({c}) END AS scale FROM feats WHERE folder = 'train'"
      for c in _SCALED)}
), scaled AS (
  SELECT patient_id, folder, age_group, Gender, ICULOS, SepsisLabel,
         {", ".join(f"(f.{c} - (SELECT mean FROM stats WHERE feature = '{c}')) / (SELECT scale FROM stats WHERE feature = '{c}') AS {c}" for c in _SCALED)}
  FROM feats f
)"""

ZSCORE_FIT_SQL = f"WITH {ZSCORE_CTE} SELECT * FROM stats"
ZSCORE_APPLY_SQL = f"""WITH {ZSCORE_CTE}
SELECT patient_id, age_group, Gender, ICULOS, SepsisLabel, {", ".join(_SCALED)} FROM scaled"""
FEATURE_MATRIX_SQL = f"""WITH {ZSCORE_CTE}
SELECT patient_id, folder,
       [coalesce(CAST(age_group AS DOUBLE), -1.0), coalesce(CAST(Gender AS DOUBLE), -1.0),
        {", ".join(f"coalesce({c}, 0.0)" for c in _SCALED)}] AS features,
       SepsisLabel AS label
FROM scaled"""

CLASS_WEIGHTS_SQL = f"""WITH {PREPARED_CTE}, c AS (
  SELECT SepsisLabel AS label, count(*) AS n FROM snapshot WHERE folder = 'train' GROUP BY 1)
SELECT label, n, (SELECT sum(n) FROM c) / (2.0 * n) AS weight FROM c"""

STAY_BAND_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE}, stays AS (
  SELECT patient_id, any_value(folder) AS folder, max(ICULOS) AS len, max(SepsisLabel) AS pos
  FROM merged GROUP BY patient_id
), banded AS (
  SELECT *, CASE WHEN len >= 0 AND len < 30 THEN '[0,30)' WHEN len >= 30 AND len < 55 THEN '[30,55)'
                 WHEN len >= 55 AND len < 400 THEN '[55,400)' END AS band FROM stays
), grid AS (
  SELECT folder, band FROM (SELECT DISTINCT folder FROM stays),
       (VALUES ('[0,30)'), ('[30,55)'), ('[55,400)')) AS b(band)
)
SELECT g.folder, g.band, count(s.patient_id) AS n_stays, count_if(s.pos = 1) AS n_positive
FROM grid g LEFT JOIN banded s ON s.folder = g.folder AND s.band = g.band
GROUP BY g.folder, g.band"""

COHORT_SIZES_SQL = f"""WITH {CURRENT_LINES_CTE}, stays AS (
  SELECT patient_id, any_value(folder) AS folder, arg_min_null(Age, line_no) AS Age,
         arg_min_null(Gender, line_no) AS Gender, count(*) AS n_rows, max(SepsisLabel) AS pos
  FROM merged GROUP BY patient_id)
SELECT folder, CAST({_AGE_GROUP} AS INTEGER) AS age_group, Gender, count(*) AS n_stays,
       sum(n_rows) AS n_rows, count_if(pos = 1) AS n_positive
FROM stays GROUP BY ALL"""

FILLED_TAIL_SNAPSHOT_SQL = f"""WITH {FILLED_PANEL_CTE}, tail AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY line_no DESC) AS rk
                 FROM filled) WHERE rk <= 10)
SELECT patient_id, any_value(folder) AS folder, count(*) AS n_rows, max(ICULOS) AS ICULOS,
       max(SepsisLabel) AS SepsisLabel, {", ".join(f"avg({c}) AS {c}" for c in ALL_MEASURES)}
FROM tail GROUP BY patient_id"""
