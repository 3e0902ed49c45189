"""Jobs that build and describe the merged stay panel from the landed chart lines.

Each ``*_job(spark, folder)`` reads the tables under ``folder`` and returns a
DataFrame; the merged panel itself is built once per input and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.scalar import bucket_right_closed, nan_to_null, strip_suffix, trailing_number
from stayline.operators import panel as P
from stayline.operators.ordering import natural_order
from stayline.session import is_complete, table_path, write_once
from stayline.sources.chart import DOUBLE_COLUMNS, PANEL_SCHEMA, read_chart_rows
from stayline.spec import AGE_EDGES, ICU, NUMERIC_COLUMNS


def chart_path(folder: str) -> str:
    return f"{folder}/chart_rows.parquet"


def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel of ``folder``'s chart lines, built on first use and stored
    partitioned by folder ('train' / 'test'); later calls read the stored table."""
    src = chart_path(folder)
    path = table_path(spark, "merged_panel", src)
    if not is_complete(spark, path):
        chart = read_chart_rows(spark, src)
        write_once(P.merge_panel(chart, lines=chart.count()), path, partition_by=("folder",))
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*P.PANEL_COLUMNS)


def train_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows of the 'train' folder (partition-pruned at the scan)."""
    return stored_panel(spark, folder).where(F.col("folder") == "train")


def build_merged_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all chunks into one row per stay hour, cut at sepsis onset, stored once."""
    return stored_panel(spark, folder)


def latest_line_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each file line and how many versions of it arrived."""
    from stayline.operators.quality import line_versions

    return line_versions(read_chart_rows(spark, chart_path(folder)))


def entity_id_from_file_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stay id and id number of every delivered stay file name."""
    chart = read_chart_rows(spark, chart_path(folder)).select("file_name")
    lines = spark.read.parquet(f"{folder}/psv_lines.parquet").select("file_name")
    names = chart.union(lines).distinct()
    pid = strip_suffix("file_name")
    return names.select("file_name", pid.alias("patient_id"), trailing_number(pid).alias("id_number"))


def label_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each current line whose label differs from the previous line's."""
    return P.label_change_flags(read_chart_rows(spark, chart_path(folder)))


def truncate_at_onset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay: lines before and after onset truncation, and the rule applied."""
    return P.truncation_report(read_chart_rows(spark, chart_path(folder)))


def onset_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged stay: first/last ICU hour, rows, onset hour and ever-positive."""
    return P.onset_summary(stored_panel(spark, folder))


def forward_backward_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel with every measure and demographic filled within its stay."""
    return P.fill_panel(stored_panel(spark, folder)).select(*P.PANEL_COLUMNS)


def stay_ages(panel: DataFrame) -> DataFrame:
    """Per stay: Age and Gender on its lowest line and the right-closed age group."""
    return panel.groupBy("patient_id").agg(
        F.min_by("Age", "line_no").alias("Age"),
        F.min_by("Gender", "line_no").alias("Gender"),
    ).withColumn("age_group", bucket_right_closed("Age", AGE_EDGES))


def age_group_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay's age group from six right-closed bins; NULL outside them."""
    return stay_ages(stored_panel(spark, folder)).select("patient_id", "Age", "age_group")


def natural_id_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stay ids ordered by their trailing number, ids without digits last."""
    ids = stored_panel(spark, folder).select("patient_id").distinct()
    return natural_order(ids, "patient_id").select("patient_id", "id_number", "position")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states the same results without the skew-safe machinery; tests compare.

_DOUBLE_SELECT = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in DOUBLE_COLUMNS)
_PANEL_SELECT = ", ".join(("patient_id", "folder", "line_no") + NUMERIC_COLUMNS)

CURRENT_LINES_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                               ORDER BY received_at DESC, delivery_id DESC) AS rn
  FROM chart_rows
), cur AS (
  SELECT CASE WHEN ends_with(file_name, '.psv') THEN left(file_name, length(file_name) - 4)
              ELSE file_name END AS patient_id,
         folder, line_no, {_DOUBLE_SELECT}, Gender, ICULOS, SepsisLabel
  FROM ranked WHERE rn = 1
), marked AS (
  SELECT *, coalesce(SepsisLabel <> lag(SepsisLabel) OVER w, true) AS changed,
         row_number() OVER w AS pos
  FROM cur WINDOW w AS (PARTITION BY patient_id ORDER BY line_no)
), verdict AS (
  SELECT patient_id, count_if(changed) AS n_marks,
         min(line_no) FILTER (WHERE changed AND pos > 1) AS second_mark,
         arg_min_null(SepsisLabel, line_no) AS first_label, min(line_no) AS first_line
  FROM marked GROUP BY patient_id
), judged AS (
  SELECT m.*,
         CASE WHEN v.n_marks = 2 THEN m.line_no <= v.second_mark
              WHEN v.first_label = 1 THEN m.line_no = v.first_line ELSE true END AS keep,
         CASE WHEN v.n_marks = 2 THEN 'one_change'
              WHEN v.first_label = 1 THEN 'starts_positive' ELSE 'kept_all' END AS branch
  FROM marked m JOIN verdict v USING (patient_id)
), merged AS (
  SELECT {_PANEL_SELECT} FROM judged WHERE keep
)"""

MERGED_PANEL_SQL = f"WITH {CURRENT_LINES_CTE} SELECT * FROM merged"

LABEL_CHANGES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT patient_id, line_no, SepsisLabel, changed FROM marked"

TRUNCATE_AT_ONSET_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT patient_id, count(*) AS n_lines, count_if(keep) AS n_kept, any_value(branch) AS branch
FROM judged GROUP BY patient_id"""

ONSET_HOURS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT patient_id, any_value(folder) AS folder, count(*) AS n_rows, min(ICULOS) AS first_iculos,
       max(ICULOS) AS last_iculos, arg_min_null(ICULOS, line_no) FILTER (WHERE SepsisLabel = 1) AS onset_iculos,
       max(SepsisLabel) AS ever_positive
FROM merged GROUP BY patient_id"""

_FILLED = P.FILLED_COLUMNS
_FF = ", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY line_no "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
    for c in _FILLED
)
_BF = ", ".join(
    f"coalesce({c}, first_value({c} IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY line_no "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in _FILLED
)
FILLED_PANEL_CTE = f"""{CURRENT_LINES_CTE}, ffilled AS (
  SELECT patient_id, folder, line_no, ICULOS, SepsisLabel, {_FF} FROM merged
), filled AS (
  SELECT patient_id, folder, line_no, ICULOS, SepsisLabel, {_BF} FROM ffilled
)"""

FORWARD_BACKWARD_FILL_SQL = f"WITH {FILLED_PANEL_CTE} SELECT {_PANEL_SELECT} FROM filled"

_AGE_GROUP_SQL = """CASE WHEN Age > 0 AND Age <= 18 THEN 0 WHEN Age > 18 AND Age <= 30 THEN 1
  WHEN Age > 30 AND Age <= 50 THEN 2 WHEN Age > 50 AND Age <= 70 THEN 3
  WHEN Age > 70 AND Age <= 90 THEN 4 WHEN Age > 90 AND Age <= 100 THEN 5 END"""

AGE_GROUP_BUCKETS_SQL = f"""WITH {CURRENT_LINES_CTE}, ages AS (
  SELECT patient_id, arg_min_null(Age, line_no) AS Age FROM merged GROUP BY patient_id)
SELECT patient_id, Age, CAST({_AGE_GROUP_SQL} AS INTEGER) AS age_group FROM ages"""

NATURAL_ID_ORDER_SQL = f"""WITH {CURRENT_LINES_CTE}, ids AS (
  SELECT DISTINCT patient_id,
         TRY_CAST(nullif(regexp_extract(patient_id, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT) AS id_number
  FROM merged)
SELECT patient_id, id_number,
       row_number() OVER (ORDER BY id_number ASC NULLS LAST, patient_id) AS position
FROM ids"""

ENTITY_ID_FROM_FILE_NAME_SQL = """WITH names AS (
  SELECT file_name FROM chart_rows UNION SELECT file_name FROM psv_lines
), ids AS (
  SELECT file_name, CASE WHEN ends_with(file_name, '.psv') THEN left(file_name, length(file_name) - 4)
                         ELSE file_name END AS patient_id FROM names)
SELECT file_name, patient_id,
       TRY_CAST(nullif(regexp_extract(patient_id, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT) AS id_number
FROM ids"""

_VALUE_COLS = NUMERIC_COLUMNS
_CHANGED_SQL = " OR ".join(
    f"(count(DISTINCT {c}n) > 1 OR (count({c}n) > 0 AND count({c}n) < count(*)))" for c in _VALUE_COLS
)
LATEST_LINE_VERSIONS_SQL = f"""WITH norm AS (
  SELECT file_name, line_no, delivery_id, received_at,
         {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}n" if c in DOUBLE_COLUMNS else f"{c} AS {c}n" for c in _VALUE_COLS)}
  FROM chart_rows)
SELECT file_name, line_no,
       arg_max_null(delivery_id, (received_at, delivery_id)) AS delivery_id,
       max(received_at) AS received_at,
       count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries,
       ({_CHANGED_SQL}) AS changed
FROM norm GROUP BY file_name, line_no"""
