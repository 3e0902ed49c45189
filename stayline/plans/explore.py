"""Exploration of the training panel (merged, truncated, not filled): column
profile, correlations, counts, coverage, groups, histograms and density curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.operators import distributions as D
from stayline.operators.profile import correlations, describe, unpivot_row
from stayline.plans.panel import CURRENT_LINES_CTE, chart_path, train_panel
from stayline.session import table_path, write_table
from stayline.spec import NUMERIC_COLUMNS

COVERAGE_THRESHOLD = 0.85
HIST_BINS = 60
KDE_POINTS = 200

# Stay-level density variables (maxima per stay), grouped by whether the stay turned positive.
STAY_DENSITY_VARIABLES = ("ICULOS", "HospAdmTime")
# Row-level density variables: six vitals and ten labs, grouped by the row's label.
ROW_DENSITY_VARIABLES = (
    "HR", "O2Sat", "Temp", "SBP", "MAP", "Resp",
    "BUN", "Creatinine", "Glucose", "Magnesium", "Potassium", "Hct", "Hgb", "WBC", "Platelets", "Calcium",
)
PROFILED = ("patient_id",) + NUMERIC_COLUMNS


def report_path(spark: SparkSession, name: str, folder: str) -> str:
    return table_path(spark, f"reports/{name}", chart_path(folder))


def max_profile(panel: DataFrame) -> DataFrame:
    """One row per stay: the maximum of every numeric column."""
    return panel.groupBy("patient_id").agg(*[F.max(c).alias(c) for c in NUMERIC_COLUMNS])


def stay_flags(panel: DataFrame) -> DataFrame:
    """Per stay: rows, positive rows and whether any column has a value (for coverage)."""
    return panel.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("SepsisLabel") == 1).alias("n_pos_rows"),
        *[F.max(F.col(c).isNotNull().cast("int")).alias(f"has_{c}") for c in NUMERIC_COLUMNS],
    )


def describe_columns(panel: DataFrame) -> DataFrame:
    return describe(panel, NUMERIC_COLUMNS, ("patient_id",))


def coverage(panel: DataFrame) -> DataFrame:
    """Per column: stays with at least one value, all stays, and the share."""
    flags = stay_flags(panel)
    wide = flags.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"has_{c}").alias(f"h_{c}") for c in NUMERIC_COLUMNS])
    items = [("patient_id", {"with": F.col("n"), "n": F.col("n")})] + [
        (c, {"with": F.coalesce(F.col(f"h_{c}"), F.lit(0)), "n": F.col("n")}) for c in NUMERIC_COLUMNS
    ]
    out = unpivot_row(wide, items)
    return out.select(
        "column_name",
        F.col("with").cast("long").alias("n_stays_with_value"),
        F.col("n").cast("long").alias("n_stays"),
        (F.col("with") / F.col("n")).alias("coverage"),
    )


def age_values(profile: DataFrame) -> DataFrame:
    """Stay ages by gender for the populations 'all' and 'positive' (NULL age or
    gender dropped)."""
    kept = profile.where(F.col("Age").isNotNull() & F.col("Gender").isNotNull())
    every = D.long_values(kept, ["Age"], "all", "Gender")
    pos = D.long_values(kept.where(F.col("SepsisLabel") == 1), ["Age"], "positive", "Gender")
    return every.unionByName(pos)


def density_values(panel: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stay-level, row-level) long values for the density histograms, grouped by label."""
    stay = D.long_values(profile, STAY_DENSITY_VARIABLES, "all", "SepsisLabel")
    row = D.long_values(panel, ROW_DENSITY_VARIABLES, "all", "SepsisLabel")
    return stay, row


# ---------------------------------------------------------------- jobs


def describe_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every train-panel column, written as a table."""
    out = describe_columns(train_panel(spark, folder))
    path = report_path(spark, "describe_columns", folder)
    write_table(out, path)
    return spark.read.parquet(path)


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the 24 numeric columns (lower triangle)."""
    return correlations(train_panel(spark, folder), NUMERIC_COLUMNS)


def positive_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positive rows and stays against all rows and stays."""
    flags = stay_flags(train_panel(spark, folder))
    return flags.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("n_pos_rows"), F.lit(0)).cast("long").alias("n_positive_rows"),
        F.count(F.lit(1)).alias("n_stays"),
        F.count_if(F.col("n_pos_rows") > 0).alias("n_positive_stays"),
    )


def null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column."""
    panel = train_panel(spark, folder)
    wide = panel.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"z_{c}") for c in PROFILED])
    items = [(c, {"n_rows": F.col("n"), "n_null": F.col(f"z_{c}")}) for c in PROFILED]
    return unpivot_row(wide, items).select(
        "column_name", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
    )


def entity_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, the stays that have at least one value in it."""
    return coverage(train_panel(spark, folder))


def select_by_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns observed in strictly more than 85% of stays."""
    cov = coverage(train_panel(spark, folder))
    return cov.where(F.col("n_stays_with_value") > F.lit(COVERAGE_THRESHOLD) * F.col("n_stays")).select(
        "column_name", "n_stays_with_value", "coverage"
    )


def entities_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stays per gender, overall and among positive rows."""
    per = train_panel(spark, folder).groupBy("Gender", "patient_id").agg(F.max(F.col("SepsisLabel") == 1).alias("pos"))
    return per.groupBy("Gender").agg(F.count(F.lit(1)).alias("n_stays"), F.count_if("pos").alias("n_positive_stays"))


def range_by_population_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum stay age over all stays and over positive stays."""
    prof = train_panel(spark, folder).groupBy("patient_id").agg(F.max("Age").alias("Age"), F.max("SepsisLabel").alias("pos"))
    pos = F.col("pos") == 1
    wide = prof.agg(
        F.count(F.lit(1)).alias("n_all"), F.min("Age").alias("lo_all"), F.max("Age").alias("hi_all"),
        F.count_if(pos).alias("n_pos"), F.min(F.when(pos, F.col("Age"))).alias("lo_pos"), F.max(F.when(pos, F.col("Age"))).alias("hi_pos"),
    )
    items = [
        ("all", {"n_stays": F.col("n_all"), "min_age": F.col("lo_all"), "max_age": F.col("hi_all")}),
        ("positive", {"n_stays": F.col("n_pos"), "min_age": F.col("lo_pos"), "max_age": F.col("hi_pos")}),
    ]
    return unpivot_row(wide, items, key="population").select(
        "population", F.col("n_stays").cast("long"), "min_age", "max_age"
    )


def entity_max_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay, the maximum of every numeric column."""
    return max_profile(train_panel(spark, folder))


def entity_observation_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay and numeric column: the stay's rows and the rows carrying a value."""
    per = train_panel(spark, folder).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"v_{c}") for c in NUMERIC_COLUMNS]
    )
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"v_{c}").alias("n_values")) for c in NUMERIC_COLUMNS]))
    return per.select("patient_id", "n_rows", cells.alias("_c")).select(
        "patient_id", "_c.column_name", "n_rows", F.col("_c.n_values").cast("long").alias("n_values")
    )


def histogram_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """60-bin histogram of stay age by gender, over all stays and positive stays."""
    h = D.histogram(age_values(max_profile(train_panel(spark, folder))), HIST_BINS)
    return h.select("population", F.col("group").alias("Gender"), "bin", "bin_lo", "bin_hi", "n")


def histogram_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label 60-bin density histograms of two stay-level and sixteen row-level variables."""
    panel = train_panel(spark, folder)
    stay, row = density_values(panel, max_profile(panel))
    parts = []
    for level, values in (("stay", stay), ("row", row)):
        h = D.with_density(D.histogram(values, HIST_BINS))
        parts.append(h.select("variable", F.lit(level).alias("level"), F.col("group").alias("label"), "bin", "bin_lo", "bin_hi", "n", "density"))
    return parts[0].unionByName(parts[1])


def kernel_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves on 200 shared points for every histogram's groups."""
    panel = train_panel(spark, folder)
    profile = max_profile(panel)
    ages = age_values(profile)
    stay, row = density_values(panel, profile)
    age_curves = D.kernel_density(ages, KDE_POINTS)
    # A count histogram's curve is scaled by the group size and the bin width.
    width = D.histogram(ages, HIST_BINS).select(*D.KEYS, "w").distinct()
    sizes = D.group_stats(ages).select(*D.KEYS, "group", "n")
    age_curves = (
        age_curves.join(F.broadcast(width), list(D.KEYS)).join(F.broadcast(sizes), [*D.KEYS, "group"])
        .withColumn("curve", F.col("density") * F.col("n") * F.col("w")).drop("w", "n")
    )
    other = D.kernel_density(stay.unionByName(row), KDE_POINTS).withColumn("curve", F.col("density"))
    return age_curves.unionByName(other).select("variable", "population", "group", "point", "x", "density", "curve")


def binned_kernel_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Density curves of the row-level variables from pre-binned values (bounded work)."""
    row = D.long_values(train_panel(spark, folder), ROW_DENSITY_VARIABLES, "all", "SepsisLabel")
    return D.binned_kernel_density(row, KDE_POINTS).withColumn("curve", F.col("density")).select(
        "variable", "population", "group", "point", "x", "density", "curve"
    )


def approx_quartiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of every numeric column within 0.01 rank error, one bounded-memory pass."""
    panel = train_panel(spark, folder)
    wide = panel.agg(
        *[F.count(c).alias(f"n_{c}") for c in NUMERIC_COLUMNS],
        *[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], 10000).alias(f"q_{c}") for c in NUMERIC_COLUMNS],
    )
    items = [(c, {"n": F.col(f"n_{c}"), "q": F.col(f"q_{c}")}) for c in NUMERIC_COLUMNS]
    return unpivot_row(wide, items).select(
        "column_name", F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def approx_entity_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, approximately how many stays have a value (HyperLogLog++ sketches)."""
    panel = train_panel(spark, folder)
    rsd = 0.01
    wide = panel.agg(
        F.approx_count_distinct("patient_id", rsd).alias("n"),
        *[F.approx_count_distinct(F.when(F.col(c).isNotNull(), F.col("patient_id")), rsd).alias(f"h_{c}") for c in NUMERIC_COLUMNS],
    )
    items = [("patient_id", {"w": F.col("n"), "n": F.col("n")})] + [(c, {"w": F.col(f"h_{c}"), "n": F.col("n")}) for c in NUMERIC_COLUMNS]
    return unpivot_row(wide, items).select(
        "column_name", F.col("w").cast("long").alias("n_stays_with_value_approx"), F.col("n").cast("long").alias("n_stays_approx")
    )


def explore_panel_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole exploration of the training panel; each report is written as
    a table and the result lists the reports with their row counts and paths."""
    reports = {
        "describe_columns": describe_columns_job,
        "correlation_matrix": correlation_matrix_job,
        "positive_count": positive_count_job,
        "null_counts": null_counts_job,
        "entity_coverage": entity_coverage_job,
        "select_by_coverage": select_by_coverage_job,
        "entities_by_group": entities_by_group_job,
        "range_by_population": range_by_population_job,
        "histogram_counts": histogram_counts_job,
        "histogram_density": histogram_density_job,
        "kernel_density": kernel_density_job,
    }
    rows = []
    for name, job in reports.items():
        path = report_path(spark, f"explore/{name}", folder)
        write_table(job(spark, folder), path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, n_rows long, path string")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TRAIN_CTE = f"{CURRENT_LINES_CTE}, train AS (SELECT * FROM merged WHERE folder = 'train')"

DESCRIBE_COLUMNS_SQL = f"""WITH {TRAIN_CTE}, ids AS (
  SELECT patient_id, count(*) AS n FROM train GROUP BY patient_id)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max,
  NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train"""
    for c in NUMERIC_COLUMNS
) + """
UNION ALL
SELECT 'patient_id', (SELECT sum(n) FROM ids), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  (SELECT count(*) FROM ids), (SELECT patient_id FROM ids ORDER BY n DESC, patient_id LIMIT 1),
  (SELECT max(n) FROM ids)"""

_PAIRS = [(x, y) for j, y in enumerate(NUMERIC_COLUMNS) for i, x in enumerate(NUMERIC_COLUMNS) if i > j]
CORRELATION_MATRIX_SQL = f"WITH {TRAIN_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS column_x, '{y}' AS column_y, regr_count({y}, {x}) AS n_pairs,
  CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
       THEN greatest(-1.0, least(1.0, corr({y}, {x}))) END AS r FROM train"""
    for x, y in _PAIRS
)

POSITIVE_COUNT_SQL = f"""WITH {TRAIN_CTE}
SELECT count(*) AS n_rows, count_if(SepsisLabel = 1) AS n_positive_rows,
       count(DISTINCT patient_id) AS n_stays,
       count(DISTINCT patient_id) FILTER (WHERE SepsisLabel = 1) AS n_positive_stays FROM train"""

NULL_COUNTS_SQL = f"WITH {TRAIN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"(count(*) - count({c})) / count(*) AS null_share FROM train"
    for c in PROFILED
)

ENTITY_COVERAGE_CTE = f"""{TRAIN_CTE}, cov AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT patient_id) FILTER (WHERE {c} IS NOT NULL) AS n_stays_with_value, "
    f"count(DISTINCT patient_id) AS n_stays, count(DISTINCT patient_id) FILTER (WHERE {c} IS NOT NULL) / count(DISTINCT patient_id) AS coverage FROM train"
    for c in PROFILED
) + ")"

ENTITY_COVERAGE_SQL = f"WITH {ENTITY_COVERAGE_CTE} SELECT * FROM cov"
SELECT_BY_COVERAGE_SQL = f"""WITH {ENTITY_COVERAGE_CTE}
SELECT column_name, n_stays_with_value, coverage FROM cov WHERE n_stays_with_value > 0.85 * n_stays"""

ENTITIES_BY_GROUP_SQL = f"""WITH {TRAIN_CTE}
SELECT Gender, count(DISTINCT patient_id) AS n_stays,
       count(DISTINCT patient_id) FILTER (WHERE SepsisLabel = 1) AS n_positive_stays
FROM train GROUP BY Gender"""

RANGE_BY_POPULATION_SQL = f"""WITH {TRAIN_CTE}, p AS (
  SELECT patient_id, max(Age) AS Age, max(SepsisLabel) AS pos FROM train GROUP BY patient_id)
SELECT 'all' AS population, count(*) AS n_stays, min(Age) AS min_age, max(Age) AS max_age FROM p
UNION ALL
SELECT 'positive', count(*), min(Age), max(Age) FROM p WHERE pos = 1"""

MAX_PROFILE_CTE = f"""{TRAIN_CTE}, prof AS (
  SELECT patient_id, {", ".join(f"max({c}) AS {c}" for c in NUMERIC_COLUMNS)} FROM train GROUP BY patient_id)"""
ENTITY_MAX_PROFILE_SQL = f"WITH {MAX_PROFILE_CTE} SELECT * FROM prof"

ENTITY_OBSERVATION_COUNTS_SQL = f"WITH {TRAIN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT patient_id, '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_values FROM train GROUP BY patient_id"
    for c in NUMERIC_COLUMNS
)

_HIST_BODY = """, b AS (
  SELECT variable, population, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS blo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS bhi
  FROM vals GROUP BY ALL
), bw AS (SELECT *, (bhi - blo) / 60 AS w FROM b
), near AS (
  SELECT v.*, bw.blo, bw.w, floor((v.value - bw.blo) / bw.w) AS k FROM vals v JOIN bw USING (variable, population)
), binned AS (
  SELECT variable, population, grp, CAST(greatest(least(
    k - CAST(value < blo + k * w AS INTEGER) + CAST(value >= blo + (k + 1) * w AS INTEGER), 59), 0) AS INTEGER) AS bin
  FROM near
), grid AS (
  SELECT DISTINCT variable, population, grp, CAST(unnest(range(0, 60)) AS INTEGER) AS bin FROM vals
), hist AS (
  SELECT g.variable, g.population, g.grp, g.bin, bw.blo + g.bin * bw.w AS bin_lo, bw.blo + (g.bin + 1) * bw.w AS bin_hi,
         count(x.bin) AS n, bw.w
  FROM grid g JOIN bw USING (variable, population) LEFT JOIN binned x
    ON x.variable = g.variable AND x.population = g.population AND x.grp = g.grp AND x.bin = g.bin
  GROUP BY ALL
)"""

HISTOGRAM_COUNTS_SQL = f"""WITH {MAX_PROFILE_CTE}, vals AS (
  SELECT 'Age' AS variable, 'all' AS population, Gender AS grp, Age AS value FROM prof WHERE Age IS NOT NULL AND Gender IS NOT NULL
  UNION ALL
  SELECT 'Age', 'positive', Gender, Age FROM prof WHERE Age IS NOT NULL AND Gender IS NOT NULL AND SepsisLabel = 1
){_HIST_BODY}
SELECT population, grp AS Gender, bin, bin_lo, bin_hi, n FROM hist"""

_DENSITY_VALS = "\nUNION ALL\n".join(
    [f"SELECT '{v}' AS variable, 'stay' AS level, 'all' AS population, SepsisLabel AS grp, CAST({v} AS DOUBLE) AS value FROM prof WHERE {v} IS NOT NULL" for v in STAY_DENSITY_VARIABLES]
    + [f"SELECT '{v}', 'row', 'all', SepsisLabel, CAST({v} AS DOUBLE) FROM train WHERE {v} IS NOT NULL" for v in ROW_DENSITY_VARIABLES]
)
HISTOGRAM_DENSITY_SQL = f"""WITH {MAX_PROFILE_CTE}, vals AS ({_DENSITY_VALS}){_HIST_BODY}
SELECT h.variable, CASE WHEN h.variable IN ('ICULOS', 'HospAdmTime') THEN 'stay' ELSE 'row' END AS level,
       h.grp AS label, h.bin, h.bin_lo, h.bin_hi, h.n,
       h.n / (sum(h.n) OVER (PARTITION BY h.variable, h.population, h.grp) * h.w) AS density
FROM hist h"""

KERNEL_DENSITY_SQL = f"""WITH {MAX_PROFILE_CTE}, vals AS (
  SELECT 'Age' AS variable, 'all' AS population, Gender AS grp, Age AS value FROM prof WHERE Age IS NOT NULL AND Gender IS NOT NULL
  UNION ALL
  SELECT 'Age', 'positive', Gender, Age FROM prof WHERE Age IS NOT NULL AND Gender IS NOT NULL AND SepsisLabel = 1
  UNION ALL
  SELECT variable, population, grp, value FROM ({_DENSITY_VALS})
), st AS (
  SELECT variable, population, grp, count(*) AS n, stddev_samp(value) AS s,
         stddev_samp(value) * pow(count(*), -0.2) AS h
  FROM vals GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0
), bd AS (
  SELECT variable, population, min(value) AS lo, max(value) AS hi FROM vals GROUP BY ALL
), pts AS (
  SELECT st.*, bd.lo, bd.hi, j AS point, bd.lo + j * (bd.hi - bd.lo) / 199 AS x
  FROM st JOIN bd USING (variable, population), range(0, 200) t(j)
), dens AS (
  SELECT p.variable, p.population, p.grp, p.point, p.x, p.n,
         sum(exp(-0.5 * ((p.x - v.value) / p.h) ** 2)) / sqrt(2 * pi()) / (p.n * p.h) AS density
  FROM pts p JOIN vals v ON v.variable = p.variable AND v.population = p.population AND v.grp = p.grp
  GROUP BY p.variable, p.population, p.grp, p.point, p.x, p.n, p.h
), aw AS (
  SELECT population, CASE WHEN min(value) = max(value) THEN 1.0 / 60 ELSE (max(value) - min(value)) / 60 END AS w
  FROM vals WHERE variable = 'Age' GROUP BY population
)
SELECT d.variable, d.population, CAST(d.grp AS INTEGER) AS "group", CAST(d.point AS INTEGER) AS point, d.x, d.density,
       CASE WHEN d.variable = 'Age' THEN d.density * d.n * aw.w ELSE d.density END AS curve
FROM dens d LEFT JOIN aw ON d.variable = 'Age' AND aw.population = d.population"""
