import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stayline.operators.clean import clean_panel, corrections
from stayline.operators.quality import late_chunks, line_versions


def test_line_versions_cross_the_network_once(spark, small):
    chart = spark.read.parquet(f"{small}/chart_rows.parquet")
    plan = line_versions(chart)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_cleaning_corrects_what_is_implausible(spark):
    catalog = [Row(name="HR", lo=20.0, hi=250.0), Row(name="Temp", lo=30.0, hi=43.0), Row(name="HospAdmTime", lo=None, hi=0.0)]
    values = [("a", 1, 20.0, 98.6, -9e9), ("a", 2, 0.0, 9999.0, 1.0), ("a", 3, None, 43.0, None)]
    panel = spark.createDataFrame(values, "patient_id string, line_no int, HR double, Temp double, HospAdmTime double")
    cleaned = clean_panel(panel, catalog)
    rows = [tuple(r) for r in cleaned.orderBy("line_no").collect()]
    assert rows == [("a", 1, 20.0, pytest.approx(37.0), -9e9), ("a", 2, None, None, None), ("a", 3, None, 43.0, None)]
    assert {(r.line_no, r.column, r.old_value) for r in corrections(panel, catalog).collect()} == {
        (1, "Temp", 98.6), (2, "HR", 0.0), (2, "Temp", 9999.0), (2, "HospAdmTime", 1.0)}
    assert corrections(cleaned, catalog).isEmpty()


def test_late_chunks_match_all_pairs(spark):
    draw = random.Random(4)
    chunks = [(k, draw.choice("aab"), draw.randint(1, 90), draw.randint(0, 60) * 700_000) for k in range(160)]  # many ties
    rows = spark.createDataFrame(chunks, "delivery_id long, file_name string, line_no int, t long").withColumn("received_at", F.timestamp_micros("t")).drop("t")
    expected = {}
    for k, name, line, t in chunks:
        leads = [t - u for _, other, above, u in chunks if other == name and above > line and u < t]
        if leads:
            expected[k] = (len(leads), max(leads) // 1_000_000)
    assert {r.delivery_id: (r.overtaken_by, r.max_lead) for r in late_chunks(rows).collect()} == expected
    assert late_chunks(rows.limit(0)).isEmpty()


def test_a_file_that_arrives_backwards(spark):
    n = 100_000
    rows = spark.range(n).select(
        F.col("id").alias("delivery_id"), F.lit("a.psv").alias("file_name"), (F.col("id") + 1).cast("int").alias("line_no"),
        F.timestamp_seconds(n - F.col("id")).alias("received_at"))
    got = late_chunks(rows)
    assert got.count() == n - 1
    assert got.where((F.col("overtaken_by") != n - 1 - F.col("delivery_id")) | (F.col("max_lead") != F.col("overtaken_by"))).isEmpty()
