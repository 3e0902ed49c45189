"""The incremental upsert ends with the same panel as one full build, whatever
the batch split, with batches applied twice and runs stopped and restarted."""

import tempfile

import pytest
from compare import assert_same, data_dir, duck
from pyspark.sql import functions as F

from stayline.plans import incremental as I
from stayline.plans import panel as J
from stayline.sources.chart import read_chart_rows


def fresh_store():
    return tempfile.mkdtemp(prefix="stayline-store-")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_job_matches_full_build(spark, scale):
    folder = data_dir(scale)
    assert_same(I.incremental_panel_merge_job(spark, folder), duck(folder, J.MERGED_PANEL_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repeated_and_restarted_batches(spark, scale):
    folder = data_dir(scale)
    rows = I.arrival_batches(read_chart_rows(spark, J.chart_path(folder)), 5)
    store = fresh_store()
    batch = lambda b: rows.where(F.col("arrival_batch") == b).drop("arrival_batch")
    # a first run stops after two batches
    I.apply_deliveries(batch(0), store, buckets=7)
    I.apply_deliveries(batch(1), store, buckets=7)
    # the restart applies batch 1 again, then the rest, with batch 3 twice
    for b in (1, 2, 3, 3, 4):
        I.apply_deliveries(batch(b), store, buckets=7)
    assert I.apply_deliveries(batch(2), store, buckets=7) == 0
    got = I.read_panel(spark, store)
    assert got.groupBy("patient_id", "line_no").count().where("count > 1").count() == 0
    assert_same(got, duck(folder, J.MERGED_PANEL_SQL))


def test_one_delivery_per_batch(spark):
    folder = data_dir("sf0.001")
    chart = read_chart_rows(spark, J.chart_path(folder))
    store = fresh_store()
    # deliveries in an order unrelated to arrival: a split the upsert must also accept
    ids = sorted(r[0] for r in chart.select("delivery_id").distinct().collect())
    for i in range(0, len(ids), 40):
        I.apply_deliveries(chart.where(F.col("delivery_id").isin(ids[i : i + 40])), store, buckets=3)
    assert_same(I.read_panel(spark, store), duck(folder, J.MERGED_PANEL_SQL))


def test_delivery_spread_over_two_batches(spark):
    folder = data_dir("sf0.001")
    chart = read_chart_rows(spark, J.chart_path(folder))
    store = fresh_store()
    for part in (0, 1):
        I.apply_deliveries(chart.where(F.col("line_no") % 2 == part), store, buckets=3)
    assert_same(I.read_panel(spark, store), duck(folder, J.MERGED_PANEL_SQL))
    ids = I.applied_deliveries(spark, store)
    assert ids.count() == chart.select("delivery_id").distinct().count()


def test_stop_while_partitions_are_replaced(spark, monkeypatch):
    folder = data_dir("sf0.001")
    rows = I.arrival_batches(read_chart_rows(spark, J.chart_path(folder)), 2)
    batch = lambda b: rows.where(F.col("arrival_batch") == b).drop("arrival_batch")
    store = fresh_store()
    I.apply_deliveries(batch(0), store, buckets=3)
    replace = I._overwrite_partitions

    def stop_at_the_panel(df, path):
        if path.endswith("/panel"):
            raise RuntimeError("stopped")
        replace(df, path)

    with monkeypatch.context() as m:
        m.setattr(I, "_overwrite_partitions", stop_at_the_panel)
        with pytest.raises(RuntimeError, match="stopped"):
            I.apply_deliveries(batch(1), store, buckets=3)
    assert I.apply_deliveries(batch(1), store, buckets=3) == 0
    assert_same(I.read_panel(spark, store), duck(folder, J.MERGED_PANEL_SQL))


def test_store_goes_on_when_its_source_grows(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = I.arrival_batches(read_chart_rows(spark, J.chart_path(folder)), 2)
    for b in (0, 1):
        part = rows.where(F.col("arrival_batch") == b).drop("arrival_batch")
        part.write.mode("append").parquet(f"{tmp_path}/chart_rows.parquet")
        panel = I.incremental_panel_merge_job(spark, str(tmp_path), n_batches=1)
        stores = {f.rsplit("/stores/", 1)[1].split("/")[0] for f in panel.inputFiles()}
        assert b == 0 or stores == before
        before = stores
    assert_same(panel, duck(folder, J.MERGED_PANEL_SQL))
