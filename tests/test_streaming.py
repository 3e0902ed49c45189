"""Streaming jobs: results equal the batch statement of the same question, when
the lines land over several micro-batches, and across a stop and restart."""

import os
import tempfile

import pytest
from compare import assert_same, data_dir, duck
from pyspark.sql import functions as F

from stayline.plans import incremental as I
from stayline.plans import panel as J
from stayline.sources.chart import read_chart_rows
from stayline.streaming import chart_stream as S

def landing(spark, folder, n_files):
    """Copy the chart lines into a landing folder as ``n_files`` arrival-ordered files."""
    land = tempfile.mkdtemp(prefix="stayline-landing-")
    rows = I.arrival_batches(read_chart_rows(spark, J.chart_path(folder)), n_files)
    paths = []
    for b in range(n_files):
        out = os.path.join(land, f"part-{b:03d}")
        rows.where(F.col("arrival_batch") == b).drop("arrival_batch").coalesce(1).write.parquet(out)
        paths.append(out)
    return land, paths


def move_in(paths, dest):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, f"{os.path.basename(p)}-{f}"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_jobs_on_the_table(spark, scale):
    folder = data_dir(scale)
    assert_same(S.stream_onset_alerts_job(spark, folder), duck(folder, S.ONSET_ALERTS_SQL))
    assert_same(S.stream_delivery_counts_job(spark, folder), duck(folder, S.DELIVERY_COUNTS_SQL))
    assert_same(S.stream_panel_ingest_job(spark, folder), duck(folder, J.MERGED_PANEL_SQL))


def test_many_batches_with_restart(spark):
    folder = data_dir("sf0.001")
    _, parts = landing(spark, folder, 5)
    inbox = tempfile.mkdtemp(prefix="stayline-inbox-")
    home = tempfile.mkdtemp(prefix="stayline-stream-")
    handlers = {
        "alerts": S.onset_alert_handler(f"{home}/alerts"),
        "counts": S.delivery_count_handler(f"{home}/counts"),
        "panel": S.panel_ingest_handler(f"{home}/panel/store"),
    }

    def run():
        for name, h in handlers.items():
            S.run_available(S.chart_stream(spark, inbox, files_per_trigger=1), h, f"{home}/{name}/checkpoint")

    move_in(parts[:2], inbox)
    run()  # the first run stops after two files
    move_in(parts[2:], inbox)
    run()  # the restart resumes with the rest
    run()  # nothing new: nothing changes
    assert_same(S.onset_alerts(spark, f"{home}/alerts"), duck(folder, S.ONSET_ALERTS_SQL))
    emitted = S.emitted_alerts(spark, f"{home}/alerts")
    assert emitted.count() == emitted.select("patient_id").distinct().count()
    assert emitted.count() == S.onset_alerts(spark, f"{home}/alerts").count()
    assert_same(S.delivery_counts(spark, f"{home}/counts"), duck(folder, S.DELIVERY_COUNTS_SQL))
    assert_same(I.read_panel(spark, f"{home}/panel/store"), duck(folder, J.MERGED_PANEL_SQL))


def test_replayed_batch_changes_nothing(spark):
    folder = data_dir("sf0.001")
    chart = read_chart_rows(spark, J.chart_path(folder))
    home = tempfile.mkdtemp(prefix="stayline-replay-")
    h = S.delivery_count_handler(home)
    first, second = chart.randomSplit([0.5, 0.5], seed=3)
    h(first, 0)
    h(second, 1)
    h(second, 1)  # the same batch handed over again after a restart
    assert_same(S.delivery_counts(spark, home), duck(folder, S.DELIVERY_COUNTS_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_running_tail_mean_on_the_table(spark, scale):
    folder = data_dir(scale)
    assert_same(S.stream_running_tail_mean_job(spark, folder), duck(folder, S.RUNNING_TAIL_MEAN_SQL))


def test_running_tail_mean_over_many_batches(spark):
    folder = data_dir("odd")
    _, parts = landing(spark, folder, 4)
    inbox = tempfile.mkdtemp(prefix="stayline-inbox-")
    home = tempfile.mkdtemp(prefix="stayline-tail-")
    for chunk in (parts[:1], parts[1:3], parts[3:]):
        move_in(chunk, inbox)
        stream = S.chart_stream(spark, inbox, files_per_trigger=1)
        S.run_available(stream, S.tail_mean_handler(home), f"{home}/checkpoint")
    assert_same(S.tail_means(spark, home), duck(folder, S.RUNNING_TAIL_MEAN_SQL))
