"""Streaming and incremental jobs against their batch equivalents."""

import datetime as dt
import math
import tempfile
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txmetrics.functions.schema import RAW_RECORD_SCHEMA, TRANSFER_SCHEMA, WINDOW_SPECS
from txmetrics.operators import wire
from txmetrics.operators.legs import metric_legs
from txmetrics.operators.windows import runs_from_panes, sliding_metrics
from txmetrics.plans import streams
from txmetrics.sources.history import HistoryTable
from txmetrics.sources.tables import read_history, read_raw_records
from txmetrics.streaming import jobs
from txmetrics.streaming.refresh import refresh_snapshots


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same_lifetime(a, b):
    key = ["user_id", "direction"]
    left = {tuple(r[k] for k in key): r for r in a.collect()}
    right = {tuple(r[k] for k in key): r for r in b.collect()}
    assert left.keys() == right.keys()
    for k, r in left.items():
        s = right[k]
        assert r.tx_count == s.tx_count and r.distinct_counterparties == s.distinct_counterparties, k
        assert r.first_event == s.first_event and r.last_event == s.last_event, k
        assert r.total_amount == pytest.approx(s.total_amount, abs=1e-6), k


def _combined(spark, tables):
    decoded = wire.to_transfers(wire.decode(read_raw_records(spark, tables)))
    return read_history(spark, tables).unionByName(decoded)


def _tables_in_folders(tables):
    """A copy of the tables in which each is a folder of two files, as Spark writes large ones."""
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("transfer_history", "wire_messages"):
        table, folder = pq.read_table(f"{tables}/{name}.parquet"), Path(copy, f"{name}.parquet")
        folder.mkdir()
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), folder / "part-0.parquet")
        pq.write_table(table.slice(half), folder / "part-1.parquet")
    return copy


def test_raw_landing_reads_a_topic_stored_as_a_folder(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert _rows(streams.land_raw_messages(spark, _tables_in_folders(tables))) == _rows(read_raw_records(spark, tables))


@pytest.mark.parametrize("job", [
    "stream_decode_quarantine",
    "stream_recent_tables",
    "stream_fraud_alerts",
    "stream_lifetime",
    "stream_sliding_3h_watermarked",
])
def test_a_topic_in_a_folder_gives_what_one_file_gives(spark, data_root, job):
    tables, text = f"{data_root}/sf0.001", lambda df: sorted(str(tuple(r)) for r in df.collect())
    found = text(getattr(streams, job)(spark, _tables_in_folders(tables)))
    assert found and found == text(getattr(streams, job)(spark, tables))


def test_compaction_changes_no_row_and_takes_later_loads(spark, data_root):
    tables, root = f"{data_root}/odd", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = lambda: [p for p in Path(root).rglob("*.parquet") if "accepted" in str(p)]
    text = lambda df: sorted(str(tuple(r)) for r in df.collect())
    compacted = streams.history_compact(spark, tables, root)
    assert text(compacted.drop("event_date")) == text(_combined(spark, tables))
    assert compacted.where("NOT event_date <=> CAST(event_time AS DATE)").count() == 0
    assert len(files()) < 10
    history = HistoryTable(spark, root, base=f"{tables}/transfer_history.parquet")
    before = history.manifest.latest()
    history.compact()
    assert history.manifest.latest() == before
    row = spark.createDataFrame([("t", 99, 0, dt.datetime(2024, 7, 1), bytearray(b'{"send_id": "a", "receive_id": "b", "amount": 1}'))], RAW_RECORD_SCHEMA)
    assert history.load(row) == 1 and history.load(row) == 0
    assert history.read().count() == compacted.count() + 1


def test_backfill_adds_each_record_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loaded = streams.history_backfill(spark, sf001, root)
    assert loaded.count() == _combined(spark, sf001).count()
    assert streams.history_backfill(spark, sf001, root).count() == loaded.count()


def test_late_window_revision_matches_full_recomputation(spark, sf001):
    spec = WINDOW_SPECS["3h"]
    before = sliding_metrics(metric_legs(read_history(spark, sf001)), spec)
    after = sliding_metrics(metric_legs(_combined(spark, sf001)), spec)
    key = ["window_start", "user_id", "direction"]
    changed = after.join(before.select(*key, "tx_count", "total_amount", "distinct_counterparties"),
                         [*key, "tx_count", "total_amount", "distinct_counterparties"], "left_anti").select(*after.columns)
    got = streams.late_window_revision(spark, sf001)
    assert _rows(got.drop("was_present")) == _rows(changed)
    assert _rows(got.where("was_present").select(*key)) == _rows(changed.select(*key).join(before.select(*key), key, "left_semi"))


def test_batch_times_are_measured_for_growing_histories(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = streams.stream_processor_latency(spark, tables).orderBy("history_rows", "batch_id").collect()
    sizes = sorted({r.history_rows for r in found})
    stored, records = (spark.read.parquet(f"{tables}/{name}.parquet").count() for name in ("transfer_history", "wire_messages"))
    assert len(sizes) == 3 and sizes[-1] == stored and abs(sizes[0] / stored - 0.25) < 0.02
    assert all(sum(r.input_rows for r in found if r.history_rows == size) == records for size in sizes)
    assert all(0 < r.processing_ms <= r.batch_ms for r in found)


def _one_transfer(spark):
    """A made-up transfer, which lies in 168 windows of 7 days for either party."""
    values = ["x", "app", "x", "x", "a", "b", 1.0, "", "transfer", "1", dt.datetime(2024, 1, 1)]
    return spark.createDataFrame([tuple(values)], TRANSFER_SCHEMA)


def test_refreshed_snapshots_store_equal_windows_as_one_row(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = refresh_snapshots(spark, _one_transfer(spark), root)
    assert spark.read.parquet(f"{root}/v=0/windowed_7d").count() == 2
    assert store.read("windowed_7d").count() == 2 * 168


def test_windows_of_stored_panes_take_three_shuffles(spark):
    """Two half hours of one slide are two rows of one pane, which nothing needs to merge first."""
    schema = "user_id string, direction string, counterparty_id string, pane long, tx_count long, total_cents long"
    panes = spark.createDataFrame([("a", "sent", "b", 0, 1, 100), ("a", "sent", "b", 1, 1, 200), ("a", "sent", "c", 336, 1, 5)], schema)
    runs = runs_from_panes(panes, 1800, WINDOW_SPECS["7d"])
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    # One pane enters the windows just as the other leaves them.
    assert _rows(runs) == [("a", "sent", -167, 0, 2, 300, 1), ("a", "sent", 1, 168, 1, 5, 1)]
