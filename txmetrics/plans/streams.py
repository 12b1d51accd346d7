"""Streaming and incremental jobs run over the stored tables.

Each job replays the topic's records (``wire_messages``) as a stream that
drains what is available and stops, in a fresh folder under the shared
folder, then returns the table the job keeps current.  In production the
same functions in :mod:`txmetrics.streaming.jobs` run with a Kafka source,
a processing-time trigger and a fixed folder, and resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.schema import DECODED_COLUMNS, LIFETIME_COLUMNS, TRANSFER_COLUMNS, WINDOW_SPECS
from txmetrics.operators import wire
from txmetrics.operators.flows import without_replays
from txmetrics.operators.lifetime import with_rates
from txmetrics.sources.history import HistoryTable
from txmetrics.sources.snapshots import SnapshotStore
from txmetrics.sources.tables import new_work_dir, read_history, read_raw_records, table_path
from txmetrics.sources.topic import TopicSource, read_batch
from txmetrics.streaming import incremental as inc
from txmetrics.streaming import jobs
from txmetrics.streaming.latency import processor_latency
from txmetrics.streaming.layers import LayeredSnapshots, all_changes
from txmetrics.streaming.refresh import refresh_snapshots, repair_snapshots


def stream_decode_quarantine(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted records of the topic, decoded continuously beside a quarantine of rejects."""
    root = folder or new_work_dir(spark, "decode-quarantine")
    jobs.start_quarantine(spark, TopicSource.from_tables(tables_dir), root)
    return spark.read.parquet(f"{root}/accepted").select(*DECODED_COLUMNS)


def land_raw_messages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The topic's records landed unchanged, once each, from the earliest offset."""
    root = folder or new_work_dir(spark, "raw-landing")
    jobs.start_raw_landing(spark, TopicSource.from_tables(tables_dir), root)
    return spark.read.parquet(f"{root}/raw").select("topic", "partition", "offset", "timestamp", "value")


def history_backfill(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The history after loading every not-yet-loaded topic record into it once."""
    history = HistoryTable(spark, folder or new_work_dir(spark, "history"), base=table_path(tables_dir, "transfer_history"))
    inc.backfill(read_batch(spark, TopicSource.from_tables(tables_dir)), history)
    return history.read()


def history_compact(spark: SparkSession, tables_dir: str, folder: str | None = None, pieces: int = 10) -> DataFrame:
    """The history rewritten by event date after it grew by ``pieces`` loads of topic records."""
    history = HistoryTable(spark, folder or new_work_dir(spark, "history"), base=table_path(tables_dir, "transfer_history"))
    records = read_raw_records(spark, tables_dir)
    for piece in range(pieces):
        history.load(records.where(F.col("offset") % pieces == piece))
    history.compact()
    return history.stored().select(*TRANSFER_COLUMNS, "event_date")


def stream_lifetime(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Lifetime metrics kept by a stateful streaming aggregate over the topic."""
    root = folder or new_work_dir(spark, "lifetime-stream")
    jobs.start_lifetime_stream(spark, TopicSource.from_tables(tables_dir), root)
    return SnapshotStore(spark, f"{root}/snapshots").read("lifetime").select(*LIFETIME_COLUMNS)


def _processed(spark: SparkSession, tables_dir: str, folder: str | None) -> LayeredSnapshots:
    """The snapshots after the stream processor took in the topic on top of the stored history."""
    root = folder or new_work_dir(spark, "processor")
    jobs.start_processor(spark, TopicSource.from_tables(tables_dir), root, base_history=table_path(tables_dir, "transfer_history"))
    return LayeredSnapshots(spark, f"{root}/snapshots")


def transfer_stream_processor(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The stream processor over the topic on top of the stored history; returns its lifetime snapshot."""
    return with_rates(_processed(spark, tables_dir, folder).read("lifetime").select(*LIFETIME_COLUMNS))


def stream_processor_latency(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The stream processor's batch times over the topic, on top of a quarter, half and all of the stored history."""
    root = folder or new_work_dir(spark, "latency")
    return processor_latency(spark, TopicSource.from_tables(tables_dir), read_history(spark, tables_dir), root)


def incremental_snapshots(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The lifetime and window rows that the topic's records changed, in their final state."""
    return all_changes(_processed(spark, tables_dir, folder))


def stream_fraud_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts for the topic's transfers, measured against the stored history."""
    root = folder or new_work_dir(spark, "fraud-alerts")
    jobs.start_fraud_alerts(spark, TopicSource.from_tables(tables_dir), read_history(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/alerts")


def snapshot_repair(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Whose lifetime figures were wrong in snapshots of a history with replayed batches, once they are repaired."""
    history = read_history(spark, tables_dir)
    store = refresh_snapshots(spark, history, folder or new_work_dir(spark, "snapshots"))
    return repair_snapshots(store, without_replays(history))


def stream_recent_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Recent activity of the latest micro-batch with accepted transfers."""
    root = folder or new_work_dir(spark, "recent-tables")
    jobs.start_recent_tables(spark, TopicSource.from_tables(tables_dir), root)
    return SnapshotStore(spark, f"{root}/snapshots").read("recent_activity")


def _watermarked(spark: SparkSession, tables_dir: str, label: str, folder: str | None) -> DataFrame:
    root = folder or new_work_dir(spark, f"windows-{label}")
    jobs.start_watermarked_windows(spark, TopicSource.from_tables(tables_dir), root, WINDOW_SPECS[label])
    return jobs.current_windows(spark, root)


def stream_sliding_3h_watermarked(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """3-hour windows sliding by 30 minutes from the stream, with a 20-minute watermark."""
    return _watermarked(spark, tables_dir, "3h", folder)


def stream_sliding_7d_watermarked(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """7-day windows sliding by 1 hour from the stream, with a 2-hour watermark."""
    return _watermarked(spark, tables_dir, "7d", folder)


def stream_sliding_3w_watermarked(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """21-day windows sliding by 6 hours from the stream, with a 12-hour watermark."""
    return _watermarked(spark, tables_dir, "3w", folder)


def stream_sliding_3mo_watermarked(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """90-day windows sliding by 1 day from the stream, with a 2-day watermark."""
    return _watermarked(spark, tables_dir, "3mo", folder)


def lifetime_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Lifetime metrics built from the history, then merged with the topic's records in increments.

    Each topic partition's accepted records form one increment, merged under
    its own id; the first is offered twice, which changes nothing.
    """
    root = folder or new_work_dir(spark, "lifetime-upsert")
    store = inc.LifetimeStore(spark, root)
    store.build(read_history(spark, tables_dir))
    records = read_raw_records(spark, tables_dir)
    partitions = sorted(r[0] for r in records.select("partition").distinct().collect())
    decoded = wire.decode(records)
    for p in partitions + partitions[:1]:
        store.merge(decoded.where(F.col("partition") == p).select(*TRANSFER_COLUMNS), f"partition-{p}")
    return store.lifetime().select(*LIFETIME_COLUMNS)


def late_window_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-hour windows whose values change once the topic's records join the history."""
    new = wire.to_transfers(wire.decode(read_raw_records(spark, tables_dir)))
    return inc.late_window_revision(read_history(spark, tables_dir), new, "3h")
