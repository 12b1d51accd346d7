"""Structured Streaming jobs over the transfer topic.

Every job reads the topic as a stream, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` into tables keyed by the
micro-batch id, or through the file sink.  A micro-batch that is retried
after a failure is therefore written again to the same place instead of
being appended twice, and a stopped job resumes from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.functions.columns import from_cents, mean_from_cents
from txmetrics.functions.schema import DECODED_COLUMNS, SENT, WindowSpec
from txmetrics.operators import recent as rc
from txmetrics.operators import wire
from txmetrics.operators.anomaly import anomaly_threshold, flag_anomalies
from txmetrics.operators.legs import metric_legs
from txmetrics.operators.lifetime import lifetime_from_state, lifetime_metrics
from txmetrics.sources.history import HistoryTable
from txmetrics.sources.snapshots import SnapshotStore
from txmetrics.sources.topic import TopicSource, read_stream
from txmetrics.streaming.layers import LayeredSnapshots


ALERT_COLUMNS = ["partition", "offset", "tx_id", "send_id", "receive_id", "amount", "event_time", "anomaly", "sender_sent_count", "sender_sent_avg", "paid_before"]


@dataclass(frozen=True)
class Trigger:
    """``processing_time`` such as ``"10 seconds"``; otherwise drain what is available and stop."""

    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    return trigger.apply(writer.option("checkpointLocation", checkpoint).queryName(name)).start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk, instead of the executor heap.

    Sliding windows put each leg into many windows, so their state is large;
    the heap-backed default store would hold every version of it in memory.
    A query records its state provider in its checkpoint at the first run.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


# --- decode with quarantine ---------------------------------------------------------


def start_quarantine(spark: SparkSession, source: TopicSource, root: str, trigger: Trigger = Trigger(),
                     wait: bool = True) -> StreamingQuery:
    """Decode the topic into ``root/accepted`` and ``root/quarantine`` (rejects with a reason).

    Each micro-batch writes one segment of each table named after its batch
    id, so every record lands in exactly one table, once.
    """

    def batch(records: DataFrame, batch_id: int) -> None:
        classified = records.transform(wire.classify).persist()
        try:
            accepted = classified.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)
            rejected = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
            accepted.write.mode("overwrite").parquet(f"{root}/accepted/batch={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            classified.unpersist()

    writer = read_stream(spark, source).writeStream.foreachBatch(batch)
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, "decode_quarantine"), wait)


# --- land raw records ----------------------------------------------------------------


def start_raw_landing(spark: SparkSession, source: TopicSource, root: str, trigger: Trigger = Trigger(),
                      wait: bool = True) -> StreamingQuery:
    """Copy the topic's records unchanged into a Parquet table with the file sink.

    The file sink commits each micro-batch in its own log, so readers of the
    table see every record once, across failures and restarts.
    """
    writer = read_stream(spark, source).writeStream.format("parquet").option("path", f"{root}/raw")
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, "raw_landing"), wait)


def batch_label(records: DataFrame, batch_id: int) -> str:
    """Names a micro-batch by its query and number: a new checkpoint is a new query and starts again at 0."""
    return f"{records.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


# --- the transfer processor -----------------------------------------------------------


def start_processor(spark: SparkSession, source: TopicSource, root: str, base_history: str | None = None,
                    trigger: Trigger = Trigger(), wait: bool = True) -> StreamingQuery:
    """Decode, append to history and refresh every snapshot, once per micro-batch.

    The history at ``root/history`` takes each record once, whichever job
    brings it and however often.  Then the snapshots at ``root/snapshots``
    catch up with it: a batch writes only the lifetime and window rows that it
    changes, and the recent tables, and one step makes them visible together.
    So a batch that runs again after a failure goes on where the last one
    stopped, and one without an accepted record leaves the snapshots as they were.
    """
    history = HistoryTable(spark, f"{root}/history", base=base_history)
    snapshots = LayeredSnapshots(spark, f"{root}/snapshots")
    if snapshots.latest_version() is None:
        snapshots.build(history)

    def batch(records: DataFrame, batch_id: int) -> None:
        history.load(records)
        snapshots.catch_up(history)

    writer = read_stream(spark, source).writeStream.foreachBatch(batch)
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, "transfer_processor"), wait)


def start_recent_tables(spark: SparkSession, source: TopicSource, root: str, trigger: Trigger = Trigger(),
                        wait: bool = True) -> StreamingQuery:
    """Replace the recent-activity and recent-users snapshots from each batch's accepted transfers."""
    store = SnapshotStore(spark, f"{root}/snapshots")

    def batch(records: DataFrame, batch_id: int) -> None:
        label = batch_label(records, batch_id)
        if store.has_batch(label):
            return
        accepted = wire.to_transfers(wire.decode(records)).persist()
        try:
            if accepted.isEmpty():
                return
            store.write(
                {
                    "recent_activity": rc.ordered_activity(rc.recent_transfers(accepted, 200)),
                    "recent_users": rc.recent_users(accepted, 20),
                },
                batch=label,
                coalesce={"recent_activity": 1, "recent_users": 1},
            )
        finally:
            accepted.unpersist()

    writer = read_stream(spark, source).writeStream.foreachBatch(batch)
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, "recent_tables"), wait)


# --- fraud alerts -----------------------------------------------------------------------


def start_fraud_alerts(spark: SparkSession, source: TopicSource, history: DataFrame, root: str, trigger: Trigger = Trigger(),
                       wait: bool = True) -> StreamingQuery:
    """Write an alert to ``root/alerts`` for each new transfer that is labelled as fraud or unusually high.

    What the alerts are measured against is taken from ``history`` at the first
    start and kept at ``root/known``: the threshold, what each sender sent
    before, and who paid whom.  Alerts hold no state, so the file sink alone
    makes sure that each one is written once, across failures and restarts.
    """
    known = SnapshotStore(spark, f"{root}/known")
    if known.latest_version() is None:
        threshold, _ = anomaly_threshold(history)
        sent = lifetime_metrics(history).where(F.col("direction") == SENT)
        known.write({
            "threshold": spark.createDataFrame([(threshold,)], "amount double"),
            "senders": sent.select(F.col("user_id").alias("send_id"), F.col("tx_count").alias("sender_sent_count"), F.col("avg_amount").alias("sender_sent_avg")),
            "pairs": history.select("send_id", "receive_id").distinct().withColumn("known", F.lit(True)),
        })
    flagged = flag_anomalies(wire.decode(read_stream(spark, source)), known.read("threshold").first()[0]).where(F.col("anomaly") != "")
    alerts = flagged.join(known.read("senders"), "send_id", "left").join(known.read("pairs"), ["send_id", "receive_id"], "left")
    alerts = alerts.withColumn("paid_before", F.coalesce("known", F.lit(False))).select(*ALERT_COLUMNS)
    writer = alerts.writeStream.format("parquet").option("path", f"{root}/alerts")
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, "fraud_alerts"), wait)


# --- stateful lifetime ------------------------------------------------------------------


def start_lifetime_stream(spark: SparkSession, source: TopicSource, root: str, trigger: Trigger = Trigger(),
                          wait: bool = True) -> StreamingQuery:
    """Lifetime metrics as a continuously updated stateful aggregate.

    The state is the payment-graph edge set: Spark's streaming aggregation
    keyed by ``(user, direction, counterparty)`` keeps count, cent total and
    first and last time per edge.  Exact distinct counts are the edge counts,
    so the complete table emitted after each batch is rolled up per user and
    direction and committed as a snapshot version.  Cent sums make the
    result independent of how the stream is cut into batches.
    """
    store = SnapshotStore(spark, f"{root}/snapshots")
    use_rocksdb_state(spark)
    legs = metric_legs(wire.to_transfers(wire.decode(read_stream(spark, source))))
    edges = legs.groupBy("user_id", "direction", "counterparty_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount_cents").alias("total_cents"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )

    def batch(state: DataFrame, batch_id: int) -> None:
        label = batch_label(state, batch_id)
        if not store.has_batch(label):
            store.write({"lifetime": lifetime_from_state(state)}, batch=label)

    writer = edges.writeStream.outputMode("complete").foreachBatch(batch)
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, "lifetime_stream"), wait)


# --- watermarked sliding windows -------------------------------------------------------------


def start_watermarked_windows(spark: SparkSession, source: TopicSource, root: str, spec: WindowSpec,
                              trigger: Trigger = Trigger(), wait: bool = True) -> StreamingQuery:
    """Sliding-window metrics with an event-time watermark, in update mode.

    Each batch's updated windows are written under ``root/updates/batch=n``;
    :func:`current_windows` keeps the latest update per window.  Events later
    than the watermark are dropped from windows that have closed, as the
    watermark promises.  Distinct counterparties are HyperLogLog++ estimates
    at Spark's default 5% precision, the distinct aggregate streaming state
    supports; state lives in RocksDB because every leg sits in many windows.
    """
    use_rocksdb_state(spark)
    transfers = wire.to_transfers(wire.decode(read_stream(spark, source)))
    legs = metric_legs(transfers).where(F.col("event_time").isNotNull())
    agg = (
        legs.withWatermark("event_time", spec.watermark)
        .groupBy(F.window("event_time", f"{spec.length} seconds", f"{spec.slide} seconds"), "user_id", "direction")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount_cents").alias("total_cents"),
            F.approx_count_distinct("counterparty_id").alias("distinct_counterparties"),
        )
        .select(
            "user_id",
            "direction",
            mean_from_cents("total_cents", "tx_count").alias("avg_amount"),
            "tx_count",
            from_cents("total_cents").alias("total_amount"),
            "distinct_counterparties",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
    )

    def batch(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{root}/updates/batch={batch_id}"
        )

    writer = agg.writeStream.outputMode("update").foreachBatch(batch)
    return _finish(_run(writer, f"{root}/_checkpoint", trigger, f"windows_{spec.label}"), wait)


def current_windows(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted value of every window written by :func:`start_watermarked_windows`."""
    updates = spark.read.parquet(f"{root}/updates")
    cols = [c for c in updates.columns if c not in ("batch_id", "batch")]
    best = updates.groupBy("user_id", "direction", "window_start").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("w")
    )
    return best.select("w.*")


__all__ = [
    "Trigger",
    "current_windows",
    "start_fraud_alerts",
    "start_lifetime_stream",
    "start_processor",
    "start_quarantine",
    "start_raw_landing",
    "start_recent_tables",
    "start_watermarked_windows",
]
