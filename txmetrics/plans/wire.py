"""Jobs over the raw records of the transfer topic and the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.columns import utc_hour_start
from txmetrics.operators import wire
from txmetrics.operators.banks import attach_banks as attach, with_account_entities
from txmetrics.sources.tables import new_work_dir, read_accounts, read_history, read_raw_records
from txmetrics.sources.topic import publish

# Watermark delays documented for the 3h, 7d, 3w and 3mo streams, in seconds.
LATENESS_MARKS = [("beyond_20m", 1_200), ("beyond_2h", 7_200), ("beyond_12h", 43_200), ("beyond_2d", 172_800)]


def decode_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted topic records decoded into transfers, keyed by partition and offset."""
    return wire.decode(read_raw_records(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that decoding refuses, with the first reason and the raw value."""
    return wire.rejects(read_raw_records(spark, tables_dir))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused records per broker hour and reason."""
    refused = wire.classify(read_raw_records(spark, tables_dir)).where(F.col("reason").isNotNull())
    return refused.groupBy(utc_hour_start("timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records that reached the broker more than 20 minutes after their event time."""
    records = read_raw_records(spark, tables_dir)
    decoded = wire.classify(records).where(F.col("reason").isNull() & F.col("event_time").isNotNull())
    lateness = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1_000_000.0
    late = decoded.select("partition", "offset", "event_time", "timestamp", lateness.alias("lateness_seconds"))
    late = late.where(F.col("lateness_seconds") > LATENESS_MARKS[0][1])
    return late.select("*", *[(F.col("lateness_seconds") > s).alias(name) for name, s in LATENESS_MARKS])


def encode_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded transfer with a finite amount as its JSON wire message."""
    return wire.encode(read_history(spark, tables_dir))


def attach_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer with the sender's and receiver's bank from the account table."""
    return attach(read_history(spark, tables_dir), read_accounts(spark, tables_dir))


ATTACH_BANKS_SQL = """
SELECT t.*, s.bank AS send_bank, r.bank AS receive_bank
FROM transfer_history t
LEFT JOIN accounts s ON s.user_id = t.send_id
LEFT JOIN accounts r ON r.user_id = t.receive_id
"""


def publish_transfers(spark: SparkSession, tables_dir: str, folder: str | None = None,
                      bootstrap_servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Encode transfers with the account table's banks and publish them.

    Missing transfer ids are derived from the row, so every copy and every
    retry carries the same id.  Without broker settings the messages go as
    text lines to ``folder`` (a fresh folder under the shared folder by
    default); returns the published messages.
    """
    messages = wire.encode(
        with_account_entities(wire.with_stable_ids(read_history(spark, tables_dir)), read_accounts(spark, tables_dir))
    )
    if bootstrap_servers:
        publish(messages, bootstrap_servers=bootstrap_servers, topic=topic)
        return messages
    folder = folder or new_work_dir(spark, "published")
    publish(messages, folder=folder)
    return spark.read.text(folder)
