"""The payment graph, bank-to-bank flows, peak hours and fraud-label exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions.columns import cents, from_cents, is_finite, mean_from_cents, utc_day, utc_hour
from txmetrics.functions.schema import FRAUD_LABEL, TRANSFER_COLUMNS
from txmetrics.operators.legs import metric_legs
from txmetrics.operators.lifetime import lifetime_metrics

PEAK_FIRST_HOUR, PEAK_LAST_HOUR = 9, 18


def is_peak(ts: str = "event_time"):
    """Peak hours run from 09:00:00 to 18:59:59 UTC; NULL without a time."""
    return utc_hour(ts).between(PEAK_FIRST_HOUR, PEAK_LAST_HOUR)


def tag_peak(transfers: DataFrame) -> DataFrame:
    return transfers.select("tx_id", "send_id", "receive_id", "amount", "event_time", is_peak().alias("is_peak"))


def peak_offpeak_metrics(transfers: DataFrame) -> DataFrame:
    """Count, total and mean per user, direction and period (peak / off-peak)."""
    legs = metric_legs(transfers).where(F.col("event_time").isNotNull())
    period = F.when(is_peak(), F.lit("peak")).otherwise(F.lit("off_peak"))
    agg = legs.groupBy("user_id", "direction", period.alias("period")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount_cents").alias("total_cents")
    )
    return agg.select(
        "user_id",
        "direction",
        "period",
        "tx_count",
        from_cents("total_cents").alias("total_amount"),
        mean_from_cents("total_cents", "tx_count").alias("avg_amount"),
    )


def payment_edges(transfers: DataFrame) -> DataFrame:
    """One weighted edge per ordered (sender, receiver) pair."""
    kept = transfers.where(is_finite("amount"))
    agg = kept.groupBy("send_id", "receive_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(cents("amount")).alias("total_cents"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return agg.select(
        "send_id", "receive_id", "tx_count", from_cents("total_cents").alias("total_amount"), "first_event", "last_event"
    )


def interbank_flows(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers and money per UTC day, sending bank and receiving bank.

    Transfers are first combined per (day, sender, receiver), so the bank
    lookups join edges, not individual transfers, and a hub account reaches
    the joins as one row per day and partner.
    """
    kept = transfers.where(is_finite("amount"))
    pairs = kept.groupBy(utc_day("event_time").alias("day"), "send_id", "receive_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("c")
    )
    banks = accounts.select("user_id", "bank")
    senders = banks.select(F.col("user_id").alias("send_id"), F.col("bank").alias("send_bank"))
    receivers = banks.select(F.col("user_id").alias("receive_id"), F.col("bank").alias("receive_bank"))
    banked = pairs.join(senders, "send_id", "left").join(receivers, "receive_id", "left")
    agg = banked.groupBy("day", "send_bank", "receive_bank").agg(
        F.sum("n").alias("tx_count"), F.sum("c").alias("total_cents")
    )
    return agg.select("day", "send_bank", "receive_bank", "tx_count", from_cents("total_cents").alias("total_amount"))


def fraud_alert_exposure(transfers: DataFrame) -> DataFrame:
    """Per user, fraud-labelled transfers sent and received beside all transfers."""
    kept = transfers.where(is_finite("amount")).select(
        "send_id",
        "receive_id",
        cents("amount").alias("c"),
        F.coalesce(F.col("tx_type") == F.lit(FRAUD_LABEL), F.lit(False)).cast("int").alias("f"),
    )
    zero = F.lit(0).cast("long")
    parts = kept.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("send_id").alias("user_id"),
                    F.col("f").alias("fs"),
                    (F.col("c") * F.col("f")).alias("fsc"),
                    F.lit(0).alias("fr"),
                    zero.alias("frc"),
                    F.lit(1).alias("s"),
                    F.lit(0).alias("r"),
                ),
                F.struct(
                    F.col("receive_id").alias("user_id"),
                    F.lit(0).alias("fs"),
                    zero.alias("fsc"),
                    F.col("f").alias("fr"),
                    (F.col("c") * F.col("f")).alias("frc"),
                    F.lit(0).alias("s"),
                    F.lit(1).alias("r"),
                ),
            )
        )
    )
    agg = parts.groupBy("user_id").agg(
        F.sum("fs").cast("long").alias("fraud_sent_count"),
        F.sum("fsc").alias("fsc"),
        F.sum("fr").cast("long").alias("fraud_received_count"),
        F.sum("frc").alias("frc"),
        F.sum("s").cast("long").alias("all_sent_count"),
        F.sum("r").cast("long").alias("all_received_count"),
    )
    return agg.where((F.col("fraud_sent_count") + F.col("fraud_received_count")) > 0).select(
        "user_id",
        "fraud_sent_count",
        from_cents("fsc").alias("fraud_sent_total"),
        "fraud_received_count",
        from_cents("frc").alias("fraud_received_total"),
        "all_sent_count",
        "all_received_count",
    )


def fraud_alert_review(transfers: DataFrame) -> DataFrame:
    """Fraud-labelled transfers beside the sender's and receiver's lifetime metrics."""
    flagged = transfers.where(F.col("tx_type") == F.lit(FRAUD_LABEL)).select(
        "tx_id", "send_id", "receive_id", "amount", "event_time"
    )
    lifetime = lifetime_metrics(transfers)
    sender = lifetime.where(F.col("direction") == "sent").select(
        F.col("user_id").alias("_s"),
        F.col("tx_count").alias("sender_sent_count"),
        F.col("avg_amount").alias("sender_sent_avg"),
        F.col("distinct_counterparties").alias("sender_distinct_receivers"),
    )
    receiver = lifetime.where(F.col("direction") == "received").select(
        F.col("user_id").alias("_r"),
        F.col("tx_count").alias("receiver_received_count"),
        F.col("avg_amount").alias("receiver_received_avg"),
        F.col("distinct_counterparties").alias("receiver_distinct_senders"),
    )
    out = flagged.join(sender, flagged["send_id"] == sender["_s"], "left")
    out = out.join(receiver, out["receive_id"] == receiver["_r"], "left")
    return out.drop("_s", "_r")


def without_replays(transfers: DataFrame) -> DataFrame:
    """One row of each group that is equal in all columns (NULL equals NULL and NaN equals NaN): replayed batches append such copies."""
    return transfers.dropDuplicates(TRANSFER_COLUMNS)
