"""Transfers seen from each party: the common input of every per-user metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions.columns import cents, is_finite
from txmetrics.functions.schema import LEG_COLUMNS, RECEIVED, SENT


def user_legs(transfers: DataFrame) -> DataFrame:
    """Two legs per transfer: ``sent`` for the sender and ``received`` for the receiver.

    The swap happens inside one ``inline`` over a two-element array, so the
    transfers are scanned once instead of once per direction.  Amounts stay
    unsigned; a self-transfer yields both legs for the same user.
    """
    sent = F.struct(
        F.col("send_id").alias("user_id"),
        F.col("event_time"),
        F.col("amount"),
        F.col("receive_id").alias("counterparty_id"),
        F.lit(SENT).alias("direction"),
        F.col("tx_type"),
        F.col("tx_id"),
    )
    received = F.struct(
        F.col("receive_id").alias("user_id"),
        F.col("event_time"),
        F.col("amount"),
        F.col("send_id").alias("counterparty_id"),
        F.lit(RECEIVED).alias("direction"),
        F.col("tx_type"),
        F.col("tx_id"),
    )
    return transfers.select(F.inline(F.array(sent, received))).select(*LEG_COLUMNS)


def metric_legs(transfers: DataFrame) -> DataFrame:
    """Legs that count in metrics: finite amounts only, with the amount in cents.

    Columns: ``user_id, direction, counterparty_id, event_time, amount_cents``.
    """
    kept = transfers.where(is_finite("amount")).select(
        "send_id", "receive_id", "event_time", cents("amount").alias("amount_cents")
    )
    sent = F.struct(
        F.col("send_id").alias("user_id"),
        F.lit(SENT).alias("direction"),
        F.col("receive_id").alias("counterparty_id"),
        F.col("event_time"),
        F.col("amount_cents"),
    )
    received = F.struct(
        F.col("receive_id").alias("user_id"),
        F.lit(RECEIVED).alias("direction"),
        F.col("send_id").alias("counterparty_id"),
        F.col("event_time"),
        F.col("amount_cents"),
    )
    return kept.select(F.inline(F.array(sent, received)))


def party_times(transfers: DataFrame) -> DataFrame:
    """``(user_id, event_time)`` for both parties of every transfer."""
    return transfers.select(
        F.inline(
            F.array(
                F.struct(F.col("send_id").alias("user_id"), F.col("event_time")),
                F.struct(F.col("receive_id").alias("user_id"), F.col("event_time")),
            )
        )
    )
