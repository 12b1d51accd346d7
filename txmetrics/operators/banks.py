"""Account lookups: each party's bank and opening balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions.schema import TRANSFER_COLUMNS


def attach_banks(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``send_bank`` and ``receive_bank`` from the account table (exact id match).

    Two left equi-joins on a table with one row per account, so no transfer
    is repeated or lost.  Spark picks the strategy from the measured size of
    the account table: a broadcast while it is under the broadcast
    threshold, otherwise a sort-merge join whose skewed partitions (a hub
    account) adaptive execution splits.
    """
    banks = accounts.select("user_id", "bank")
    senders = banks.select(F.col("user_id").alias("_sid"), F.col("bank").alias("send_bank"))
    receivers = banks.select(F.col("user_id").alias("_rid"), F.col("bank").alias("receive_bank"))
    joined = transfers.join(senders, transfers["send_id"] == senders["_sid"], "left")
    joined = joined.join(receivers, joined["receive_id"] == receivers["_rid"], "left")
    return joined.select(*TRANSFER_COLUMNS, "send_bank", "receive_bank")


def with_account_entities(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace the entity columns by the parties' banks where an account is known."""
    banked = attach_banks(transfers, accounts)
    return banked.withColumn("send_entity", F.coalesce("send_bank", "send_entity")).withColumn(
        "receive_entity", F.coalesce("receive_bank", "receive_entity")
    ).select(*TRANSFER_COLUMNS)
