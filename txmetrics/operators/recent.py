"""Recent activity, last-seen users and the recency filter of the analyst view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.functions.schema import ACTIVITY_COLUMNS
from txmetrics.operators.legs import party_times



def activity_order() -> list:
    """Sort order of recent activity: newest first, then every column as a
    tie-breaker so that the order is total."""
    return [
        F.col("event_time").desc_nulls_last(),
        F.col("tx_id").asc_nulls_last(),
        F.col("send_id").asc_nulls_last(),
        F.col("receive_id").asc_nulls_last(),
        F.col("amount").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("tx_type").asc_nulls_last(),
    ]


def latest_event_time(transfers: DataFrame) -> dt.datetime | None:
    """Greatest event time of the table: one scalar, the default ``as_of``."""
    return transfers.agg(F.max("event_time")).first()[0]


def recent_transfers(transfers: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest transfers with the activity columns.

    ``orderBy(...).limit(n)`` plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps ``n`` rows, never a full sort.
    Adds ``rank`` (1 = newest) so that callers can keep the order.
    """
    top = transfers.select(*ACTIVITY_COLUMNS).orderBy(*activity_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*activity_order())))


def last_seen(transfers: DataFrame) -> DataFrame:
    """Latest event time per user in either role (NULL if none has a time)."""
    return party_times(transfers).groupBy("user_id").agg(F.max("event_time").alias("last_seen"))


def recent_users(transfers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently seen users, ties broken by id."""
    return last_seen(transfers).orderBy(F.col("last_seen").desc_nulls_last(), F.col("user_id")).limit(n)


def within_seconds(ranked: DataFrame, as_of: dt.datetime | None, seconds: int = 10, fallback: int = 50) -> DataFrame:
    """Rows at most ``seconds`` older than ``as_of``, else the first ``fallback`` rows.

    ``ranked`` is a bounded, ranked table such as :func:`recent_transfers`;
    there is no upper bound, so rows after ``as_of`` qualify too.
    """
    if as_of is None:
        qualifies = F.lit(False)
    else:
        qualifies = F.coalesce(F.col("event_time") >= F.lit(as_of - dt.timedelta(seconds=seconds)), F.lit(False))
    flagged = ranked.withColumn("_q", qualifies).withColumn(
        "_any", F.max(F.col("_q").cast("int")).over(Window.partitionBy()) == 1
    )
    keep = F.when(F.col("_any"), F.col("_q")).otherwise(F.col("rank") <= fallback)
    return flagged.where(keep).drop("_q", "_any")


def ordered_activity(ranked: DataFrame) -> DataFrame:
    return ranked.orderBy("rank").select(*ACTIVITY_COLUMNS)
