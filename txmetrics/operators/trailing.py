"""Metrics over the true last 3 hours, 7 days, 3 weeks and 3 months before an instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions.columns import mean_from_cents
from txmetrics.functions.schema import HORIZONS


def within_widest(transfers: DataFrame, as_of: dt.datetime, horizons: dict[str, int] = HORIZONS) -> DataFrame:
    """Transfers inside the widest horizon, filtered before legs are made.

    Applied to the stored transfers, the time range becomes a Parquet
    pushed filter; applied after the leg generator it could not be.
    """
    lower = as_of - dt.timedelta(seconds=max(horizons.values()))
    return transfers.where((F.col("event_time") > F.lit(lower)) & (F.col("event_time") <= F.lit(as_of)))


def trailing_metrics(
    legs: DataFrame, as_of: dt.datetime, horizons: dict[str, int] = HORIZONS, with_cents: bool = False
) -> DataFrame:
    """Per user and direction, count, mean and exact distinct counterparties per horizon.

    A leg is in horizon ``h`` when ``as_of - h < event_time <= as_of``.  The
    widest horizon becomes a literal range predicate on ``event_time``, which
    Spark pushes into the Parquet scan.  Distinct counts need no
    ``count(distinct)`` per horizon: each counterparty's latest time before
    ``as_of`` decides every horizon it belongs to, so a second aggregation
    over ``(user, direction, counterparty)`` rows counts them all at once.
    """
    widest = max(horizons.values())
    lower = as_of - dt.timedelta(seconds=widest)
    scoped = legs.where((F.col("event_time") > F.lit(lower)) & (F.col("event_time") <= F.lit(as_of)))
    age = F.unix_micros(F.lit(as_of)) - F.unix_micros("event_time")
    scoped = scoped.withColumn("_age", age)

    per_edge = []
    for label, seconds in horizons.items():
        inside = F.col("_age") < seconds * 1_000_000
        per_edge += [
            F.sum(F.when(inside, 1).otherwise(0)).alias(f"c_{label}"),
            F.sum(F.when(inside, F.col("amount_cents")).otherwise(0)).alias(f"s_{label}"),
        ]
    edges = scoped.groupBy("user_id", "direction", "counterparty_id").agg(
        F.min("_age").alias("_youngest"), *per_edge
    )

    per_key = []
    for label, seconds in horizons.items():
        per_key += [
            F.sum(f"c_{label}").alias(f"c_{label}"),
            F.sum(f"s_{label}").alias(f"s_{label}"),
            F.sum(F.when(F.col("_youngest") < seconds * 1_000_000, 1).otherwise(0)).alias(f"d_{label}"),
        ]
    keys = edges.groupBy("user_id", "direction").agg(*per_key)

    out = [F.col("user_id"), F.col("direction")]
    for label in horizons:
        out += [
            F.col(f"c_{label}").cast("long").alias(f"count_{label}"),
            mean_from_cents(f"s_{label}", f"c_{label}").alias(f"avg_{label}"),
            F.col(f"d_{label}").cast("long").alias(f"distinct_{label}"),
        ]
        if with_cents:
            out.append(F.col(f"s_{label}").alias(f"cents_{label}"))
    return keys.select(*out)
