"""Where money may have gone: chains of transfers in which each one follows the last within a day.

Whether a transfer continues a trail depends only on its sender and its time,
so trails are followed over such departures.  Each round takes the arrivals
found last and looks for later departures from the same accounts.  An account's
days are looked at apart, and there a running maximum gives each departure the
last arrival before it, so that arrivals and departures are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.columns import MICROS_PER_SECOND, SECONDS_PER_DAY, is_finite
from txmetrics.functions.schema import FRAUD_LABEL

#: The longest time between a transfer and the one that carries its money on.
LONGEST_PAUSE = SECONDS_PER_DAY * MICROS_PER_SECOND


def _departures_after(arrivals: DataFrame, departures: DataFrame, pause: int) -> DataFrame:
    """The ``departures(account, at)`` that follow one of the ``arrivals(account, at)`` within ``pause`` microseconds."""
    period = F.floor(F.col("at") / pause)
    came = arrivals.select("account", "at", F.explode(F.array(period, period + 1)).alias("period"), F.lit(True).alias("arrival"))
    # Only accounts and days with an arrival matter; Spark broadcasts them where they are few.
    left = departures.withColumn("period", period).join(came.select("account", "period").distinct(), ["account", "period"], "left_semi")
    both = came.unionByName(left.withColumn("arrival", F.lit(False)))
    # At the same instant departures stand before arrivals, which therefore don't count for them.
    earlier = Window.partitionBy("account", "period").orderBy("at", "arrival").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("arrival"), F.col("at"))).over(earlier)
    return both.withColumn("last", last).where(~F.col("arrival") & (F.col("at") - F.col("last") <= pause)).select("account", "at")


def money_trail(spark: SparkSession, transfers: DataFrame, work_dir: str, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Every transfer that may carry on the money of a fraud-labelled one, with the least number of ``hops`` from it.

    Labelled transfers have 0 hops.  Any other is on the trail if its sender
    received a transfer of the trail before, at most ``pause`` microseconds
    earlier.  Chains may have any length: rounds go on until one finds nothing.
    Each writes its departures below ``work_dir``, which every executor must reach.
    """
    kept = transfers.where(is_finite("amount") & F.col("event_time").isNotNull())
    kept = kept.select("tx_id", "send_id", "receive_id", "amount", "event_time", F.col("tx_type").eqNullSafe(FRAUD_LABEL).alias("labelled"), F.unix_micros("event_time").alias("at"))
    kept.select("send_id", "receive_id", "at", "labelled").distinct().write.parquet(f"{work_dir}/moves")
    moves = spark.read.parquet(f"{work_dir}/moves")
    onward = moves.where("NOT labelled")
    departures = onward.select(F.col("send_id").alias("account"), "at")

    arrivals = moves.where("labelled").select(F.col("receive_id").alias("account"), "at")
    reached, hops = None, 0
    while True:
        hops += 1
        found = _departures_after(arrivals, departures, pause).distinct()
        if reached is not None:
            found = found.join(reached, ["account", "at"], "left_anti")
        path = f"{work_dir}/reached/hops={hops}"
        found.write.parquet(path)
        newest = spark.read.schema("account string, at long").parquet(path)
        if newest.isEmpty():
            break
        reached = spark.read.schema("account string, at long, hops long").parquet(f"{work_dir}/reached")
        arrivals = onward.join(newest.withColumnRenamed("account", "send_id"), ["send_id", "at"]).select(F.col("receive_id").alias("account"), "at").distinct()

    columns = ["tx_id", "send_id", "receive_id", "amount", "event_time", "hops"]
    trail = kept.where("labelled").withColumn("hops", F.lit(0).cast("long")).select(*columns)
    if reached is None:
        return trail
    return trail.unionByName(kept.where("NOT labelled").join(reached.withColumnRenamed("account", "send_id"), ["send_id", "at"]).select(*columns))
