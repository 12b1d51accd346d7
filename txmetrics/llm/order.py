"""Running totals over a table in sorted order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.llm.storage import checkpointed


def with_total_before(rows: DataFrame, order: list[str], size: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the sum of ``size`` over all rows that sort before.

    ``order`` must tell all rows apart.  A range sort deals the rows out, and
    the sums of whole parts are added to running sums within each part.
    """
    dealt = checkpointed(rows.withColumn("_size", size).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    parts = dealt.groupBy("_part").agg(F.sum("_size").alias("_total"))
    before = parts.select("_part", (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_before"))  # one row a part
    inner = F.sum("_size").over(Window.partitionBy("_part").orderBy(*order)) - F.col("_size")
    return dealt.withColumn("_inner", inner).join(F.broadcast(before), "_part").withColumn(name, F.col("_inner") + F.col("_before")).drop("_size", "_part", "_inner", "_before")
