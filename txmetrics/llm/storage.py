"""Cutting lineage in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.sources.tables import shared_dir

#: A table is broadcast only after its rows were counted and are at most so many.
BROADCAST_ROWS = 20_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, so that a lost executor costs only a reread."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast if the (checkpointed) table was counted to be small, else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
