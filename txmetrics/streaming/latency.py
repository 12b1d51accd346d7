"""How long the transfer processor's micro-batches take as the stored history grows.

The processor runs over the same topic on top of ever larger histories, each
as it stood at an earlier moment.  Times come from Spark's own progress
records, so they are those that an operator sees on the running job.  Where
they grow with the history, the trigger needs room for that or the history
needs compacting; where they don't, only the fixed cost of a batch counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.sources.manifest import Manifest
from txmetrics.sources.topic import TopicSource
from txmetrics.streaming.jobs import start_processor

LATENCY_SCHEMA = "history_rows long, batch_id long, input_rows long, batch_ms long, processing_ms long"


def _as_it_stood(history: DataFrame, share: float) -> DataFrame:
    """The oldest ``share`` of the history; transfers without a time are in every part."""
    until = history.agg(F.percentile_approx("event_time", share)).first()[0]
    return history if until is None else history.where(F.col("event_time").isNull() | (F.col("event_time") <= F.lit(until)))


def processor_latency(spark: SparkSession, source: TopicSource, history: DataFrame, root: str,
                      shares: tuple[float, ...] = (0.25, 0.5, 1.0)) -> DataFrame:
    """One row for each micro-batch over each of the histories, which hold the oldest ``shares`` of the rows.

    ``history_rows`` were stored before the run, ``batch_ms`` is the whole
    batch with planning and checkpointing, and ``processing_ms`` the part that
    loads the history and updates the snapshots.  Spark keeps the progress of
    the last ``spark.sql.streaming.numRecentProgressUpdates`` batches.  What a
    run stored is removed once it is measured, so that only one run's tables
    take up room at a time.
    """
    measured = []
    for number, share in enumerate(shares):
        folder = f"{root}/run-{number}-{uuid.uuid4().hex[:12]}"
        _as_it_stood(history, share).write.parquet(f"{folder}/base")
        rows = spark.read.schema(history.schema).parquet(f"{folder}/base").count()
        query = start_processor(spark, source, f"{folder}/processor", base_history=f"{folder}/base")
        for progress in query.recentProgress:
            spent = progress.durationMs
            # Without new records there is no batch to time.
            if "addBatch" in spent:
                measured.append((rows, progress.batchId, progress.numInputRows, spent["triggerExecution"], spent["addBatch"]))
        Manifest(spark, folder).remove(folder)
    return spark.createDataFrame(measured, LATENCY_SCHEMA)
