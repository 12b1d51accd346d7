"""Batch readers for the stored tables and the shared work folder.

Every reader takes the folder that holds the tables as an argument; nothing
here knows where a deployment keeps its data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txmetrics.functions.schema import RAW_RECORD_SCHEMA
from txmetrics.sources.history import HistoryTable


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted-transfer history: ten message fields plus ``event_time``.

    Transfers that a processor or backfill with the same folder loaded into
    ``history`` there are part of it.
    """
    return HistoryTable(spark, f"{tables_dir.rstrip('/')}/history", base=table_path(tables_dir, "transfer_history")).read()


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account master data: ``user_id``, ``bank``, ``opening_balance``."""
    return spark.read.parquet(table_path(tables_dir, "accounts")).select("user_id", "bank", "opening_balance")


def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records of the transfer topic, as a batch table."""
    names = [f.name for f in RAW_RECORD_SCHEMA.fields]
    return spark.read.parquet(table_path(tables_dir, "wire_messages")).select(*names)


def stored_or_none(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if nothing was written there yet; any other fault is raised."""
    try:
        return read()
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there, so the files
    survive the loss of any executor.  The setting must be present; a
    machine-local fallback would not survive on a cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/txmetrics/{purpose}-{uuid.uuid4().hex[:12]}"
