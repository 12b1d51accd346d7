"""Snapshot refresh from the history, and the analyst view read from snapshots.

A refresh writes the lifetime table (with rates), the four sliding-window
tables and the recent tables as one committed snapshot version.  The
analyst view reads only the newest committed version, so it never mixes
two refreshes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.functions.schema import WINDOW_SPECS
from txmetrics.operators import profiles as prof
from txmetrics.operators import recent as rc
from txmetrics.operators import windows as win
from txmetrics.operators.anomaly import anomaly_threshold, flag_anomalies
from txmetrics.operators.legs import metric_legs
from txmetrics.operators.lifetime import lifetime_metrics, with_rates
from txmetrics.sources.snapshots import SnapshotStore
from txmetrics.sources.tables import new_work_dir

RECENT_TRANSFERS = 200
RECENT_USERS = 20


def snapshot_tables(history: DataFrame, recent_source: DataFrame, processed_at: dt.datetime) -> dict[str, DataFrame]:
    """The tables of one snapshot version.

    ``history`` feeds lifetime and window tables; ``recent_source`` (the
    latest micro-batch in a stream, the history in batch use) feeds the
    recent tables.  All four window specs are derived from one 30-minute
    pane table, which is written first, and come as runs of windows with
    identical metrics.
    """
    stamp = F.lit(processed_at).cast("timestamp")
    legs = metric_legs(history)
    base_slide = WINDOW_SPECS["3h"].slide
    panes = _written(win.counterparty_panes(legs, base_slide), "panes")
    tables = {"lifetime": with_rates(lifetime_metrics(history)).withColumn("processed_at", stamp)}
    for label, spec in WINDOW_SPECS.items():
        tables[f"windowed_{label}"] = win.runs_from_panes(panes, base_slide, spec).withColumn("processed_at", stamp)
    tables["recent_activity"] = rc.ordered_activity(rc.recent_transfers(recent_source, RECENT_TRANSFERS))
    tables["recent_users"] = rc.recent_users(recent_source, RECENT_USERS)
    return tables


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows from a folder of their own, so that their several readers don't work them out again."""
    folder = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def refresh_snapshots(spark: SparkSession, history: DataFrame, folder: str | None = None,
                      processed_at: dt.datetime | None = None) -> SnapshotStore:
    """Recompute every snapshot table from ``history`` and commit them as one version."""
    store = SnapshotStore(spark, folder or new_work_dir(spark, "snapshots"))
    processed_at = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store.write(snapshot_tables(history, history, processed_at), coalesce={"recent_activity": 1, "recent_users": 1})
    return store


def repair_snapshots(store: SnapshotStore, repaired: DataFrame) -> DataFrame:
    """Replace all snapshots by those of the ``repaired`` history and return whose lifetime count was wrong.

    The comparison with the old lifetime table is stored with the new tables
    as ``repairs``, and all of them become visible together.
    """
    old, repaired = store.read("lifetime"), _written(repaired, "repaired")
    tables = snapshot_tables(repaired, repaired, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    tables["lifetime"] = _written(tables["lifetime"], "lifetime")
    key = ["user_id", "direction"]
    stored, now = (t.select(*key, F.col("tx_count").alias(f"{name}_count"), F.col("total_amount").alias(f"{name}_total")) for name, t in (("stored", old), ("repaired", tables["lifetime"])))
    changed = stored.join(now, key).where("stored_count <> repaired_count")
    tables["repairs"] = changed.select(*key, "stored_count", "repaired_count", "stored_total", "repaired_total")
    return store.read("repairs", version=store.write(tables, coalesce={"recent_activity": 1, "recent_users": 1}))


def dedupe_windows(windows: DataFrame) -> DataFrame:
    """One row per (user, direction, window end): the most recently processed one."""
    best = windows.groupBy("user_id", "direction", "window_end").agg(
        F.max_by(F.struct(*[c for c in windows.columns]), F.col("processed_at")).alias("w")
    )
    return best.select("w.*")


def dashboard_views(store: SnapshotStore, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Activity panel, recent users, profile and window panels from the newest committed version."""
    version = store.latest_version()
    if version is None:
        raise LookupError("no committed snapshot to show")
    activity = store.read("recent_activity", version=version)
    ranked = activity.withColumn("rank", F.row_number().over(Window.orderBy(*rc.activity_order())))
    as_of = as_of or rc.latest_event_time(activity)
    shown = rc.within_seconds(ranked, as_of).where(F.col("rank") <= 50)
    threshold, _ = anomaly_threshold(shown)
    users = store.read("recent_users", version=version)

    cells = store.read("lifetime", version=version).select(
        F.lit("lifetime").alias("label"),
        "user_id",
        "direction",
        F.col("tx_count").alias("n"),
        F.rint(F.col("total_amount") * 100).cast("long").alias("cents"),
        F.col("distinct_counterparties").alias("distinct"),
    ).join(F.broadcast(users.select("user_id")), "user_id", "left_semi")
    panels = {}
    for label in WINDOW_SPECS:
        shown_windows = store.read(f"windowed_{label}", version=version).join(F.broadcast(users.select("user_id")), "user_id", "left_semi")
        windows = dedupe_windows(shown_windows)
        latest = windows.groupBy("user_id", "direction").agg(
            F.max_by(F.struct("tx_count", "total_amount", "distinct_counterparties"), F.col("window_end")).alias("w")
        )
        cells = cells.unionByName(
            latest.select(
                F.lit(label).alias("label"),
                "user_id",
                "direction",
                F.col("w.tx_count").alias("n"),
                F.rint(F.col("w.total_amount") * 100).cast("long").alias("cents"),
                F.col("w.distinct_counterparties").alias("distinct"),
            )
        )
        panels[f"windows_{label}"] = windows.orderBy(
            F.col("window_end").desc(), "user_id", "direction", "window_start"
        ).limit(20)
    return {
        "activity": flag_anomalies(rc.ordered_activity(shown), threshold),
        "recent_users": users,
        "profile": prof.pivot_profile(users, cells),
        **panels,
    }
