"""Recent activity, recent users and anomaly flags over the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.schema import ACTIVITY_COLUMNS
from txmetrics.operators import recent as rc
from txmetrics.operators.anomaly import anomaly_threshold as threshold_of
from txmetrics.operators.anomaly import flag_anomalies
from txmetrics.sources.tables import read_history

NOT_NAN = "lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'"

RECENT_ORDER_SQL = (
    "event_time DESC NULLS LAST, tx_id ASC NULLS LAST, send_id ASC NULLS LAST, receive_id ASC NULLS LAST, "
    "amount ASC NULLS LAST, date ASC NULLS LAST, tx_type ASC NULLS LAST"
)


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 newest transfers with id, parties, amount, date text, type and time."""
    return rc.ordered_activity(rc.recent_transfers(read_history(spark, tables_dir), 200))


RECENT_ACTIVITY_SQL = f"""
SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time
FROM transfer_history ORDER BY {RECENT_ORDER_SQL} LIMIT 200
"""


def last_seen_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with the latest time they sent or received a transfer."""
    return rc.last_seen(read_history(spark, tables_dir))


LAST_SEEN_USERS_SQL = """
SELECT user_id, max(event_time) AS last_seen FROM (
    SELECT send_id AS user_id, event_time FROM transfer_history
    UNION ALL
    SELECT receive_id, event_time FROM transfer_history
) GROUP BY user_id
"""


def recent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most recently active users, sender or receiver."""
    return rc.recent_users(read_history(spark, tables_dir), 20)


RECENT_USERS_SQL = f"""
SELECT * FROM ({LAST_SEEN_USERS_SQL}) ORDER BY last_seen DESC NULLS LAST, user_id LIMIT 20
"""


def _last_seconds(history: DataFrame, as_of: dt.datetime | None):
    as_of = as_of or rc.latest_event_time(history)
    return rc.within_seconds(rc.recent_transfers(history, 200), as_of, seconds=10, fallback=50)


def last_seconds(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Recent activity of the 10 seconds before ``as_of``, else the 50 newest transfers."""
    return rc.ordered_activity(_last_seconds(read_history(spark, tables_dir), as_of))


_LAST_SECONDS_CTE = f"""
recent AS (
    SELECT *, row_number() OVER (ORDER BY {RECENT_ORDER_SQL}) AS rank
    FROM (SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time FROM transfer_history
          ORDER BY {RECENT_ORDER_SQL} LIMIT 200)
),
flagged AS (
    SELECT r.*, coalesce(r.event_time >= (SELECT max(event_time) FROM transfer_history) - INTERVAL 10 SECOND, false) AS q
    FROM recent r
),
shown AS (
    SELECT * FROM flagged WHERE CASE WHEN (SELECT bool_or(q) FROM flagged) THEN q ELSE rank <= 50 END
)
"""

LAST_SECONDS_SQL = f"""
WITH {_LAST_SECONDS_CTE}
SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time FROM shown
"""


def anomaly_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's high-amount threshold and its row count."""
    threshold, rows = threshold_of(read_history(spark, tables_dir))
    return spark.createDataFrame([(threshold, rows)], "threshold double, row_count bigint")


ANOMALY_THRESHOLD_SQL = f"""
SELECT CASE WHEN count(*) > 5 THEN quantile_cont(amount, 0.95) FILTER (WHERE {NOT_NAN})
            ELSE max(amount) FILTER (WHERE {NOT_NAN}) END AS threshold,
       count(*) AS row_count
FROM transfer_history
"""


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer flagged FRAUD, HIGH (at or above the 95th percentile) or empty."""
    history = read_history(spark, tables_dir)
    threshold, _ = threshold_of(history)
    return flag_anomalies(history.select(*ACTIVITY_COLUMNS), threshold)


def _flags_sql(source: str) -> str:
    return f"""
WITH src AS ({source}),
t AS (
    SELECT CASE WHEN count(*) > 5 THEN quantile_cont(amount, 0.95) FILTER (WHERE {NOT_NAN})
                ELSE max(amount) FILTER (WHERE {NOT_NAN}) END AS threshold FROM src
)
SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time,
       CASE WHEN tx_type = 'fraud_alert' THEN 'FRAUD'
            WHEN {NOT_NAN} AND amount >= (SELECT threshold FROM t) THEN 'HIGH'
            ELSE '' END AS anomaly
FROM src
"""


ANOMALY_FLAGS_SQL = _flags_sql("SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time FROM transfer_history")


def anomaly_flags_small_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest transfers flagged against their own greatest amount."""
    ranked = rc.recent_transfers(read_history(spark, tables_dir), 5)
    threshold, _ = threshold_of(ranked)
    return flag_anomalies(rc.ordered_activity(ranked), threshold)


ANOMALY_FLAGS_SMALL_SAMPLE_SQL = _flags_sql(
    f"SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time FROM transfer_history "
    f"ORDER BY {RECENT_ORDER_SQL} LIMIT 5"
)


def approx_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags as in ``anomaly_flags`` with a one-pass approximate threshold."""
    history = read_history(spark, tables_dir)
    threshold, _ = threshold_of(history, exact=False)
    return flag_anomalies(history.select(*ACTIVITY_COLUMNS), threshold)


def activity_panel(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """At most 50 rows of the last-10-seconds view, flagged against their own threshold."""
    shown = _last_seconds(read_history(spark, tables_dir), as_of).where(F.col("rank") <= 50)
    threshold, _ = threshold_of(shown)
    return flag_anomalies(rc.ordered_activity(shown), threshold)


ACTIVITY_PANEL_SQL = _flags_sql(
    f"WITH {_LAST_SECONDS_CTE} SELECT tx_id, send_id, receive_id, amount, date, tx_type, event_time "
    f"FROM shown WHERE rank <= 50"
)
