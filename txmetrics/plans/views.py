"""The stored tables under names that analysts can query in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txmetrics.functions.schema import WINDOW_SPECS
from txmetrics.operators.lifetime import lifetime_metrics
from txmetrics.plans.sql import METRIC_LEGS_CTE
from txmetrics.sources.snapshots import SnapshotStore
from txmetrics.sources.tables import new_work_dir, read_accounts, read_history

SNAPSHOTS = ("lifetime", "recent_activity", "recent_users", *(f"windowed_{label}" for label in WINDOW_SPECS))


def register_views(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> list[str]:
    """Register ``tx_history``, ``accounts`` and each table of the newest committed snapshot; returns the names.

    A snapshot table that this version lacks is not registered, and a view
    left from an earlier call is dropped then.
    """
    version = store.latest_version()
    views = {"tx_history": read_history(spark, tables_dir), "accounts": read_accounts(spark, tables_dir)}
    for name in SNAPSHOTS:
        stored = None if version is None else store.find(name, version)
        if stored is None:
            spark.catalog.dropTempView(name)
        else:
            views[name] = stored
    for name, table in views.items():
        table.createOrReplaceTempView(name)
    return list(views)


#: Totals are summed in cents, so that what all banks sent equals what all received.
BANK_ACTIVITY = """
WITH users AS (
    SELECT user_id,
           sum(IF(direction = 'sent', tx_count, 0)) AS sent, sum(IF(direction = 'received', tx_count, 0)) AS received,
           sum(IF(direction = 'sent', CAST(rint(total_amount * 100) AS BIGINT), 0)) AS sent_cents,
           sum(IF(direction = 'received', CAST(rint(total_amount * 100) AS BIGINT), 0)) AS received_cents
    FROM lifetime GROUP BY user_id
),
frauds AS (
    SELECT send_id AS user_id, count(*) AS n FROM tx_history
    WHERE tx_type = 'fraud_alert' AND NOT isnan(amount) AND abs(amount) < double('infinity') GROUP BY send_id
),
parts AS (
    SELECT bank, 1 AS accounts, 0 AS users, 0 AS sent, 0 AS sent_cents, 0 AS received, 0 AS received_cents, 0 AS frauds FROM accounts
    UNION ALL
    SELECT a.bank, 0, 1, u.sent, u.sent_cents, u.received, u.received_cents, coalesce(f.n, 0)
    FROM users u LEFT JOIN frauds f ON f.user_id = u.user_id LEFT JOIN accounts a ON a.user_id = u.user_id
)
SELECT bank, sum(accounts) AS accounts, sum(users) AS active_users, sum(sent) AS sent_count, sum(sent_cents) / 100D AS sent_total,
       sum(received) AS received_count, sum(received_cents) / 100D AS received_total, sum(frauds) AS fraud_sent_count
FROM parts GROUP BY bank
"""


def bank_activity(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How much each bank's users move, asked in SQL over the registered tables.

    Stores the lifetime metrics as a snapshot first.  Users without an
    account form a row of their own with no bank.
    """
    store = SnapshotStore(spark, folder or new_work_dir(spark, "views"))
    store.write({"lifetime": lifetime_metrics(read_history(spark, tables_dir))})
    register_views(spark, tables_dir, store)
    return spark.sql(BANK_ACTIVITY)


BANK_ACTIVITY_SQL = f"""
WITH {METRIC_LEGS_CTE},
banks AS (SELECT bank, count(*) AS accounts FROM accounts GROUP BY bank),
moves AS (
    SELECT a.bank, count(DISTINCT l.user_id) AS active_users,
           count(*) FILTER (direction = 'sent') AS sent_count, coalesce(sum(amount) FILTER (direction = 'sent'), 0) AS sent_total,
           count(*) FILTER (direction = 'received') AS received_count,
           coalesce(sum(amount) FILTER (direction = 'received'), 0) AS received_total
    FROM legs l LEFT JOIN accounts a ON a.user_id = l.user_id GROUP BY a.bank
),
frauds AS (
    SELECT a.bank, count(*) AS n FROM counted c LEFT JOIN accounts a ON a.user_id = c.send_id
    WHERE tx_type = 'fraud_alert' GROUP BY a.bank
)
SELECT coalesce(b.bank, m.bank) AS bank, coalesce(accounts, 0) AS accounts, coalesce(active_users, 0) AS active_users,
       coalesce(sent_count, 0) AS sent_count, coalesce(sent_total, 0) AS sent_total,
       coalesce(received_count, 0) AS received_count, coalesce(received_total, 0) AS received_total, coalesce(f.n, 0) AS fraud_sent_count
FROM banks b FULL JOIN moves m ON b.bank = m.bank
LEFT JOIN frauds f ON f.bank IS NOT DISTINCT FROM coalesce(b.bank, m.bank)
"""
