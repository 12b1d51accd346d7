"""Per-user metric jobs over the stored transfer history.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.  ``*_SQL`` constants state the same result in DuckDB SQL
over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.schema import HORIZONS, WINDOW_SPECS
from txmetrics.operators import lifetime as lt
from txmetrics.operators import windows as win
from txmetrics.operators.legs import metric_legs, user_legs as to_legs
from txmetrics.operators.recent import latest_event_time
from txmetrics.operators.trailing import trailing_metrics as trailing
from txmetrics.operators.trailing import within_widest
from txmetrics.plans.sql import METRIC_LEGS_CTE, sliding_window_sql
from txmetrics.sources.tables import read_history


def user_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer as a ``sent`` and a ``received`` leg, NaN amounts included."""
    return to_legs(read_history(spark, tables_dir))


USER_LEGS_SQL = """
SELECT send_id AS user_id, event_time, amount, receive_id AS counterparty_id, 'sent' AS direction, tx_type, tx_id
FROM transfer_history
UNION ALL
SELECT receive_id, event_time, amount, send_id, 'received', tx_type, tx_id
FROM transfer_history
"""


def lifetime_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime count, total, mean, distinct counterparties, first and last event."""
    return lt.lifetime_metrics(read_history(spark, tables_dir))


LIFETIME_METRICS_SQL = f"""
WITH {METRIC_LEGS_CTE}
SELECT user_id, direction, avg(amount) AS avg_amount, count(*) AS tx_count, sum(amount) AS total_amount,
       count(DISTINCT counterparty_id) AS distinct_counterparties,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM legs
GROUP BY user_id, direction
"""


def lifetime_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money per hour, day, week and 30-day month of each key's active span."""
    return lt.lifetime_rates(read_history(spark, tables_dir))


LIFETIME_RATES_SQL = f"""
WITH {METRIC_LEGS_CTE},
agg AS (
    SELECT user_id, direction, sum(amount) AS total_amount, min(event_time) AS first_event,
           max(event_time) AS last_event, epoch(max(event_time)) - epoch(min(event_time)) AS span
    FROM legs GROUP BY user_id, direction
)
SELECT user_id, direction, total_amount, first_event, last_event,
       total_amount / coalesce(greatest(1.0, span / 3600.0), 1.0) AS avg_hourly_lifetime,
       total_amount / coalesce(greatest(1.0, span / 86400.0), 1.0) AS avg_daily_lifetime,
       total_amount / coalesce(greatest(1.0, span / 604800.0), 1.0) AS avg_weekly_lifetime,
       total_amount / coalesce(greatest(1.0, span / 2592000.0), 1.0) AS avg_monthly_lifetime
FROM agg
"""


def _sliding(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return win.sliding_metrics(metric_legs(read_history(spark, tables_dir)), WINDOW_SPECS[label])


def sliding_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty 3-hour window sliding by 30 minutes, per user and direction."""
    return _sliding(spark, tables_dir, "3h")


def sliding_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty 7-day window sliding by 1 hour, per user and direction."""
    return _sliding(spark, tables_dir, "7d")


def sliding_3w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty 21-day window sliding by 6 hours, per user and direction."""
    return _sliding(spark, tables_dir, "3w")


def sliding_3mo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty 90-day window sliding by 1 day, per user and direction."""
    return _sliding(spark, tables_dir, "3mo")


SLIDING_3H_SQL = sliding_window_sql(1_800, 10_800)
SLIDING_7D_SQL = sliding_window_sql(3_600, 604_800)
SLIDING_3W_SQL = sliding_window_sql(21_600, 1_814_400)
SLIDING_3MO_SQL = sliding_window_sql(86_400, 7_776_000)


def latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each spec, the metrics of each key's latest non-empty window."""
    legs = metric_legs(read_history(spark, tables_dir))
    base = win.counterparty_panes(legs, WINDOW_SPECS["3h"].slide)
    parts = [
        win.latest_windows(win.coarsen_panes(base, WINDOW_SPECS["3h"].slide, spec.slide), spec)
        for spec in WINDOW_SPECS.values()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LATEST_WINDOW_SQL = f"""
WITH {METRIC_LEGS_CTE},
specs(label, slide, length) AS (
    VALUES ('3h', 1800, 10800), ('7d', 3600, 604800), ('3w', 21600, 1814400), ('3mo', 86400, 7776000)
),
timed AS (
    SELECT s.label, s.slide, s.length, l.*, CAST(floor(epoch(l.event_time) / s.slide) AS BIGINT) AS pane
    FROM legs l, specs s WHERE l.event_time IS NOT NULL
),
last AS (
    SELECT label, user_id, direction, max(pane) AS pane FROM timed GROUP BY ALL
)
SELECT t.label, t.user_id, t.direction, avg(t.amount) AS avg_amount, count(*) AS tx_count,
       sum(t.amount) AS total_amount, count(DISTINCT t.counterparty_id) AS distinct_counterparties,
       to_timestamp(t.pane * any_value(t.slide)) AS window_start,
       to_timestamp(t.pane * any_value(t.slide) + any_value(t.length)) AS window_end
FROM timed t JOIN last USING (label, user_id, direction, pane)
GROUP BY t.label, t.user_id, t.direction, t.pane
"""


def trailing_metrics(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Count, mean and distinct counterparties over the true trailing horizons."""
    history = read_history(spark, tables_dir)
    as_of = as_of or latest_event_time(history)
    return trailing(metric_legs(within_widest(history, as_of)), as_of, HORIZONS)


TRAILING_METRICS_SQL = f"""
WITH {METRIC_LEGS_CTE},
a AS (SELECT max(event_time) AS as_of FROM transfer_history),
scoped AS (
    SELECT l.*, epoch(a.as_of) - epoch(l.event_time) AS age
    FROM legs l, a WHERE l.event_time <= a.as_of AND epoch(a.as_of) - epoch(l.event_time) < 7776000
)
SELECT user_id, direction,
    count(*) FILTER (WHERE age < 10800) AS count_3h,
    avg(amount) FILTER (WHERE age < 10800) AS avg_3h,
    count(DISTINCT counterparty_id) FILTER (WHERE age < 10800) AS distinct_3h,
    count(*) FILTER (WHERE age < 604800) AS count_7d,
    avg(amount) FILTER (WHERE age < 604800) AS avg_7d,
    count(DISTINCT counterparty_id) FILTER (WHERE age < 604800) AS distinct_7d,
    count(*) FILTER (WHERE age < 1814400) AS count_3w,
    avg(amount) FILTER (WHERE age < 1814400) AS avg_3w,
    count(DISTINCT counterparty_id) FILTER (WHERE age < 1814400) AS distinct_3w,
    count(*) AS count_3mo,
    avg(amount) AS avg_3mo,
    count(DISTINCT counterparty_id) AS distinct_3mo
FROM scoped
GROUP BY user_id, direction
"""


def counterparty_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties gained and lost from each 3-hour window to the next slide."""
    return win.counterparty_deltas(metric_legs(read_history(spark, tables_dir)), WINDOW_SPECS["3h"])


COUNTERPARTY_DELTAS_SQL = f"""
WITH {METRIC_LEGS_CTE},
expanded AS (
    SELECT DISTINCT user_id, direction, counterparty_id,
           CAST(floor(epoch(event_time) / 1800) AS BIGINT) - r.i AS w
    FROM legs, range(0, 6) r(i)
    WHERE event_time IS NOT NULL
),
keys AS (
    SELECT DISTINCT user_id, direction, w FROM expanded
    UNION
    SELECT DISTINCT user_id, direction, w + 1 FROM expanded
),
gained AS (
    SELECT c.user_id, c.direction, c.w, list(c.counterparty_id ORDER BY c.counterparty_id) AS ids
    FROM expanded c ANTI JOIN expanded p
      ON p.user_id = c.user_id AND p.direction = c.direction AND p.w = c.w - 1 AND p.counterparty_id = c.counterparty_id
    GROUP BY c.user_id, c.direction, c.w
),
lost AS (
    SELECT p.user_id, p.direction, p.w + 1 AS w, list(p.counterparty_id ORDER BY p.counterparty_id) AS ids
    FROM expanded p ANTI JOIN expanded c
      ON c.user_id = p.user_id AND c.direction = p.direction AND c.w = p.w + 1 AND c.counterparty_id = p.counterparty_id
    GROUP BY p.user_id, p.direction, p.w
)
SELECT k.user_id, k.direction, to_timestamp(k.w * 1800) AS window_start,
       coalesce(g.ids, CAST([] AS VARCHAR[])) AS gained, coalesce(l.ids, CAST([] AS VARCHAR[])) AS lost
FROM keys k
LEFT JOIN gained g ON g.user_id = k.user_id AND g.direction = k.direction AND g.w = k.w
LEFT JOIN lost l ON l.user_id = k.user_id AND l.direction = k.direction AND l.w = k.w
"""
