"""Analyst-view jobs: user profiles, window panels and the dashboard refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.schema import WINDOW_SPECS
from txmetrics.operators import profiles as prof
from txmetrics.operators import recent as rc
from txmetrics.operators.legs import metric_legs
from txmetrics.operators.windows import sliding_metrics
from txmetrics.plans.sql import METRIC_LEGS_CTE
from txmetrics.sources.tables import read_history
from txmetrics.streaming.refresh import refresh_snapshots, dashboard_views

RECENT_USERS = 20


def _recent_legs(history: DataFrame):
    """Recent users and the metric legs of those users only.

    The user list is bounded by its row cap, so broadcasting it for the
    semi-join is safe at any scale, and every later aggregation sees only
    these users' legs.
    """
    users = rc.recent_users(history, RECENT_USERS).select("user_id")
    legs = metric_legs(history).join(F.broadcast(users), "user_id", "left_semi")
    return users, legs


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 31-column row per recently active user: lifetime and latest-window metrics."""
    users, legs = _recent_legs(read_history(spark, tables_dir))
    cells = prof.lifetime_cells(legs).unionByName(prof.latest_window_cells(legs))
    return prof.pivot_profile(users, cells)


def user_profile_trailing(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The recent-user profile with true trailing horizons before ``as_of``."""
    history = read_history(spark, tables_dir)
    as_of = as_of or rc.latest_event_time(history)
    users, legs = _recent_legs(history)
    cells = prof.lifetime_cells(legs)
    if as_of is not None:
        cells = cells.unionByName(prof.trailing_cells(legs, as_of))
    return prof.pivot_profile(users, cells, zero_fill=True)


def user_profile_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column profile for every sender or receiver in the history."""
    history = read_history(spark, tables_dir)
    users = history.select(F.explode(F.array("send_id", "receive_id")).alias("user_id")).distinct()
    legs = metric_legs(history)
    cells = prof.lifetime_cells(legs).unionByName(prof.latest_window_cells(legs))
    return prof.pivot_profile(users, cells)


def window_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each spec, the 20 latest-ending windows of the recently active users.

    Windows are computed for those users' legs only.  Without any recent
    user the panel lists the 15 latest-ending windows of everyone.
    """
    history = read_history(spark, tables_dir)
    users, legs = _recent_legs(history)
    limit = RECENT_USERS
    if users.isEmpty():
        legs, limit = metric_legs(history), 15
    order = [F.col("window_end").desc(), "user_id", "direction", "window_start"]
    panels = None
    for label, spec in WINDOW_SPECS.items():
        top = sliding_metrics(legs, spec).orderBy(*order).limit(limit)
        part = top.select(F.lit(label).alias("label"), "*")
        panels = part if panels is None else panels.unionByName(part)
    return panels


def analyst_dashboard(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh the snapshots from the history and build the analyst view from them.

    The view is read from the latest committed snapshot version only; this
    job returns its profile panel (the other panels are in
    :func:`txmetrics.streaming.refresh.dashboard_views`).
    """
    store = refresh_snapshots(spark, read_history(spark, tables_dir), folder)
    return dashboard_views(store)["profile"]


# ----------------------------------------------------------------------------
# The same results in DuckDB SQL.

_LABEL_SPECS = "VALUES ('3h', 1800, 10800), ('7d', 3600, 604800), ('3w', 21600, 1814400), ('3mo', 86400, 7776000)"

_RECENT_USERS_SQL = """
SELECT user_id FROM (
    SELECT user_id, max(event_time) AS last_seen FROM (
        SELECT send_id AS user_id, event_time FROM transfer_history
        UNION ALL SELECT receive_id, event_time FROM transfer_history
    ) GROUP BY user_id
) ORDER BY last_seen DESC NULLS LAST, user_id LIMIT 20
"""

_ALL_USERS_SQL = "SELECT send_id AS user_id FROM transfer_history UNION SELECT receive_id FROM transfer_history"

_LIFETIME_CELLS_SQL = """
SELECT 'lifetime' AS label, user_id, direction, count(*) AS n, sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
       count(DISTINCT counterparty_id) AS d
FROM legs GROUP BY ALL
"""

_LATEST_CELLS_SQL = f"""
SELECT t.label, t.user_id, t.direction, count(*) AS n, sum(CAST(round(t.amount * 100) AS BIGINT)) AS cents,
       count(DISTINCT t.counterparty_id) AS d
FROM (SELECT s.label, l.*, CAST(floor(epoch(l.event_time) / s.slide) AS BIGINT) AS pane
      FROM legs l, ({_LABEL_SPECS}) s(label, slide, length) WHERE l.event_time IS NOT NULL) t
JOIN (SELECT s.label, l.user_id, l.direction, max(CAST(floor(epoch(l.event_time) / s.slide) AS BIGINT)) AS pane
      FROM legs l, ({_LABEL_SPECS}) s(label, slide, length) WHERE l.event_time IS NOT NULL GROUP BY ALL) m
  USING (label, user_id, direction, pane)
GROUP BY ALL
"""

_TRAILING_CELLS_SQL = """
SELECT h.label, l.user_id, l.direction, count(*) AS n, sum(CAST(round(l.amount * 100) AS BIGINT)) AS cents,
       count(DISTINCT l.counterparty_id) AS d
FROM legs l,
     (VALUES ('3h', 10800), ('7d', 604800), ('3w', 1814400), ('3mo', 7776000)) h(label, seconds),
     (SELECT max(event_time) AS as_of FROM transfer_history) a
WHERE l.event_time <= a.as_of AND epoch(a.as_of) - epoch(l.event_time) < h.seconds
GROUP BY ALL
"""


def _profile_sql(users_sql: str, window_cells_sql: str, zero_fill: bool) -> str:
    def cell(label, direction, field):
        return f"max({field}) FILTER (WHERE label = '{label}' AND direction = '{direction}')"

    def triple(label, direction):
        n, cents, d = cell(label, direction, "n"), cell(label, direction, "cents"), cell(label, direction, "d")
        if zero_fill and label != "lifetime":
            has = f"{cell('lifetime', direction, 'n')} IS NOT NULL"
            n = f"CASE WHEN {has} THEN coalesce({n}, 0) END"
            d = f"CASE WHEN {has} THEN coalesce({d}, 0) END"
            cents = f"CASE WHEN {has} THEN coalesce({cents}, 0) END"
        avg = f"CASE WHEN {n} > 0 THEN sign({cents}) * floor((2 * abs({cents}) + {n}) / (2 * {n})) / 100.0 END"
        return n, avg, d

    cols = ["u.user_id"]
    for direction, other in (("sent", "receivers"), ("received", "senders")):
        n, avg, d = triple("lifetime", direction)
        cols += [f"{n} AS lifetime_{direction}_count", f"{avg} AS lifetime_{direction}_avg", f"{d} AS lifetime_distinct_{other}"]
    for label in WINDOW_SPECS:
        for direction in ("sent", "received"):
            n, avg, d = triple(label, direction)
            cols += [f'{avg} AS "{label}_{direction}_avg"', f'{n} AS "{label}_{direction}_count"',
                     f'{d} AS "{label}_{direction}_distinct"']
    select = ",\n       ".join(cols)
    return f"""
WITH {METRIC_LEGS_CTE},
users AS ({users_sql}),
cells AS ({_LIFETIME_CELLS_SQL} UNION ALL {window_cells_sql})
SELECT {select}
FROM users u LEFT JOIN cells c ON c.user_id = u.user_id
GROUP BY u.user_id
"""


USER_PROFILE_SQL = _profile_sql(_RECENT_USERS_SQL, _LATEST_CELLS_SQL, zero_fill=False)
USER_PROFILE_ALL_USERS_SQL = _profile_sql(_ALL_USERS_SQL, _LATEST_CELLS_SQL, zero_fill=False)
USER_PROFILE_TRAILING_SQL = _profile_sql(_RECENT_USERS_SQL, _TRAILING_CELLS_SQL, zero_fill=True)


def _window_panel_sql() -> str:
    parts = []
    for label, spec in WINDOW_SPECS.items():
        n = spec.length // spec.slide
        parts.append(f"""
SELECT * FROM (
    SELECT '{label}' AS label, user_id, direction, avg(amount) AS avg_amount, count(*) AS tx_count,
           sum(amount) AS total_amount, count(DISTINCT counterparty_id) AS distinct_counterparties,
           to_timestamp(w * {spec.slide}) AS window_start, to_timestamp(w * {spec.slide} + {spec.length}) AS window_end
    FROM (SELECT l.*, CAST(floor(epoch(event_time) / {spec.slide}) AS BIGINT) - r.i AS w
          FROM legs l, range(0, {n}) r(i)
          WHERE event_time IS NOT NULL AND user_id IN (SELECT user_id FROM users))
    GROUP BY user_id, direction, w
    ORDER BY window_end DESC, user_id, direction, window_start
    LIMIT 20
)""")
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH {METRIC_LEGS_CTE},
users AS ({_RECENT_USERS_SQL})
{union}
"""


WINDOW_PANEL_SQL = _window_panel_sql()
