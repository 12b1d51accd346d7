"""The analyst's per-user profile: lifetime metrics beside one window per spec."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions.columns import rounded_mean_from_cents
from txmetrics.functions.schema import HORIZONS, RECEIVED, SENT, WINDOW_SPECS
from txmetrics.operators import windows as win
from txmetrics.operators.trailing import trailing_metrics

LABELS = list(WINDOW_SPECS)
DIRECTIONS = [SENT, RECEIVED]


def profile_columns() -> list[str]:
    cols = [
        "user_id",
        "lifetime_sent_count",
        "lifetime_sent_avg",
        "lifetime_distinct_receivers",
        "lifetime_received_count",
        "lifetime_received_avg",
        "lifetime_distinct_senders",
    ]
    for label in LABELS:
        for direction in DIRECTIONS:
            cols += [f"{label}_{direction}_avg", f"{label}_{direction}_count", f"{label}_{direction}_distinct"]
    return cols


def lifetime_cells(legs: DataFrame) -> DataFrame:
    """``(label='lifetime', user_id, direction, n, cents, distinct)`` per key."""
    return legs.groupBy("user_id", "direction").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_cents").alias("cents"),
        F.count_distinct("counterparty_id").alias("distinct"),
    ).select(F.lit("lifetime").alias("label"), "user_id", "direction", "n", "cents", "distinct")


def latest_window_cells(legs: DataFrame) -> DataFrame:
    """The latest window of each spec as profile cells, all four specs from one pane table."""
    base_slide = WINDOW_SPECS["3h"].slide
    base = win.counterparty_panes(legs, base_slide)
    cells = None
    for spec in WINDOW_SPECS.values():
        latest = win.latest_windows(win.coarsen_panes(base, base_slide, spec.slide), spec)
        part = latest.select(
            "label",
            "user_id",
            "direction",
            F.col("tx_count").alias("n"),
            F.rint(F.col("total_amount") * 100).cast("long").alias("cents"),
            F.col("distinct_counterparties").alias("distinct"),
        )
        cells = part if cells is None else cells.unionByName(part)
    return cells


def trailing_cells(legs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """True trailing horizons as profile cells; keys with no leg in 3 months give none."""
    metrics = trailing_metrics(legs, as_of, HORIZONS, with_cents=True)
    parts = []
    for label in HORIZONS:
        parts.append(
            metrics.select(
                F.lit(label).alias("label"),
                "user_id",
                "direction",
                F.col(f"count_{label}").alias("n"),
                F.col(f"cents_{label}").alias("cents"),
                F.col(f"distinct_{label}").alias("distinct"),
            )
        )
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    return cells


def pivot_profile(users: DataFrame, cells: DataFrame, zero_fill: bool = False) -> DataFrame:
    """One wide row per user from long ``(label, user_id, direction, n, cents, distinct)`` cells.

    The pivot is one aggregation keyed by user with a conditional aggregate
    per output column, so it needs no join per label.  With ``zero_fill``, a
    user who has any leg in a direction gets 0 instead of NULL for counts of
    that direction's labels (trailing horizons with no leg).
    """

    def pick(label: str, direction: str, field: str):
        hit = (F.col("label") == label) & (F.col("direction") == direction)
        return F.max(F.when(hit, F.col(field))).alias(f"_{label}_{direction}_{field}")

    aggs = []
    for label in ["lifetime"] + LABELS:
        for direction in DIRECTIONS:
            aggs += [pick(label, direction, f) for f in ("n", "cents", "distinct")]
    wide = cells.groupBy("user_id").agg(*aggs)
    out = users.select("user_id").join(wide, "user_id", "left")

    def triple(label: str, direction: str):
        n = F.col(f"_{label}_{direction}_n")
        cents = F.col(f"_{label}_{direction}_cents")
        distinct = F.col(f"_{label}_{direction}_distinct")
        if zero_fill and label != "lifetime":
            has_any = F.col(f"_lifetime_{direction}_n").isNotNull()
            n = F.when(has_any, F.coalesce(n, F.lit(0)))
            distinct = F.when(has_any, F.coalesce(distinct, F.lit(0)))
            cents = F.when(has_any, F.coalesce(cents, F.lit(0)))
        return n.cast("long"), rounded_mean_from_cents(cents, n), distinct.cast("long")

    cols = [F.col("user_id")]
    for direction, other in ((SENT, "receivers"), (RECEIVED, "senders")):
        n, avg, distinct = triple("lifetime", direction)
        cols += [
            n.alias(f"lifetime_{direction}_count"),
            avg.alias(f"lifetime_{direction}_avg"),
            distinct.alias(f"lifetime_distinct_{other}"),
        ]
    for label in LABELS:
        for direction in DIRECTIONS:
            n, avg, distinct = triple(label, direction)
            cols += [
                avg.alias(f"{label}_{direction}_avg"),
                n.alias(f"{label}_{direction}_count"),
                distinct.alias(f"{label}_{direction}_distinct"),
            ]
    return out.select(*cols).select(*profile_columns())
