"""Sliding-window metrics without per-window expansion of the input.

A window of ``n`` slides holds the legs of ``n`` consecutive slide panes, so
a pane contributes to the ``n`` windows that start at most ``n - 1`` slides
before it.  Instead of copying each leg into its ``n`` windows (168 copies
for the 7-day spec), the operators below

1. aggregate legs into panes keyed by ``(user, direction, counterparty,
   slide)``, a map-side-combined aggregation that is safe for hub accounts;
2. turn every pane into a ``+`` event where its first window starts and a
   ``-`` event after its last one, for counts and cent totals;
3. merge each counterparty's panes into *islands* of windows that contain it
   (two panes at most ``n`` slides apart share windows) and emit ``+1`` /
   ``-1`` events at island edges, which makes distinct counts exact;
4. take running sums of the events per user and direction, ordered by
   window index; between two events the metrics are constant, so each
   segment is expanded only at the very end, into exactly the output rows.

Every shuffle carries data proportional to the input panes.  The per-key
window functions are bounded by the time span in slides, not by the number
of legs, so a hub account cannot grow them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.functions.columns import from_cents, mean_from_cents, slide_index
from txmetrics.functions.schema import WINDOW_METRIC_COLUMNS, WindowSpec

KEY = ["user_id", "direction"]
#: Columns of a stored run of windows with identical metrics; :func:`expand_segments` gives the windows.
RUN_COLUMNS = [*KEY, "first_window", "last_window", "tx_count", "total_cents", "distinct_counterparties"]


def counterparty_panes(legs: DataFrame, slide_seconds: int) -> DataFrame:
    """``(user_id, direction, counterparty_id, pane, tx_count, total_cents)`` for timed legs."""
    return (
        legs.where(F.col("event_time").isNotNull())
        .withColumn("pane", slide_index("event_time", slide_seconds))
        .groupBy("user_id", "direction", "counterparty_id", "pane")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_cents").alias("total_cents"))
    )


def coarsen_panes(panes: DataFrame, fine_seconds: int, coarse_seconds: int) -> DataFrame:
    """Merge fine panes into coarser epoch-aligned ones (``coarse`` a multiple of ``fine``)."""
    if coarse_seconds == fine_seconds:
        return panes
    factor = coarse_seconds // fine_seconds
    return (
        panes.withColumn("pane", F.floor(F.col("pane") / factor).cast("long"))
        .groupBy("user_id", "direction", "counterparty_id", "pane")
        .agg(F.sum("tx_count").alias("tx_count"), F.sum("total_cents").alias("total_cents"))
    )


def counterparty_islands(panes: DataFrame, n: int) -> DataFrame:
    """Maximal runs of windows that contain each counterparty.

    Returns ``(user_id, direction, counterparty_id, first_window, last_window)``
    in window indices (a window's index is its start slide).
    """
    order = Window.partitionBy("user_id", "direction", "counterparty_id").orderBy("pane")
    gap = F.col("pane") - F.lag("pane").over(order)
    starts = panes.select(
        "user_id",
        "direction",
        "counterparty_id",
        "pane",
        F.when(gap.isNull() | (gap > n), 1).otherwise(0).alias("is_start"),
    )
    numbered = starts.withColumn(
        "island", F.sum("is_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("user_id", "direction", "counterparty_id", "island").agg(
        (F.min("pane") - (n - 1)).alias("first_window"),
        F.max("pane").alias("last_window"),
    )


def window_segments(panes: DataFrame, n: int, keep_empty: bool = False, key: list[str] = KEY, weight: str | None = None,
                    others: tuple[str, ...] = ()) -> DataFrame:
    """Runs of consecutive windows with identical metrics.

    Returns ``(*key, first_window, last_window, tx_count,
    total_cents, distinct_counterparties)``.  Only non-empty runs unless
    ``keep_empty``; an empty run always follows a non-empty one, and the
    key's final empty run has no ``last_window``.  A counterparty counts as 1
    or as what its column ``weight`` says.  The columns ``others`` of the panes
    are summed for each window as well.
    """
    # One pass over each counterparty's panes tells which of them open or
    # close an island of windows containing the counterparty.  Several rows of
    # one pane count as one here, so stored finer panes need no merging first.
    order = Window.partitionBy(*key, "counterparty_id").orderBy("pane")
    gap_before = F.col("pane") - F.lag("pane").over(order)
    gap_after = F.lead("pane").over(order) - F.col("pane")
    one = F.lit(1) if weight is None else F.col(weight)
    opens = F.when(gap_before.isNull() | (gap_before > n), one).otherwise(0).cast("long")
    closes = F.when(gap_after.isNull() | (gap_after > n), one).otherwise(0).cast("long")
    marked = panes.select(*key, "pane", "tx_count", "total_cents", opens.alias("opens"), closes.alias("closes"), *others)
    moved = marked.groupBy(*key, "pane").agg(*[F.sum(c).alias(c) for c in ("tx_count", "total_cents", "opens", "closes", *others)])
    # A pane's count and cents enter at its first window and leave after its
    # last.  It becomes these two events only where its key's panes have met,
    # so that half as many rows are shuffled.
    events = moved.repartition(*key).select(
        *key,
        F.inline(
            F.array(
                F.struct(
                    (F.col("pane") - (n - 1)).alias("idx"),
                    F.col("tx_count").alias("dc"),
                    F.col("total_cents").alias("ds"),
                    F.col("opens").alias("dd"),
                    *others,
                ),
                F.struct(
                    (F.col("pane") + 1).alias("idx"),
                    (-F.col("tx_count")).alias("dc"),
                    (-F.col("total_cents")).alias("ds"),
                    (-F.col("closes")).alias("dd"),
                    *[(-F.col(c)).alias(c) for c in others],
                ),
            )
        ),
    )
    order = Window.partitionBy(*key).orderBy("idx")
    running = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    segments = events.select(
        *key,
        F.col("idx").alias("first_window"),
        (F.lead("idx").over(order) - 1).alias("last_window"),
        F.sum("dc").over(running).alias("tx_count"),
        F.sum("ds").over(running).alias("total_cents"),
        F.sum("dd").over(running).alias("distinct_counterparties"),
        *[F.sum(c).over(running).alias(c) for c in others],
    )
    # Where one pane enters as another leaves, both events have the sums after
    # the two, and only the second one knows where the next run begins.
    segments = segments.where(F.col("last_window").isNull() | (F.col("last_window") >= F.col("first_window")))
    return segments if keep_empty else segments.where(F.col("tx_count") > 0)


def expand_segments(segments: DataFrame, spec: WindowSpec, *others: str) -> DataFrame:
    """One row per window of each segment, with the output columns and the ``others`` of the segment."""
    idx = F.explode(F.sequence(F.col("first_window"), F.col("last_window")))
    rows = segments.select("*", idx.alias("w"))
    return rows.select(
        "user_id",
        "direction",
        mean_from_cents("total_cents", "tx_count").alias("avg_amount"),
        F.col("tx_count").cast("long").alias("tx_count"),
        from_cents("total_cents").alias("total_amount"),
        F.col("distinct_counterparties").cast("long").alias("distinct_counterparties"),
        F.timestamp_seconds(F.col("w") * spec.slide).alias("window_start"),
        F.timestamp_seconds(F.col("w") * spec.slide + spec.length).alias("window_end"),
        *others,
    ).select(*WINDOW_METRIC_COLUMNS, *others)


def sliding_metrics(legs: DataFrame, spec: WindowSpec) -> DataFrame:
    """Count, total, mean and exact distinct counterparties of every non-empty window.

    ``legs`` are metric legs (``user_id, direction, counterparty_id,
    event_time, amount_cents``); legs without a time are in no window.
    Windows are half-open and aligned to the Unix epoch, as Spark's
    ``window()`` aligns them.
    """
    panes = counterparty_panes(legs, spec.slide)
    return expand_segments(window_segments(panes, spec.panes), spec)


def _at_slide(panes: DataFrame, pane_seconds: int, spec: WindowSpec) -> DataFrame:
    """Finer panes numbered by the spec's slides; those of one slide stay apart."""
    return panes.withColumn("pane", F.floor(F.col("pane") / (spec.slide // pane_seconds)).cast("long"))


def runs_from_panes(panes: DataFrame, pane_seconds: int, spec: WindowSpec) -> DataFrame:
    """The windows of :func:`sliding_metrics` as runs, starting from stored finer panes.

    A transfer lies in up to 168 windows but begins and ends at most two runs,
    so this is the form in which windows are stored.
    """
    return window_segments(_at_slide(panes, pane_seconds, spec), spec.panes).select(*RUN_COLUMNS)


def changed_runs(new: DataFrame, old: DataFrame, pane_seconds: int, spec: WindowSpec) -> DataFrame:
    """Every window that holds a pane of ``new``, as runs, with its metrics over both pane tables.

    Only panes that share a window with a new one are looked at, so the work
    follows the number of new panes and not the length of the history.
    ``new`` and ``old`` hold panes of ``pane_seconds``.
    """
    new, n = _at_slide(new, pane_seconds, spec), spec.panes
    order = Window.partitionBy(*KEY).orderBy("pane")
    moved = new.select(*KEY, "pane").distinct()
    apart = moved.withColumn("_begins", F.when(F.col("pane") - F.lag("pane").over(order) <= n, 0).otherwise(1))
    runs = apart.withColumn("_run", F.sum("_begins").over(order)).groupBy(*KEY, "_run").agg((F.min("pane") - (n - 1)).alias("first"), F.max("pane").alias("last"))

    panes = _at_slide(old, pane_seconds, spec).unionByName(new).join(runs.drop("_run"), KEY).where(F.col("pane").between(F.col("first"), F.col("last") + (n - 1)))
    key = [*KEY, "first", "last"]
    segments = window_segments(panes, n, key=key)
    clipped = segments.withColumn("first_window", F.greatest("first_window", "first")).withColumn("last_window", F.least("last_window", "last"))
    return clipped.where("first_window <= last_window").select(*RUN_COLUMNS)


def latest_windows(panes: DataFrame, spec: WindowSpec) -> DataFrame:
    """The non-empty window with the greatest end, per user and direction.

    That window starts at the slide of the key's last leg, so it holds just
    that slide's legs; no window needs to be materialised.  ``panes`` must be
    at the spec's slide.  Built from aggregates only (``max_by``), so it has
    no per-key sort.
    """
    per_pane = panes.groupBy(*KEY, "pane").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_cents").alias("total_cents"),
        F.count(F.lit(1)).alias("distinct_counterparties"),
    )
    last = per_pane.groupBy(*KEY).agg(
        F.max_by(
            F.struct("pane", "tx_count", "total_cents", "distinct_counterparties"), F.col("pane")
        ).alias("w")
    )
    return last.select(
        F.lit(spec.label).alias("label"),
        "user_id",
        "direction",
        mean_from_cents("w.total_cents", "w.tx_count").alias("avg_amount"),
        F.col("w.tx_count").cast("long").alias("tx_count"),
        from_cents("w.total_cents").alias("total_amount"),
        F.col("w.distinct_counterparties").cast("long").alias("distinct_counterparties"),
        F.timestamp_seconds(F.col("w.pane") * spec.slide).alias("window_start"),
        F.timestamp_seconds(F.col("w.pane") * spec.slide + spec.length).alias("window_end"),
    )


def counterparty_deltas(legs: DataFrame, spec: WindowSpec) -> DataFrame:
    """Counterparties gained and lost between each window and the one a slide earlier.

    A counterparty enters the set at the first window of one of its islands
    and leaves it one window after the island's last, so the deltas are the
    island edges.  Rows cover every window whose set, or whose predecessor's
    set, is non-empty; a window with an unchanged set has two empty arrays.
    """
    panes = counterparty_panes(legs, spec.slide)
    islands = counterparty_islands(panes, spec.panes)
    edges = islands.select(
        *KEY,
        F.inline(
            F.array(
                F.struct(
                    F.col("first_window").alias("w"),
                    F.col("counterparty_id").alias("gained_id"),
                    F.lit(None).cast("string").alias("lost_id"),
                ),
                F.struct(
                    (F.col("last_window") + 1).alias("w"),
                    F.lit(None).cast("string").alias("gained_id"),
                    F.col("counterparty_id").alias("lost_id"),
                ),
            )
        ),
    )
    changes = edges.groupBy(*KEY, "w").agg(
        F.array_sort(F.collect_list("gained_id")).alias("gained"),
        F.array_sort(F.collect_list("lost_id")).alias("lost"),
    )
    segments = window_segments(panes, spec.panes, keep_empty=True)
    # Every window of a non-empty run, plus the first window after each run,
    # whose own set is empty but whose predecessor's is not.
    last = F.when(F.col("tx_count") > 0, F.col("last_window")).otherwise(F.col("first_window"))
    rows = segments.select(*KEY, F.explode(F.sequence(F.col("first_window"), last)).alias("w"))
    empty = F.array().cast("array<string>")
    return rows.join(changes, [*KEY, "w"], "left").select(
        *KEY,
        F.timestamp_seconds(F.col("w") * spec.slide).alias("window_start"),
        F.coalesce("gained", empty).alias("gained"),
        F.coalesce("lost", empty).alias("lost"),
    )
