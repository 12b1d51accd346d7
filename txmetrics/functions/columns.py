"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Text layout of a wire-message date: ISO-8601 in UTC with a literal Z.
WIRE_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def cents(c: str | Column) -> Column:
    """Amount in integer cents.

    Amounts carry at most two decimals, so ``amount * 100`` lies within
    rounding noise of an integer; summing cents keeps totals exact and
    independent of the order in which rows meet.
    """
    return F.rint(col(c) * 100).cast("long")


def from_cents(c: str | Column) -> Column:
    return col(c).cast("double") / 100.0


def mean_from_cents(total_cents: str | Column, n: str | Column) -> Column:
    return F.when(col(n) > 0, col(total_cents).cast("double") / col(n) / 100.0)


def rounded_mean_from_cents(total_cents: str | Column, n: str | Column) -> Column:
    """Mean in currency units rounded half away from zero to whole cents.

    Computed with integer arithmetic on the exact cent total, so a mean that
    lies exactly half-way between two cents always rounds outwards.
    """
    s, n = col(total_cents), col(n)
    # |s| / n + 1/2 is never closer to an integer than 1 / (2n) unless it is
    # one, so the floating division cannot tip the floor the wrong way.
    rounded = F.floor((F.abs(s) * 2 + n) / (n * 2)).cast("long")
    return F.when(n > 0, F.signum(s) * rounded / 100.0)


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def slide_index(ts: str | Column, slide_seconds: int) -> Column:
    """Index of the epoch-aligned slide (pane) that holds the instant."""
    return F.floor(epoch_micros(ts) / F.lit(slide_seconds * MICROS_PER_SECOND)).cast("long")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day in UTC, whatever the session time zone."""
    secs = F.floor(epoch_micros(ts) / F.lit(MICROS_PER_SECOND))
    return F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    days = F.floor(epoch_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    hours = F.floor(epoch_micros(ts) / F.lit(3600 * MICROS_PER_SECOND))
    return F.timestamp_seconds(hours * 3600)


def format_utc(ts: str | Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    wall_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz"))
    return F.date_format(wall_utc, WIRE_DATE_FORMAT)


def parse_event_time(date: str | Column) -> Column:
    """Event time from the message's ``date`` text, NULL when unparsable.

    Accepts only a full ISO-8601 date and time with ``Z`` or a ``±hh:mm``
    offset and converts to UTC.  A time without a date would otherwise get
    the day on which the job runs.
    """
    full = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"
    return F.when(col(date).rlike(full), F.try_to_timestamp(col(date)))
