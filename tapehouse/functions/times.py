"""Date and time arithmetic in exchange-local time (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and
give incorrect results around DST transitions. These helpers are independent of the time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.functions import ColumnOrName, as_column, integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNKNOWN_MONTH = "unknown"

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def within_days(time: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls within an inclusive date range.

    Valid timestamps sort lexicographically, so this also works on unparsed strings, where it
    allows predicate pushdown.
    """
    time = as_column(time)
    if end_date == date.max:
        return time >= str(start_date)
    return (time >= str(start_date)) & (time < str(end_date + timedelta(days=1)))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_seconds_since_origin(time: ColumnOrName) -> Column:
    """Return whole seconds since a fixed midnight that precedes every parseable timestamp."""
    return (as_column(time) - F.expr(_ORIGIN)).cast("bigint")


def from_seconds_since_origin(seconds: ColumnOrName) -> Column:
    """Convert the result of `to_seconds_since_origin` back to a timestamp."""
    return F.timestamp_add("SECOND", as_column(seconds), F.expr(_ORIGIN))


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), as_column(time))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the hour, preserving nulls."""
    return from_seconds_since_origin(
        integer_divide(to_seconds_since_origin(time), HOUR) * HOUR
    )


def time_bucket(time: ColumnOrName, seconds: int = HOUR) -> Column:
    """Return the start of the tumbling window containing ``time``, for use as a grouping key.

    Much cheaper than `hour_start`, but drops rows with a null timestamp.
    """
    return F.window(time, f"{seconds} seconds")["start"]


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(day_of(time), "month")


def time_label(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(as_column(time).cast("string"), 1, 19)


def day_label(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-dd``."""
    return day_of(time).cast("string")


def month_label(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM`` (``unknown`` if null), so every row has a month partition."""
    return F.coalesce(F.substring(day_label(time), 1, 7), F.lit(UNKNOWN_MONTH))


def to_month_labels(labels: Iterable[str]) -> list[str]:
    """Return the sorted, distinct `month_label` values for date or timestamp strings."""
    return sorted({label[:7] for label in labels})


def quarter_label(time: ColumnOrName) -> Column:
    """Format ``time`` as a year and quarter, e.g. ``2024 Q4``."""
    day = day_of(time)
    return F.concat_ws(" Q", F.year(day).cast("string"), F.quarter(day).cast("string"))


def explode_periods(day: ColumnOrName, *grains: str) -> Column:
    """Generate one ``(grain, period_start)`` row per grain for the period containing ``day``."""
    day = as_column(day)
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (day if grain == "day" else F.trunc(day, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
