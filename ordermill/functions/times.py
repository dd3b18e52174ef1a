"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert these timestamps through the
session time zone, shifting times that fall in a daylight-saving gap. These expressions avoid that.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Two-digit date format per grain. Counts span longer periods, e.g. "month" combines all years.
PERIOD_PATTERNS = {"day": "dd", "month": "MM", "year": "yy"}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal that supports Parquet predicate pushdown."""
    return timestamp_literal(datetime.combine(day, time.min))


def is_on_or_before(timestamp: Column | str, day: date) -> Column:
    """Check whether a timestamp falls on or before ``day``."""
    return _to_column(timestamp) < start_of_day(day + timedelta(days=1))


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(day_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    return F.date_format(day_of(timestamp), "yyyy-MM")


def period_label(timestamp: Column | str, grain: str) -> Column:
    """Format a timestamp as a two-digit day of the month, month or year."""
    if grain not in PERIOD_PATTERNS:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(PERIOD_PATTERNS)}"
        )
    return F.date_format(day_of(timestamp), PERIOD_PATTERNS[grain])


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    """Add fractional hours, rounded to the nearest second with ties away from zero."""
    # Counting half seconds matches ``F.round`` but avoids its conversion to a decimal string.
    half_seconds = (hours * 7200).cast("long")
    return F.timestamp_add(
        "SECOND", half_seconds - (half_seconds / 2).cast("long"), timestamp
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``; null if either is null or ``end < start``."""
    start, end = _to_column(start), _to_column(end)
    return F.when(end >= start, (end - start).cast("long"))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    seconds = (_to_column(timestamp) - start_of_day(date.min)).cast("long")
    return F.floor(seconds / width.total_seconds())


def build_date_spine(
    spark: SparkSession, start: date, end: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive; empty if ``start > end``."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column_name)
    )
