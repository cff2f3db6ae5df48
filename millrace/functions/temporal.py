"""Parsing and arithmetic for ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    from_csv,
    greatest,
    lit,
    make_dt_interval,
    trunc,
)

from millrace.functions import ColumnOrName, column

SECONDS_PER_HOUR = 3600


def parse_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``, or null if invalid. Formats other than ISO 8601 require ``pattern``."""
    if pattern is None:
        return column(text).try_cast("timestamp_ntz")
    # Use the CSV parser because it neither raises on malformed input nor applies the session time zone.
    options = {"timestampNTZFormat": pattern, "sep": "\x1f"}
    return from_csv(text, "value timestamp_ntz", options)["value"]


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, unlike ``datediff``, which counts date boundaries."""
    return extract(lit("DAY"), column(end) - column(start)).cast("bigint")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / SECONDS_PER_HOUR


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the work duration in elapsed days, with a minimum of 1."""
    return greatest(elapsed_days(start, end), lit(1))


def minus_days(timestamp: ColumnOrName, days: int) -> Column:
    return column(timestamp) - make_dt_interval(lit(days))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(column(timestamp).cast("date"), "month")
