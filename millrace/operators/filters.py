"""Row filters. Each documents its null handling, because a plain ``!=`` would silently drop nulls."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.temporal import minus_days
from millrace.functions.text import UNASSIGNED, contains, is_assigned

SPIKE_FACTOR = 10
LOOKBACK_DAYS = 210


def lacks_sentinel(*columns: str, sentinel: str = UNASSIGNED) -> Column:
    return reduce(and_, (~col(name).eqNullSafe(sentinel) for name in columns))


def drop_sentinel(
    df: DataFrame, *columns: str, sentinel: str = UNASSIGNED
) -> DataFrame:
    """Drop rows where any of ``columns`` equals ``sentinel``. Nulls are kept."""
    return df.filter(lacks_sentinel(*columns, sentinel=sentinel))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def filter_assigned(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with an assigned value in all of ``columns``. Nulls are dropped."""
    return df.filter(reduce(and_, map(is_assigned, columns)))


def exclude_substring(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Drop rows whose ``column`` contains ``substring`` (case-sensitive). Nulls are kept."""
    return df.filter(~contains(column, substring))


def is_nonzero(column: str) -> Column:
    """Return a predicate that is true for nonzero or null values."""
    return ~col(column).eqNullSafe(0)


def filter_spikes(
    df: DataFrame, column: str, baseline_col: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Keep rows whose value is below ``factor`` times their baseline. Rows with a null baseline are dropped."""
    return df.filter(col(column) < col(baseline_col) * factor)


def latest(df: DataFrame, timestamp_col: str) -> Column:
    """Return the maximum timestamp in ``df`` as a literal, so that filters on it can skip files.

    The value is collected as a string to avoid time zone conversion.
    """
    return lit(df.agg(F.max(timestamp_col).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )


def is_recent(df: DataFrame, timestamp_col: str, days: int = LOOKBACK_DAYS) -> Column:
    """Return a predicate for rows strictly within ``days`` of the latest timestamp in ``df``, not the current date."""
    return col(timestamp_col) > minus_days(latest(df, timestamp_col), days)


def filter_trailing_days(
    df: DataFrame, timestamp_col: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows from the last ``days`` of the data. Null timestamps are dropped."""
    return df.filter(is_recent(df, timestamp_col, days))
