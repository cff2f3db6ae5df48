"""Time series operators at period, quarter and day grain.

Window partitions hold one row per period or day for each key, so their size is bounded regardless of table size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from millrace.functions.fiscal import (
    PERIOD_KEY,
    is_period_key,
    parse_fiscal_short,
    period_sort_key,
    quarter_label,
)
from millrace.operators.columns import with_columns_evaluated_once

# A DataFrame with a period_key column, or the period keys themselves if already known.
Periods = DataFrame | Iterable[str]


def list_periods(df: DataFrame) -> DataFrame:
    """Return the distinct valid period keys in ``df``, with ``period_rank`` starting from the oldest.

    Keys have six digits, which bounds their cardinality and makes the result safe to broadcast.
    """
    keys = df.select("period_key").distinct().filter(is_period_key())
    return keys.withColumn(
        "period_rank", row_number().over(Window.orderBy(period_sort_key()))
    )


def period_names(names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are valid period keys (PPYYYY), oldest first."""
    return sorted(
        (name for name in names if re.fullmatch(PERIOD_KEY, name)),
        key=lambda key: (key[2:], key[:2]),
    )


def pick_periods(listed_in: Periods, count: int, newest: bool = True) -> list[str]:
    """Return the ``count`` newest period keys (newest first) or oldest period keys (oldest first)."""
    if isinstance(listed_in, DataFrame):
        listed_in = [
            key
            for (key,) in listed_in.select("period_key")
            .distinct()
            .filter(is_period_key())
            .collect()
        ]
    return period_names(listed_in)[:: -1 if newest else 1][:count]


def take_periods(
    df: DataFrame, count: int, newest: bool = True, listed_in: Periods | None = None
) -> DataFrame:
    """Filter to the ``count`` newest or oldest periods in ``listed_in``, which defaults to ``df``.

    The keys are applied as a literal filter, so the scan skips files from other periods.
    """
    return df.filter(
        col("period_key").isin(
            pick_periods(df if listed_in is None else listed_in, count, newest)
        )
    )


def with_quarter_label(df: DataFrame) -> DataFrame:
    """Add a ``quarter_label`` column derived from ``fiscal_period``."""
    year, month = parse_fiscal_short("fiscal_period")
    parsed = with_columns_evaluated_once(df, _year=year, _month=month)
    return parsed.withColumn("quarter_label", quarter_label("_year", "_month")).drop(
        "_year", "_month"
    )


def with_calendar_order(df: DataFrame, quarter_calendar: DataFrame) -> DataFrame:
    """Add a ``calendar_order`` sort key that orders each ``quarter_label`` by its earliest calendar month.

    Null years and months sort last, as do labels missing from the calendar. Ties are broken by label.
    """

    def build_nulls_last_key(year: Column, month: Column) -> list[Column]:
        return [
            year.isNull().alias("no_year"),
            year.alias("year"),
            month.isNull().alias("no_month"),
            month.alias("month"),
        ]

    earliest_month = F.min(
        struct(*build_nulls_last_key(col("cal_year"), col("cal_month")))
    )
    quarter_starts = quarter_calendar.groupBy("quarter_label").agg(
        earliest_month.alias("_start")
    )
    sort_key = struct(
        *build_nulls_last_key(col("_start.year"), col("_start.month")), "quarter_label"
    )
    return (
        df.join(quarter_starts, "quarter_label", "left")
        .withColumn("calendar_order", sort_key)
        .drop("_start")
    )


def circular_lag(column: str, window: WindowSpec) -> Column:
    """Lag ``column`` by one row, wrapping around so that the first row gets the last row's value."""
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return when(row_number().over(window) == 1, last(column).over(unbounded)).otherwise(
        lag(column).over(window)
    )


def fill_days(daily: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Fill date gaps between each key's first and last date, with 0 in all other columns."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = daily.withColumn("_until", coalesce(date_sub(next_date, 1), date_col))
    exploded = spans.withColumn(
        "_day", explode(sequence(lit(0), datediff("_until", date_col)))
    )
    measures = [name for name in daily.columns if name not in (*keys, date_col)]
    filled_measures = (
        when(col("_day") == 0, col(name)).otherwise(0).alias(name) for name in measures
    )
    return exploded.select(
        *keys, date_add(date_col, "_day").alias(date_col), *filled_measures
    )
