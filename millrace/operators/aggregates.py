"""Grouped aggregations that follow the published tables' conventions, and deduplication by key.

All use partial aggregation before the shuffle, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, max_by, min_by, struct

from millrace.functions import ColumnOrName
from millrace.functions.numeric import total
from millrace.operators.filters import filter_not_null
from millrace.operators.skew import salted_join


def group_sum(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum ``column`` per group, returning 0 for all-null groups. Rows with a null key are dropped."""
    return filter_not_null(df, *keys).groupBy(*keys).agg(total(column).alias(column))


def group_mean(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Compute unweighted means per group. Rows with a null key and all-null groups are dropped."""
    means = (
        filter_not_null(df, *keys)
        .groupBy(*keys)
        .agg(*(avg(name).alias(name) for name in columns))
    )
    return means.dropna(how="all", subset=list(columns))


def group_time_span(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return ``first_ts`` and ``last_ts`` per group. Rows with a null key or timestamp are dropped."""
    non_null = filter_not_null(df, *keys, timestamp_col)
    return non_null.groupBy(*keys).agg(
        F.min(timestamp_col).alias("first_ts"), F.max(timestamp_col).alias("last_ts")
    )


def join_mean_with_fallback(
    df: DataFrame, other: DataFrame, key: str, value_col: str, fallback_col: str
) -> DataFrame:
    """Join the per-key mean of ``value_col`` in ``other``, using the row's ``fallback_col`` if there is none."""
    joined = salted_join(df, group_mean(other, [key], value_col), [key], "left")
    return joined.select(
        *df.columns, coalesce(value_col, fallback_col).alias(value_col)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null is treated as a regular key value."""
    return _deduplicate(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Null is treated as a regular key value."""
    return _deduplicate(df, keys, order_by, max_by)


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], agg_func
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
