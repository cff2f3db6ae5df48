"""Lookup joins.

A join input is broadcast only if its measured size is within the threshold, and shuffled otherwise.
For a large left side with hot keys, see `millrace.operators.skew.salted_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    lit,
    octet_length,
    struct,
    to_json,
)

from millrace.operators.skew import HotKeys, salted_join
from millrace.scratch import save_and_count

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    saved, size_bytes = save_and_count(
        df, octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)
    )
    return broadcast(saved) if size_bytes <= max_bytes else saved


def distinct_keys(keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Deduplicate ``keys`` and add a broadcast hint if the result is small.

    This lets a large history table be filtered by a delivery's keys during the scan. Without the hint,
    Spark would only learn their size after it had started shuffling the history.
    """
    return broadcast_if_small(keys.distinct(), max_bytes)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on all common column names, using null-safe equality."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError(
            f"No shared column to join on: {left.columns} and {right.columns}"
        )
    return join_null_safe(left, right, join_keys)


def require(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Fail the job if any row violates ``condition``. The check is a filter so the optimizer cannot prune it."""
    return df.filter(assert_true(condition, message).isNull())


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` unchanged, failing the job on a duplicate key."""
    first_values = [first(name).alias(name) for name in df.columns if name not in keys]
    counted = df.groupBy(*keys).agg(count("*").alias("_rows"), *first_values)
    message = concat(lit("Key is not unique: "), to_json(struct(*keys)))
    return require(counted, col("_rows") == 1, message).select(*df.columns)


def join_one_to_one(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join, failing if either side has duplicate join keys."""
    return join_null_safe(require_unique(left, on), require_unique(right, on), on)


def exclude_listed(
    df: DataFrame, key: str, *exclusions: DataFrame, unique: bool = False
) -> DataFrame:
    """Drop rows whose ``key`` appears in any of the single-column ``exclusions``. Null keys are kept.

    Hot keys are salted. Set ``unique`` if ``key`` is unique in ``df`` to skip hot key detection.
    """
    excluded_keys = exclusions[0].toDF(key)
    for exclusion in exclusions[1:]:
        excluded_keys = excluded_keys.union(exclusion)
    return salted_join(
        df, excluded_keys, [key], "left_anti", HotKeys([key]) if unique else None
    ).select(*df.columns)


def override_by_key(
    df: DataFrame, overrides: DataFrame, key: str, column: str
) -> DataFrame:
    """Update ``column`` from ``overrides``, which must have at most one row per key. No rows are inserted."""
    updates = overrides.select(key, col(column).alias("_override"))
    return (
        df.join(updates, key, "left")
        .withColumn(column, coalesce("_override", column))
        .select(*df.columns)
    )
