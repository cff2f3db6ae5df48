"""Exact, linearly interpolated quantiles per group, and IQR-based outlier removal.

A regular group is sorted in a single task. A hot group is reduced to its distinct values, which are
ranked across many tasks; only the values at the required ranks reach the final aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    max_by,
    percentile,
    size,
    sort_array,
    when,
)

from millrace.operators.filters import filter_not_null
from millrace.operators.joins import broadcast_if_small
from millrace.operators.ordered import (
    Scan,
    group_total,
    running_sum,
    scan_groups,
    scan_ranges,
)
from millrace.operators.skew import HotKeys, find_hot_keys, salted_join
from millrace.scratch import LayeredScratchTable, save_and_count

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Prevents floating-point error from excluding a value that lies exactly on an IQR fence.
FENCE_TOLERANCE = 1e-9


def quantile_of_sorted(values: Column, p: float) -> Column:
    """Return the ``p`` quantile of a sorted array, or null if the array is empty."""
    position = (size(values) - 1) * p
    low, high = (
        get(values, index.cast("int")) for index in (floor(position), ceil(position))
    )
    return _interpolate(low, high, position)


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group, with a column for each named quantile. Null keys and values are dropped."""
    non_null_df = filter_not_null(df, *keys, column).select(*keys, column)

    def aggregate_regular_groups(regular_df: DataFrame) -> DataFrame:
        # Hot groups are handled separately, so every collected list fits in a single task.
        grouped_df = regular_df.groupBy(*keys).agg(
            sort_array(collect_list(column)).alias("_sorted")
        )
        return grouped_df.select(
            *keys,
            *(
                quantile_of_sorted(col("_sorted"), p).alias(name)
                for name, p in quantiles.items()
            ),
        )

    hot = find_hot_keys(non_null_df, keys) if hot is None else hot
    return hot.route(
        non_null_df,
        aggregate_regular_groups,
        lambda hot_df: _quantiles_by_rank(hot_df, keys, column, quantiles),
    )


def with_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add the group's ``q1`` and ``q3`` to each row. Null keys and values are dropped."""
    non_null_df = filter_not_null(df, *keys, column)

    def add_quartiles_by_window(regular_df: DataFrame) -> DataFrame:
        quartiles = percentile(column, list(QUARTILES.values())).over(
            Window.partitionBy(*keys)
        )
        quartile_columns = {
            name: col("_quartiles")[index] for index, name in enumerate(QUARTILES)
        }
        return (
            regular_df.withColumn("_quartiles", quartiles)
            .withColumns(quartile_columns)
            .drop("_quartiles")
        )

    def add_quartiles_by_join(hot_df: DataFrame) -> DataFrame:
        return hot_df.join(
            broadcast_if_small(_quantiles_by_rank(hot_df, keys, column, QUARTILES)),
            list(keys),
        )

    hot = find_hot_keys(non_null_df, keys) if hot is None else hot
    return hot.route(non_null_df, add_quartiles_by_window, add_quartiles_by_join)


def is_inlier(column: str, width: float = IQR_MULTIPLIER) -> Column:
    """Return whether the value lies within the IQR fences computed from the row's ``q1`` and ``q3``."""
    margin = (col("q3") - col("q1")) * width
    return col(column).between(
        col("q1") - margin - FENCE_TOLERANCE, col("q3") + margin + FENCE_TOLERANCE
    )


def filter_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    width: float = IQR_MULTIPLIER,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Keep the rows within their group's IQR fences, with ``q1`` and ``q3`` computed before filtering."""
    return with_quartiles(df, keys, column, hot).filter(is_inlier(column, width))


def group_robust_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    width: float = IQR_MULTIPLIER,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the mean per group after one pass of outlier removal."""
    inliers_df = filter_iqr_outliers(df.select(*keys, column), keys, column, width, hot)
    return inliers_df.groupBy(*keys).agg(avg(column).alias(column))


def group_converged_mean(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Iteratively remove each group's outliers until none remain. Null keys and values are dropped.

    Returns each group's initial ``size``, the number of values ``kept``, their ``mean``, and the number of
    ``passes`` that removed outliers. The remaining values are always a contiguous range in sort order, so
    they are ranked only once. Each pass narrows the ranges, and only groups that shrank enter the next pass.
    """
    non_null_df = filter_not_null(df, *keys, column)
    pass_results = LayeredScratchTable(df.sparkSession)
    hot = find_hot_keys(non_null_df, keys)
    frequency = col("_copies")
    active_df, row_count = save_and_count(
        scan_groups(
            _value_counts(non_null_df, keys, column),
            keys,
            [column],
            hot,
            **_rank_scans(),
        )
    )
    while row_count or not pass_results.size:
        with_quartiles_df = salted_join(
            active_df,
            _quantiles_from_ranks(active_df, keys, column, QUARTILES),
            keys,
            hot=hot,
        )
        inlier_stats_df = (
            with_quartiles_df.filter(is_inlier(column))
            .groupBy(*keys)
            .agg(
                F.max("_size").alias("size"),
                F.sum(frequency).alias("kept"),
                (F.sum(col(column) * frequency) / F.sum(frequency)).alias("mean"),
                F.min(col("_through") - frequency).alias("_skipped"),
            )
        )
        saved_stats_df, _ = pass_results.add(inlier_stats_df)
        rebased_df = salted_join(
            active_df, saved_stats_df.filter(col("kept") < col("size")), keys, hot=hot
        ).select(
            *keys,
            column,
            frequency,
            (col("_through") - col("_skipped")).alias("_through"),
            col("kept").alias("_size"),
        )
        active_df, row_count = save_and_count(
            rebased_df.filter(col("_through").between(1, col("_size")))
        )
    return (
        pass_results.read()
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            F.min("kept").alias("kept"),
            F.max("layer").alias("passes"),
            max_by("mean", "layer").alias("mean"),
        )
    )


def _interpolate(low: Column, high: Column, position: Column) -> Column:
    return when(low == high, low).otherwise(
        low + (high - low) * (position - floor(position))
    )


def _quantiles_by_rank(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    return _quantiles_from_ranks(
        scan_ranges(_value_counts(df, keys, column), keys, [column], **_rank_scans()),
        keys,
        column,
        quantiles,
    )


def _value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.groupBy(*keys, column).agg(count("*").alias("_copies"))


def _rank_scans() -> dict[str, Scan]:
    """Return the scans for each distinct value's cumulative row count (``_through``) and group size (``_size``)."""
    return {"_through": running_sum("_copies"), "_size": group_total("_copies")}


def _quantiles_from_ranks(
    ranked_df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    def get_value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col(column)))

    def compute_quantile(p: float) -> Column:
        position = (col("_size") - 1) * p
        return _interpolate(
            get_value_at(floor(position)), get_value_at(ceil(position)), F.max(position)
        )

    return ranked_df.groupBy(*keys).agg(
        *(compute_quantile(p).alias(name) for name, p in quantiles.items())
    )
