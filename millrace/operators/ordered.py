"""Skew-tolerant window functions: lag, lead, running aggregates and row numbers.

A plain window sorts an entire group in one task, and is used for normal-sized groups. Hot groups, or
the whole table when there are no keys, are range-partitioned by the sort order instead. Each range is
windowed independently and then adjusted using one-row summaries of the other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from millrace.functions import ColumnOrName, column
from millrace.operators.joins import join_null_safe
from millrace.operators.skew import HotKeys, find_hot_keys
from millrace.scratch import checkpoint
from millrace.session import get_shuffle_partitions

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_RANGE = 1 << 33


@dataclass(frozen=True)
class Scan:
    """A window function decomposed for evaluation across range partitions.

    ``within`` evaluates it over one range, and ``summary`` aggregates the state that other ranges need.
    ``carry`` derives each range's carry-over value from the summaries, and ``combine`` merges it into each row.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = column


def previous(value: ColumnOrName) -> Scan:
    """Build a lag scan: the previous row's value, or null for the group's first row."""
    return _offset_scan(value, lag, max_by)


def following(value: ColumnOrName) -> Scan:
    """Build a lead scan: the next row's value, or null for the group's last row."""
    return _offset_scan(value, lead, min_by)


def running_sum(value: ColumnOrName) -> Scan:
    """Build a scan for the group's cumulative sum, including the current row."""
    return _cumulative_scan(value, F.sum, _null_safe_add)


def running_max(value: ColumnOrName) -> Scan:
    """Build a scan for the group's cumulative maximum, including the current row."""
    return _cumulative_scan(value, F.max, greatest)


def rank_in_group() -> Scan:
    """Build a scan for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_total(value: ColumnOrName) -> Scan:
    """Build a scan for the sum over the entire group."""

    def sum_unbounded(expr: ColumnOrName, window: WindowSpec) -> Column:
        return F.sum(expr).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(
        within=lambda window: sum_unbounded(value, window),
        summary=F.sum(value),
        carry=sum_unbounded,
        combine=lambda range_total, carried_total: coalesce(carried_total, range_total),
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    hot: HotKeys | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per named scan, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` should be unique within each group. For example::

        scan_groups(prices, ["material"], ["row_seq"], last_price=previous("price"))
    """

    def apply_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: scan.finish(scan.within(window)) for name, scan in scans.items()}
        )

    hot = find_hot_keys(df, keys) if hot is None else hot
    return hot.route(
        df,
        apply_window,
        lambda hot_rows: scan_ranges(hot_rows, keys, order_by, **scans),
    )


def scan_table(
    df: DataFrame, order_by: Sequence[ColumnOrName], **scans: Scan
) -> DataFrame:
    """Apply scans like `scan_groups`, treating the whole table as one group."""
    return scan_ranges(df, [], order_by, **scans)


def scan_ranges(
    hot_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **scans: Scan,
) -> DataFrame:
    """Apply scans using range partitioning. This is the hot group path of `scan_groups`.

    Only the first and last group in a range can span other ranges, so at most two summaries per
    range are needed, which makes them safe to broadcast.
    """
    ranged = _sorted_ranges(hot_rows, [*keys, *order_by])
    segment_keys = [*keys, "_range"]
    segment_window = Window.partitionBy(*segment_keys).orderBy("_position")
    group_window = Window.partitionBy(*keys).orderBy("_range")
    summaries, carries, results = [], {}, {}
    for name, scan in scans.items():
        carry_col = f"_carried_{name}"
        summaries.append(scan.summary.alias(carry_col))
        carries[carry_col] = scan.carry(col(carry_col), group_window)
        results[name] = scan.finish(
            scan.combine(scan.within(segment_window), col(carry_col))
        )
    is_split = coalesce(
        lag("_range").over(group_window), lead("_range").over(group_window)
    ).isNotNull()
    segments = (
        ranged.groupBy(*segment_keys)
        .agg(*summaries)
        .withColumns({**carries, "_split": is_split})
        .filter("_split")
    )
    # Partition directly by range ID. Hashing so few IDs would put several ranges in one task and leave others empty.
    repartitioned = ranged.repartitionById(
        get_shuffle_partitions(ranged.sparkSession), "_range"
    )
    joined = join_null_safe(repartitioned, broadcast(segments), segment_keys)
    return joined.withColumns(results).drop("_range", "_position", "_split", *carries)


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, ties: bool = False
) -> DataFrame:
    """Add a global 1-based row number by ``order_by`` using one shuffle. Output partitions follow that order.

    Set ``ties`` if many rows may share a sort key, so that they can be distributed across tasks.
    """
    if ties:
        df = checkpoint(df.withColumn("_tie", monotonically_increasing_id()))
        order_by = [*order_by, "_tie"]
    ranged = _sorted_ranges(df, order_by)
    sizes = ranged.groupBy("_range").agg(count("*").alias("_rows"))
    offsets = sizes.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - col("_rows")).alias("_before"),
    )
    position = col("_before") + col("_position") % _ROWS_PER_RANGE + 1
    numbered = ranged.join(broadcast(offsets), "_range").withColumn(
        output_col, position
    )
    return numbered.drop("_range", "_position", "_before", "_tie")


def _sorted_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort into roughly equal ranges, one per shuffle partition, adding ``_range`` and ``_position``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable for downstream use.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return checkpoint(ranged.withColumns(position_columns))


def _offset_scan(
    value: ColumnOrName, offset_func: Callable, boundary_func: Callable
) -> Scan:
    """Build a lag or lead scan. The value is wrapped in a struct to distinguish a null value from a missing row."""
    wrapped = F.struct(column(value).alias("value"))
    return Scan(
        within=lambda window: offset_func(wrapped).over(window),
        summary=boundary_func(wrapped, "_position"),
        carry=lambda summary, window: offset_func(summary).over(window),
        combine=coalesce,
        finish=lambda struct: struct["value"],
    )


def _cumulative_scan(
    value: ColumnOrName, agg_func: Callable, combine: Callable
) -> Scan:
    return Scan(
        within=lambda window: agg_func(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
