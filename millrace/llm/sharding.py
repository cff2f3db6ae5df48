"""Partition documents into shards of equal byte size using a k-d tree over their metadata.

Each shard is a leaf of the tree, so a reader filtering by language, source or length range opens few shards. All
nodes at a level are split by the same few jobs, and only one row per node is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from millrace.functions import ColumnOrName, column
from millrace.llm.rows import join_lookup_with_salting, stage
from millrace.operators.ordered import rank_in_group, scan_ranges

# The sort key is a single long: the grid cell along the split dimension, followed by a tie-breaking hash.
_CELL_BITS, _TIE_BITS = 22, 40
_BINS = 4096

# Groups up to this fraction of a shard are never split. Keeping larger ones intact would unbalance the shards.
_WHOLE_GROUP_SHARE = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[ColumnOrName],
    size: ColumnOrName,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: ColumnOrName | None = None,
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with its zero-based ``shard`` and ``slot`` in that shard.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. A node with k leaves is split along
    its widest dimension at the median weighted by ``size`` or, for odd k, at the quantile that puts k // 2 leaves on
    the lower side. Widths are normalized to the range of the whole table. Numeric values are ordered by value and
    other types by hash. Slots are ordered by a hash of ``doc_id``, so a shard is read in pseudorandom order.

    Rows with the same ``group`` are colocated at the group's minimum point. A group is split only if it is larger
    than both 2% of a shard and the largest row. Such groups and all other ties, including duplicate rows, are split
    by hash, so a hot source or a heavily duplicated row is spread across many shards.

    Null and non-finite values sort first, a null or negative size counts as 0, and null group keys form one group.
    With very few rows, some shards stay empty. Empty input produces an empty result.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive number of either shards or target_bytes"
        )
    annotated = docs.select(
        struct("*").alias("document"),
        monotonically_increasing_id().alias("row"),
        greatest(column(size).cast("long"), lit(0)).alias("weight"),
        array(
            *(_to_coordinate(docs, column(dimension)) for dimension in dimensions)
        ).alias("point"),
        xxhash64(lit(None) if group is None else group).alias("group"),
    )
    staged, row_count = stage(annotated)
    bounds = [
        agg_fn(col("point")[axis])
        for axis in range(len(dimensions))
        for agg_fn in (F.min, F.max)
    ]
    total_weight, max_row_weight, *bounds = (
        value or 0
        for value in staged.agg(F.sum("weight"), F.max("weight"), *bounds).first()
    )
    shards = shards or max(1, math.ceil(total_weight / target_bytes))
    group_split_threshold = (
        None
        if group is None
        else max(_WHOLE_GROUP_SHARE * total_weight / shards, max_row_weight)
    )
    points = _build_grid_points(
        staged, row_count, list(zip(bounds[::2], bounds[1::2])), group_split_threshold
    )
    points, _ = stage(points.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        points, _ = stage(_split_nodes(points, len(dimensions)))
    slots = scan_ranges(
        points.select("row", "shard", "lot"),
        ["shard"],
        ["lot", "row"],
        slot=rank_in_group(),
    )
    return staged.join(slots, "row").select(
        "document", "shard", (col("slot") - 1).alias("slot")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new ``path`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    document = col("document").withField("shard", col("shard")).alias("document")
    sorted_docs.select(document).select("document.*").write.partitionBy(
        "shard"
    ).parquet(path)


def _to_coordinate(docs: DataFrame, value: Column) -> Column:
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _build_grid_points(
    df: DataFrame,
    row_count: int,
    extents: Sequence[tuple],
    group_split_threshold: float | None,
) -> DataFrame:
    """Compute each row's grid coordinates (``cells``), row hash (``lot``) and tie-breaker within its cell (``tie``)."""

    def quantize(axis: int, low: float, high: float) -> Column:
        normalized = (col("point")[axis] / 2 - low / 2) / (high / 2 - low / 2 or 1)
        return coalesce(1 + floor(normalized * ((1 << _CELL_BITS) - 2)), lit(0))

    cells = array(
        *(quantize(axis, *extent) for axis, extent in enumerate(extents))
    ).alias("cells")
    content_hash = xxhash64("document.doc_id", "group", "weight", "point").alias(
        "content"
    )
    quantized = df.select("row", "weight", "group", cells, content_hash)
    # Duplicate rows are interchangeable, so ranking them in physical order keeps the result independent of partitioning.
    ranked = scan_ranges(quantized, ["content"], ["row"], repeat=rank_in_group())
    row_hash = tie_breaker = xxhash64("content", "repeat")
    if group_split_threshold is not None:
        group = col("group")
        half_tie_bits = _TIE_BITS // 2
        group_stats = quantized.groupBy(group).agg(
            F.min("cells").alias("shared"),
            F.sum("weight").alias("together"),
            count("*").alias("members"),
        )
        joined = join_lookup_with_salting(
            ranked, row_count, group_stats.filter(col("members") > 1), ["group"], "left"
        )
        ranked = joined.withColumn("cells", coalesce("shared", "cells"))
        group_prefixed_hash = group.bitwiseXOR(
            shiftrightunsigned(row_hash, half_tie_bits)
        )
        tie_breaker = when(col("together") <= group_split_threshold, group).otherwise(
            group_prefixed_hash
        )
    tie_breaker = shiftrightunsigned(tie_breaker, 64 - _TIE_BITS)
    return ranked.select(
        "row", "weight", "cells", row_hash.alias("lot"), tie_breaker.alias("tie")
    )


def _split_nodes(points: DataFrame, num_dimensions: int) -> DataFrame:
    """Split every node with multiple ``leaves``. A node is identified by its first ``shard``."""
    splits = broadcast(
        points.sparkSession.createDataFrame(_weighted_medians(points, num_dimensions))
    )
    left_leaves = shiftright("leaves", 1)
    is_right = _split_key() >= col("cut")
    is_left = _split_key() < col("cut")
    child_columns = {
        "shard": when(is_right, col("shard") + left_leaves).otherwise(col("shard")),
        "leaves": when(is_right, col("leaves") - left_leaves)
        .when(is_left, left_leaves)
        .otherwise(col("leaves")),
    }
    return (
        points.join(splits, "shard", "left")
        .withColumns(child_columns)
        .select(*points.columns)
    )


def _weighted_medians(points: DataFrame, num_dimensions: int) -> pa.Table:
    """Return each node's split ``axis`` and split key (``cut``).

    Each pass builds a weighted equal-width histogram of the keys from ``low`` to ``high``, then narrows the range to
    the bin containing the median. The search is exact: it converges on a single key, which is assigned to the side
    that gives the better balance.
    """
    search_ranges = _widest_axes(points.filter(col("leaves") > 1), num_dimensions)
    bin_number = expr(f"(key - low) div ((high - low) div {_BINS} + 1)")
    cumulative_weight = F.sum("weight").over(Window.partitionBy("shard").orderBy("bin"))
    while True:
        state = search_ranges.toArrow()
        search_ranges = points.sparkSession.createDataFrame(state)
        if state["low"].equals(state["high"]):
            split_value = col("low") + (2 * col("wanted") >= col("weight")).cast("long")
            return search_ranges.select(
                "shard", "axis", split_value.alias("cut")
            ).toArrow()
        keyed = points.join(
            broadcast(search_ranges.drop("weight")), "shard"
        ).withColumn("key", _split_key())
        binned = keyed.filter("key BETWEEN low AND high").withColumn("bin", bin_number)
        histogram = binned.groupBy("shard", "axis", "wanted", "bin").agg(
            F.sum("weight").alias("weight"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        candidate_bins = histogram.withColumn(
            "wanted", col("wanted") - cumulative_weight + col("weight")
        )
        search_ranges = candidate_bins.filter(
            (col("wanted") > 0) & (col("wanted") <= col("weight"))
        ).drop("bin")


def _widest_axes(points: DataFrame, num_dimensions: int) -> DataFrame:
    """Return each node's widest ``axis``, key range (``low``, ``high``) and left child's target weight (``wanted``)."""

    def compute_extent(axis: int) -> Column:
        low = F.min(col("cells")[axis])
        high = F.max(col("cells")[axis])
        return struct(
            (low - high).alias("narrowness"),
            lit(axis).alias("axis"),
            low.alias("low"),
            high.alias("high"),
        )

    widest = array_min(array(*map(compute_extent, range(num_dimensions)))).alias(
        "widest"
    )
    return (
        points.groupBy("shard", "leaves")
        .agg(F.sum("weight").alias("weight"), widest)
        .select(
            "shard",
            "widest.axis",
            ceil(col("weight") / col("leaves") * shiftright("leaves", 1)).alias(
                "wanted"
            ),
            "weight",
            shiftleft("widest.low", _TIE_BITS).alias("low"),
            shiftleft(col("widest.high") + 1, _TIE_BITS).alias("high"),
        )
    )


def _split_key() -> Column:
    return shiftleft(col("cells")[col("axis")], _TIE_BITS) + col("tie")
