"""Approximate aggregations that use fixed memory per group, regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from millrace.functions.temporal import month_start
from millrace.operators.filters import filter_assigned
from millrace.plans.bookings import dated_bookings
from millrace.plans.prices import priced_purchases

# Sketch errors, in order: 0.1% rank error, 0.8% standard error, and 0.2% of a work center's row count.
QUANTILE_ACCURACY = 1000
DISTINCT_PRECISION = 14
FREQUENT_ITEMS_TRACKED = 1500


def approx_price_quartiles(purchase_history: DataFrame) -> DataFrame:
    """Estimate each material's price quartiles over the full history. The count, min and max are exact."""
    quartiles = percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        priced_purchases(purchase_history)
        .groupBy("material")
        .agg(
            count("*").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
        )
    )


def order_sketches(labor: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of order IDs per work center and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("order_id"), DISTINCT_PRECISION)
    by_center_month = dated_bookings(labor, "order_id", "work_center").groupBy(
        "work_center", month_start("end_ts").alias("month_start")
    )
    return by_center_month.agg(count("*").alias("bookings"), sketch.alias("sketch"))


def approx_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge `order_sketches` to estimate distinct orders per work center and month, with subtotals and a total."""
    level = lit(["center_month", "center", "month", "total"])[grouping_id().cast("int")]
    totals = sketches.cube("work_center", "month_start").agg(
        level.alias("level"),
        F.sum("bookings").alias("bookings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("orders"),
    )
    return totals.select("level", "work_center", "month_start", "bookings", "orders")


def approx_frequent_materials(labor: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return materials whose estimated share of a work center's bookings is at least ``min_share``."""
    # Upper bound on the number of materials that can each reach min_share.
    k = math.ceil(1 / min_share)
    top_k = call_function(
        "approx_top_k", col("material"), lit(k), lit(max(k, FREQUENT_ITEMS_TRACKED))
    )
    by_center = filter_assigned(labor, "work_center", "material").groupBy("work_center")
    center_top_k = by_center.agg(
        top_k.alias("frequent"), count("*").alias("center_bookings")
    )
    materials = center_top_k.select(
        "work_center",
        inline("frequent").alias("material", "bookings"),
        "center_bookings",
    )
    return materials.filter(col("bookings") >= min_share * col("center_bookings"))
