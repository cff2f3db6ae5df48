"""Actual and planned labor hours per unit, both excluding overhead operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    format_string,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from millrace.functions.fiscal import parse_fiscal_long, parse_fiscal_strict
from millrace.functions.numeric import is_finite, lot_hours, null_to_zero, ratio, total
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import drop_sentinel, filter_not_null
from millrace.operators.joins import require
from millrace.operators.quantiles import is_inlier, with_quartiles
from millrace.plans.bookings import exclude_overhead_keys
from millrace.scratch import save


def direct_bookings(labor: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Filter out indirect and overhead bookings and add a ``weight`` column."""
    return exclude_overhead_keys(
        drop_sentinel(labor, "material", "order_id"), burden_rates
    )


def order_partial_aggregates(labor: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Aggregate weighted hours, ``weight`` and the maximum ``row_seq`` per order, lot and period.

    These partial aggregates hold all the booking data that both marts need.
    """
    return (
        direct_bookings(labor, burden_rates)
        .groupBy("order_id", "material", "operation_qty", "fiscal_period")
        .agg(
            total(col("hours_worked") * col("weight")).alias("hours_worked"),
            F.max("row_seq").alias("row_seq"),
            F.sum("weight").alias("weight"),
        )
    )


def hours_from_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Compute `work_order_hours` by merging `order_partial_aggregates` from any number of batches.

    Fails unless each order maps to exactly one period.
    """
    # Both keys select the highest row_seq but break ties in opposite directions, so a mismatch reveals ambiguity.
    sort_key = struct("row_seq", "fiscal_period")
    reverse_sort_key = struct(bitwise_not("row_seq").alias("reversed"), "fiscal_period")
    lots = (
        filter_not_null(partial_aggregates, "order_id")
        .groupBy("order_id", "material", "operation_qty")
        .agg(
            F.sum("hours_worked").alias("hours_worked"),
            F.max(sort_key).alias("last"),
            F.min(reverse_sort_key).alias("rival"),
        )
    )
    hours_per_unit = ratio("hours_worked", "operation_qty")
    lot = struct(
        "material",
        "operation_qty",
        "hours_worked",
        hours_per_unit.alias("hours_per_unit"),
    )
    orders = lots.groupBy("order_id").agg(
        F.max("last")["fiscal_period"].alias("fiscal_period"),
        F.min("rival")["fiscal_period"].alias("rival_period"),
        F.max(when(col("material").isNotNull() & is_finite(hours_per_unit), lot)).alias(
            "lot"
        ),
    )
    validated_orders = require(
        orders,
        col("fiscal_period").eqNullSafe(col("rival_period")),
        format_string(
            "Order %s pairs with several periods, because its last row_seq repeats",
            "order_id",
        ),
    )
    year, _ = parse_fiscal_long("fiscal_period")
    return validated_orders.filter(year.isNotNull()).select(
        "fiscal_period", "order_id", "lot.*"
    )


def work_order_hours(labor: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Compute actual hours per unit for each work order.

    The period comes from the order's last booking; the order is dropped if that period has no year.
    If there are several lots, the one with the greatest material and quantity is reported. If there is
    no valid lot, the lot columns are null.
    """
    return hours_from_partial_aggregates(order_partial_aggregates(labor, burden_rates))


def usual_lot_sizes(weighted_bookings: DataFrame) -> DataFrame:
    """Compute each material's weighted mean quantity from `direct_bookings` or `order_partial_aggregates`.

    Orders with more bookings have a higher weight.
    """
    bookings = filter_not_null(weighted_bookings, "material", "operation_qty")
    weighted_mean = F.sum(col("operation_qty") * col("weight")) / F.sum("weight")
    return bookings.groupBy("material").agg(weighted_mean.alias("lot_size"))


def planned_hours(
    routing: DataFrame, labor: DataFrame, burden_rates: DataFrame
) -> DataFrame:
    """Compute each material's planned hours per unit as its routing hours divided by its average lot size.

    A material that was never built uses each step's base quantity. A lot size of 0 gives infinity.
    """
    return hours_for_lots(
        timed_steps(routing, burden_rates),
        usual_lot_sizes(direct_bookings(labor, burden_rates)),
    )


def timed_steps(routing: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Return the routing rows that contribute to planned hours, each with its ``weight``."""
    return exclude_overhead_keys(
        filter_not_null(drop_sentinel(routing, "setup_unit"), "material"), burden_rates
    )


def hours_for_lots(steps: DataFrame, lot_sizes: DataFrame) -> DataFrame:
    """Compute `planned_hours` from `timed_steps` and `usual_lot_sizes`."""
    hours = lot_hours("setup", "labor_run", "labor_run_unit") * col("weight")
    # Pre-aggregate the steps for every lot size case so the join input has one row per material.
    routing_hours = steps.groupBy("material").agg(
        F.sum(hours).alias("per_lot"),
        F.sum(ratio(hours, "base_qty")).alias("at_base_qty"),
        F.sum(ratio(hours, lit(0.0))).alias("at_empty_lot"),
    )
    lot_size = col("lot_size")
    hours_per_unit = (
        when(lot_size.isNull(), col("at_base_qty"))
        .when(lot_size == 0, col("at_empty_lot"))
        .otherwise(try_divide("per_lot", lot_size))
    )
    with_lot_size = routing_hours.join(lot_sizes, "material", "left")
    return with_lot_size.select(
        "material", null_to_zero(hours_per_unit).alias("planned_hours_per_unit")
    )


def actual_vs_planned_hours(order_hours: DataFrame, planned: DataFrame) -> DataFrame:
    """Compare actual and planned hours per unit for each built material, weighting orders by quantity."""
    actual = (
        _filter_built_orders(order_hours)
        .groupBy("material")
        .agg(
            count("*").alias("orders"),
            F.sum("operation_qty").alias("units"),
            (F.sum("hours_worked") / F.sum("operation_qty")).alias(
                "actual_hours_per_unit"
            ),
        )
    )
    plan_hours = col("planned_hours_per_unit")
    actual_to_planned = when(
        is_finite(plan_hours) & (plan_hours > 0),
        col("actual_hours_per_unit") / plan_hours,
    )
    return actual.join(planned, "material", "left").withColumn(
        "actual_to_planned", actual_to_planned
    )


def hours_per_unit_trend(order_hours: DataFrame) -> DataFrame:
    """Compare each material's hours per unit in each fiscal period with the previous period in which it was built."""
    year, period = parse_fiscal_strict("fiscal_period")
    dated_orders = filter_not_null(
        with_columns_evaluated_once(
            _filter_built_orders(order_hours), fiscal_year=year, period_no=period
        ),
        "fiscal_year",
    )
    periods = dated_orders.groupBy("material", "fiscal_year", "period_no").agg(
        count("*").alias("orders"),
        (F.sum("hours_worked") / F.sum("operation_qty")).alias("hours_per_unit"),
    )
    previous_hours = lag("hours_per_unit").over(
        Window.partitionBy("material").orderBy("fiscal_year", "period_no")
    )
    trend = periods.withColumn("previous_hours_per_unit", previous_hours)
    return trend.withColumn(
        "ratio_to_previous", try_divide("hours_per_unit", "previous_hours_per_unit")
    )


def work_order_hours_outliers(order_hours: DataFrame) -> DataFrame:
    """Return orders whose hours per unit fall outside the IQR fences for their material."""
    orders = save(
        filter_not_null(order_hours, "hours_per_unit").select(
            "order_id", "material", "hours_per_unit"
        )
    )
    outliers = with_quartiles(orders, ["material"], "hours_per_unit").filter(
        ~is_inlier("hours_per_unit")
    )
    side = when(col("hours_per_unit") < col("q1"), "low").otherwise("high")
    return outliers.select(*orders.columns, "q1", "q3", side.alias("side"))


def _filter_built_orders(order_hours: DataFrame) -> DataFrame:
    return order_hours.filter(col("material").isNotNull() & (col("operation_qty") > 0))
