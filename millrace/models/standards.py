"""Fit time standards to labor bookings by least squares, using per-group Spark aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from millrace.functions.text import parse_integer
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.ordered import running_sum, scan_groups
from millrace.operators.skew import find_hot_keys
from millrace.plans.bookings import productive_orders

MIN_OBSERVATIONS = 5
NEGLIGIBLE_HOURS = 1e-9


def learning_curves(labor: DataFrame) -> DataFrame:
    """Fit each material's hours per unit as a power law of cumulative units produced.

    ``learning_rate`` is the multiplier on hours per unit for each doubling of output.
    """
    hot_keys = find_hot_keys(filter_assigned(labor, "material"), ["material"])
    orders = scan_groups(
        productive_orders(labor),
        ["material"],
        ["start_ts", "order_id"],
        hot_keys,
        built=running_sum("quantity"),
    )
    x = log("built")
    y = log(col("hours") / col("quantity"))
    curves = orders.groupBy("material").agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        exp(regr_intercept(y, x)).alias("first_unit_hours"),
        F.pow(2.0, regr_slope(y, x)).alias("learning_rate"),
    )
    return curves.filter(col("orders") >= MIN_OBSERVATIONS)


def fitted_routing_standards(labor: DataFrame) -> DataFrame:
    """Fit setup hours and run hours per unit for each material and operation by non-negative least squares."""
    bookings = with_columns_evaluated_once(
        filter_assigned(labor, "material", "order_id"),
        operation=parse_integer("operation"),
    )
    observations = (
        filter_not_null(bookings, "operation")
        .groupBy("material", "operation", "order_id")
        .agg(
            F.sum("hours_worked").alias("hours"),
            F.max("operation_qty").alias("quantity"),
        )
    )
    hours = col("hours")
    quantity = col("quantity")
    fits = (
        observations.filter((hours > 0) & (quantity > 0))
        .groupBy("material", "operation")
        .agg(
            count("*").alias("observations"),
            (F.min(quantity) < F.max(quantity)).alias("varies"),
            regr_intercept(hours, quantity).alias("setup"),
            regr_slope(hours, quantity).alias("run"),
            avg(hours).alias("setup_alone"),
            try_divide(F.sum(hours * quantity), F.sum(quantity * quantity)).alias(
                "run_alone"
            ),
        )
    )
    return fits.filter(
        (col("observations") >= MIN_OBSERVATIONS) & col("varies")
    ).select(
        "material",
        "operation",
        "observations",
        _non_negative_coefficient("setup", other="run").alias("setup_hours"),
        _non_negative_coefficient("run", other="setup").alias("run_hours_per_unit"),
    )


def _non_negative_coefficient(term: str, other: str) -> Column:
    """Return the non-negative least squares coefficient for ``term``.

    With positive data, at most one unconstrained coefficient is negative, and the best fit drops that term.
    """
    coefficient = when(col(other) < 0, col(f"{term}_alone")).otherwise(col(term))
    return when(coefficient < NEGLIGIBLE_HOURS, 0.0).otherwise(coefficient)
