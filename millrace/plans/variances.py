"""Variances against plant standards: labor efficiency, labor rate and scrap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from millrace.functions.numeric import MINUTES_PER_HOUR, null_to_zero, total
from millrace.functions.temporal import month_start
from millrace.functions.text import ascii_lower, parse_integer
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import filter_not_null
from millrace.operators.ordered import following, scan_groups
from millrace.operators.skew import find_hot_keys, salted_join
from millrace.plans.bookings import dated_bookings
from millrace.scratch import save

# Lowercase routing unit codes for hours. Any other unit is treated as minutes.
HOUR_UNITS = ("h", "hr")


def step_standards(routing: DataFrame) -> DataFrame:
    """Compute ``setup_hours`` and ``run_hours_per_unit`` per material and operation, normalizing units to hours.

    Missing times default to 0. ``has_standard`` is true when both times are present and their sum is positive.
    """

    def to_hours(time_col: str, unit_col: str) -> Column:
        return when(ascii_lower(unit_col).isin(*HOUR_UNITS), col(time_col)).otherwise(
            col(time_col) / MINUTES_PER_HOUR
        )

    setup_hours = avg(to_hours("setup", "setup_unit"))
    run_hours = avg(try_divide(to_hours("labor_run", "labor_run_unit"), "base_qty"))
    return routing.groupBy("material", "operation").agg(
        null_to_zero(setup_hours).alias("setup_hours"),
        null_to_zero(run_hours).alias("run_hours_per_unit"),
        (null_to_zero(setup_hours + run_hours) > 0).alias("has_standard"),
    )


def booked_steps(labor: DataFrame) -> DataFrame:
    """Aggregate bookings to one row per order step, attributed to the work center and month of its last booking.

    A missing cost falls back to hours times rate. If the rate is also missing, the hours count as ``uncosted``.
    """
    cost = coalesce("labor_cost", col("hours_worked") * col("labor_rate"))
    parsed_labor = with_columns_evaluated_once(
        dated_bookings(labor, "material", "order_id", "work_center"),
        operation=parse_integer("operation"),
    )
    last_booking = F.max(struct("end_ts", "row_seq", "work_center"))
    by_step = filter_not_null(parsed_labor, "operation").groupBy(
        "material", "order_id", "operation"
    )
    return by_step.agg(
        last_booking["work_center"].alias("work_center"),
        month_start(last_booking["end_ts"]).alias("month_start"),
        F.max("operation_qty").alias("quantity"),
        total("hours_worked").alias("hours_worked"),
        total(cost).alias("labor_cost"),
        total(when(cost.isNull(), col("hours_worked"))).alias("uncosted"),
    )


def labor_variance(labor: DataFrame, routing: DataFrame) -> DataFrame:
    """Compute labor variance per work center and month for steps that have a standard.

    A step's earned value is its routing hours at the plant's mean labor rate. Earned value minus actual cost
    splits into ``efficiency_variance`` (due to hours) and ``rate_variance``. Positive values are favorable.
    Uncosted hours are valued at the mean rate. Steps without a standard contribute only to
    ``hours_without_standard``.
    """

    def sum_if_has_standard(value: Column) -> Column:
        return total(when(col("has_standard"), value))

    hot_keys = find_hot_keys(labor, ["material"])
    steps_with_output = booked_steps(labor).filter(col("quantity") > 0)
    steps = salted_join(
        steps_with_output,
        step_standards(routing),
        ["material", "operation"],
        "left",
        hot_keys,
    )
    hours = col("hours_worked")
    uncosted_hours = col("uncosted")
    monthly_totals = (
        steps.fillna({"has_standard": False})
        .groupBy("work_center", "month_start")
        .agg(
            count_if("has_standard").alias("steps"),
            sum_if_has_standard(
                col("setup_hours") + col("run_hours_per_unit") * col("quantity")
            ).alias("earned_hours"),
            sum_if_has_standard(hours).alias("hours_worked"),
            sum_if_has_standard(col("labor_cost")).alias("labor_cost"),
            sum_if_has_standard(uncosted_hours).alias("uncosted"),
            total(when(~col("has_standard"), hours)).alias("hours_without_standard"),
        )
    )
    monthly_totals = save(monthly_totals)
    mean_rate = monthly_totals.agg(
        null_to_zero(try_divide(F.sum("labor_cost"), F.sum(hours - uncosted_hours)))
    ).scalar()
    variances = {
        "labor_cost": col("labor_cost") + uncosted_hours * mean_rate,
        "efficiency_variance": (col("earned_hours") - hours) * mean_rate,
        "rate_variance": (hours - uncosted_hours) * mean_rate - col("labor_cost"),
    }
    return monthly_totals.withColumns(variances).drop("uncosted")


def work_center_scrap(labor: DataFrame) -> DataFrame:
    """Compute scrapped units per work center and month.

    Scrap is not booked, so it is inferred from the drop in quantity at the order's next step. The last step
    of each order has no successor and is excluded.
    """
    order_keys = ["material", "order_id"]
    steps_with_output = booked_steps(labor).filter(col("quantity") > 0)
    hot_keys = find_hot_keys(dated_bookings(labor, *order_keys), order_keys)
    steps = scan_groups(
        steps_with_output,
        order_keys,
        ["operation"],
        hot_keys,
        passed_on=following("quantity"),
    )
    scrapped_units = F.sum(greatest(col("quantity") - col("passed_on"), lit(0)))
    by_center_month = filter_not_null(steps, "passed_on").groupBy(
        "work_center", "month_start"
    )
    return by_center_month.agg(
        F.sum("quantity").alias("units"),
        scrapped_units.alias("scrapped_units"),
        (scrapped_units / F.sum("quantity")).alias("scrap_rate"),
    )
