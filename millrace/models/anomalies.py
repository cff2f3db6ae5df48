"""Anomaly scoring for labor bookings, so that a supervisor can review the most anomalous first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    hypot,
    least,
    lit,
    log,
    month,
    percentile_approx,
    sqrt,
    try_divide,
    weekday,
    when,
    zip_with,
)

from millrace.functions.fiscal import parse_fiscal_strict
from millrace.functions.numeric import null_to_zero
from millrace.functions.text import UNASSIGNED, parse_integer
from millrace.operators.filters import filter_not_null
from millrace.operators.joins import broadcast_if_small
from millrace.operators.skew import find_hot_keys, salted_join
from millrace.plans.audits import booking_reversals
from millrace.plans.variances import step_standards
from millrace.scratch import save
from millrace.session import run_concurrently

# Prior weight, in bookings, used to shrink a step's baseline toward its work center's.
CENTER_WEIGHT = 12
# The interquartile range of a standard normal, and the minimum spread (about 10% on a log scale).
NORMAL_IQR = 1.349
MIN_SPREAD = 0.1
# Time is booked in quarter hours, and the week is bucketed into four-hour slots.
BOOKING_UNIT_HOURS = 0.25
SLOT_HOURS = 4

_STEP_KEYS = ["material", "step"]
_OUTPUT_COLUMNS = [
    "row_seq",
    "material",
    "order_id",
    "operation",
    "work_center",
    "end_ts",
    "hours_worked",
]


def booking_anomaly_scores(labor: DataFrame, routing: DataFrame) -> DataFrame:
    """Return one row per booking with three scores, each in standard deviations, or 0 where data is missing.

    * ``hours_score``: actual versus planned hours for the lot, compared with bookings of the same step.
    * ``cost_score``: cost per hour, compared with bookings at the same work center.
    * ``timing_score``: how rarely that center finishes work at this time of the week, or charges it to
      a fiscal period this many months away.

    ``anomaly_score`` is their Euclidean norm, and ``main_reason`` names the largest. Baselines use
    medians and quartiles so that outliers cannot inflate the spread and go undetected. A reversal that
    cancels a booking is a correction, so its hours are negated and scored like the original booking's.
    """
    bookings = save(_with_features(labor, routing))
    step_baselines, center_baselines, slot_rarity, lag_rarity = run_concurrently(
        labor.sparkSession,
        lambda: save(_step_baselines(bookings)),
        lambda: save(_center_baselines(bookings)),
        lambda: save(_rarity_scores(bookings, "slot")),
        lambda: save(_rarity_scores(bookings, "lag")),
    )
    enriched = bookings.join(center_baselines, ["center", "is_planned"], "left")
    enriched = enriched.join(slot_rarity, ["center", "slot"], "left").join(
        lag_rarity, ["center", "lag"], "left"
    )
    step_weight = col("peers") / (col("peers") + CENTER_WEIGHT)
    smoothed_quartiles = zip_with(
        "step_pace",
        "center_pace",
        lambda step, center: step_weight * step + (1 - step_weight) * center,
    )
    scores = {
        "hours": _robust_z_score("pace", coalesce(smoothed_quartiles, "center_pace")),
        "cost": _robust_z_score("rate", col("center_rate")),
        "timing": null_to_zero(greatest("slot_rarity", "lag_rarity")),
    }
    scored = salted_join(
        enriched,
        step_baselines,
        [*_STEP_KEYS, "is_planned"],
        "left",
        find_hot_keys(bookings, _STEP_KEYS),
    ).select(
        *_OUTPUT_COLUMNS,
        *(score.alias(f"{name}_score") for name, score in scores.items()),
    )
    hours, cost, timing = (col(f"{name}_score") for name in scores)
    max_score = greatest(hours, cost, timing)
    reason = (
        when(max_score == 0, None)
        .when(max_score == hours, "hours")
        .when(max_score == cost, "cost")
        .otherwise("timing")
    )
    return scored.withColumns(
        {"anomaly_score": hypot(hypot(hours, cost), timing), "main_reason": reason}
    )


def _with_features(labor: DataFrame, routing: DataFrame) -> DataFrame:
    """Derive the scoring features for each booking.

    ``asinh`` acts as a log transform that also accepts zero and negative values, so unmatched reversals stand out.
    """
    standards = step_standards(routing).withColumnRenamed("operation", "step")
    hours = col("hours_worked")
    cost = col("labor_cost") + col("overhead_cost")
    year, period = parse_fiscal_strict("fiscal_period")
    # Map the year-end period 13 to December.
    lag = (year - F.year("end_ts")) * 12 + least(period, lit(12)) - month("end_ts")
    bookings = labor.select(
        *_OUTPUT_COLUMNS,
        "operation_qty",
        cost.alias("cost"),
        lag.alias("lag"),
        parse_integer("operation").alias("step"),
    )
    corrections = filter_not_null(booking_reversals(labor), "cancelled_row_seq").select(
        "row_seq", "cancelled_row_seq"
    )
    with_corrections = bookings.join(broadcast_if_small(corrections), "row_seq", "left")
    adjusted_hours = when(col("cancelled_row_seq").isNull(), hours).otherwise(-hours)
    planned_hours = col("setup_hours") + col("run_hours_per_unit") * col(
        "operation_qty"
    )
    return salted_join(
        with_corrections,
        standards,
        _STEP_KEYS,
        "left",
        find_hot_keys(bookings, _STEP_KEYS),
    ).select(
        *_OUTPUT_COLUMNS,
        "step",
        "lag",
        coalesce("work_center", lit(UNASSIGNED)).alias("center"),
        planned_hours.isNotNull().alias("is_planned"),
        (
            asinh(adjusted_hours / BOOKING_UNIT_HOURS)
            - null_to_zero(asinh(planned_hours / BOOKING_UNIT_HOURS))
        ).alias("pace"),
        asinh(try_divide("cost", hours)).alias("rate"),
        floor((weekday("end_ts") * 24 + hour("end_ts")) / SLOT_HOURS).alias("slot"),
    )


def _step_baselines(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(*_STEP_KEYS, "is_planned").agg(
        _quartiles("pace").alias("step_pace"), count("pace").alias("peers")
    )


def _center_baselines(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("center", "is_planned").agg(
        _quartiles("pace").alias("center_pace"), _quartiles("rate").alias("center_rate")
    )


def _rarity_scores(bookings: DataFrame, feature: str) -> DataFrame:
    """Score each value's rarity per center by converting its frequency relative to the mode to a Gaussian z-score."""
    counts = (
        filter_not_null(bookings, feature)
        .groupBy("center", feature)
        .agg(count("*").alias("bookings"))
    )
    max_count = F.max("bookings").over(Window.partitionBy("center"))
    return counts.select(
        "center",
        feature,
        sqrt(2 * log(max_count / col("bookings"))).alias(f"{feature}_rarity"),
    )


def _quartiles(feature: str) -> Column:
    return percentile_approx(feature, [0.25, 0.5, 0.75], 1000)


def _robust_z_score(feature: str, quartiles: Column) -> Column:
    spread = greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_SPREAD))
    return null_to_zero(F.abs(col(feature) - quartiles[1]) / spread)
