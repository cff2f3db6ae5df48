"""Estimation of the probability that an outside processing purchase line is rework."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from millrace.functions.numeric import null_to_zero, total
from millrace.functions.text import OUTSIDE_PREFIX, UNASSIGNED
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.skew import salted_join
from millrace.plans.outside_processing import STEP_KEYS, dated_lines
from millrace.scratch import save

# The number of lines at which a process's or step's observed rate has the same weight as its prior.
PROCESS_PRIOR_WEIGHT = 10
STEP_PRIOR_WEIGHT = 50


def ovs_rework_risk(ovs_orders: DataFrame, routing: DataFrame) -> DataFrame:
    """Return each outside step's line and rework counts for the latest year, with ``risk`` fitted on earlier years.

    Most steps have few lines, so a step's rate is shrunk toward the rate of its process (the routing's
    text key), which is in turn shrunk toward the plant-wide rate. Unseen steps fall back to the process rate.
    """
    lines = filter_not_null(
        dated_lines(filter_assigned(ovs_orders, "material")), "fiscal_year", "operation"
    )
    count_exprs = count("*").alias("lines"), count_if("is_rework").alias("rework")
    yearly_counts = save(lines.groupBy(*STEP_KEYS, "fiscal_year").agg(*count_exprs))
    is_holdout = (
        col("fiscal_year") == yearly_counts.agg(F.max("fiscal_year")).first()[0]
    )
    steps = yearly_counts.groupBy(*STEP_KEYS).agg(
        total(when(is_holdout, col("lines"))).alias("line_count"),
        total(when(is_holdout, col("rework"))).alias("rework_lines"),
        total(when(~is_holdout, col("lines"))).alias("past_lines"),
        total(when(~is_holdout, col("rework"))).alias("past_rework"),
    )
    outside_steps = routing.filter(col("std_text_key").startswith(OUTSIDE_PREFIX))
    process_lookup = outside_steps.groupBy(*STEP_KEYS).agg(
        F.min("std_text_key").alias("process")
    )
    steps = save(
        steps.join(process_lookup, STEP_KEYS, "left").fillna({"process": UNASSIGNED})
    )

    sum_exprs = F.sum("past_lines").alias("past_lines"), F.sum("past_rework").alias(
        "past_rework"
    )
    plant_rate = steps.agg(
        null_to_zero(try_divide(F.sum("past_rework"), F.sum("past_lines")))
    ).scalar()
    process_rates = (
        steps.groupBy("process")
        .agg(*sum_exprs)
        .select(
            "process", _smoothed_rate(plant_rate, PROCESS_PRIOR_WEIGHT).alias("rate")
        )
    )
    holdout_steps = salted_join(
        steps.filter(col("line_count") > 0), process_rates, ["process"]
    )
    return holdout_steps.select(
        *STEP_KEYS,
        "line_count",
        "rework_lines",
        _smoothed_rate(col("rate"), STEP_PRIOR_WEIGHT).alias("risk"),
    )


def _smoothed_rate(prior_rate: Column, prior_weight: float) -> Column:
    return (col("past_rework") + prior_rate * prior_weight) / (
        col("past_lines") + prior_weight
    )
