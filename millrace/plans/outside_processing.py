"""Cost of outside processing (OVS): operations performed by external vendors."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lag,
    lit,
    sort_array,
    when,
)

from millrace.functions.fiscal import parse_fiscal_strict, quarter_number
from millrace.functions.numeric import (
    infinity_to_null,
    relative_change,
    round_scaled,
    deterministic_mean,
)
from millrace.functions.text import (
    OUTSIDE_PREFIX,
    REWORK_MARK,
    contains,
    is_assigned,
    parse_step_number,
)
from millrace.operators.aggregates import keep_last
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import (
    exclude_substring,
    filter_spikes,
    filter_assigned,
    filter_not_null,
)
from millrace.operators.periods import (
    circular_lag,
    with_calendar_order,
    with_quarter_label,
)

STEP_KEYS = ["material", "operation"]

Baseline = Literal["previous", "circular"]


def outside_steps(routing: DataFrame, key_prefix: str = OUTSIDE_PREFIX) -> DataFrame:
    """Return the outside-processing steps, with each step's matching row count as ``routing_rows``."""
    outside_routing = routing.filter(col("std_text_key").startswith(key_prefix))
    return outside_routing.groupBy(*STEP_KEYS).agg(count("*").alias("routing_rows"))


def dated_lines(ovs_orders: DataFrame) -> DataFrame:
    """Add strictly parsed ``fiscal_year`` and ``quarter_no``, a numeric ``operation`` and an ``is_rework`` flag."""
    year, month = parse_fiscal_strict("fiscal_period")
    return with_columns_evaluated_once(
        ovs_orders,
        fiscal_year=year,
        quarter_no=quarter_number(month),
        operation=parse_step_number("operation"),
        is_rework=contains("operation_desc", REWORK_MARK),
    )


def quarterly_costs(
    ovs_orders: DataFrame,
    routing: DataFrame,
    quarter_calendar: DataFrame,
    key_prefix: str = OUTSIDE_PREFIX,
) -> DataFrame:
    """Compute ``ovs_cost`` per material and quarter, with the quarter's ``calendar_order``.

    The cost is the sum of the mean unit prices of the material's outside steps, excluding rework. Each raw
    ``operation`` string is averaged separately, before parsing, and weighted by the step's routing row count.
    """
    valid_orders = filter_not_null(filter_assigned(ovs_orders, "material"), "po_amount")
    lines = with_quarter_label(
        exclude_substring(valid_orders, "operation_desc", REWORK_MARK)
    )
    by_raw_step = filter_not_null(
        lines, "quarter_label", *STEP_KEYS, "po_price"
    ).groupBy("quarter_label", *STEP_KEYS)
    mean_prices = with_columns_evaluated_once(
        by_raw_step.agg(deterministic_mean("po_price").alias("po_price")),
        operation=parse_step_number("operation"),
    )
    # Repartition by material so this aggregation and the downstream windows share one shuffle.
    routed_prices = mean_prices.join(
        outside_steps(routing, key_prefix), STEP_KEYS
    ).repartition("material")
    # Sum the few terms per group in sorted order so half-cent totals round deterministically.
    terms = sort_array(collect_list(col("po_price") * col("routing_rows")))
    cost = round_scaled(aggregate(terms, lit(0.0), lambda acc, term: acc + term))
    costs = routed_prices.groupBy("quarter_label", "material").agg(
        cost.alias("ovs_cost")
    )
    return with_calendar_order(costs, quarter_calendar)


def cost_changes(costs: DataFrame) -> DataFrame:
    """Add each material's previous cost and relative change to `quarterly_costs`. A change from 0 is null."""
    trend = costs.select(
        "quarter_label",
        "material",
        "ovs_cost",
        lag("ovs_cost").over(_quarter_window()).alias("last_q_cost"),
    )
    return trend.withColumn(
        "delta_pct", infinity_to_null(relative_change("ovs_cost", "last_q_cost"))
    )


def latest_plausible_cost(
    costs: DataFrame, baseline: Baseline = "previous"
) -> DataFrame:
    """Return each material's latest `quarterly_costs` row that is not a spike over its ``baseline_cost``.

    The default baseline is the previous quarter's cost, so the first quarter is always excluded. ``"circular"``
    compares the first quarter with the last, which retains materials purchased in only one quarter.
    """
    baseline_cost = {
        "previous": lag("ovs_cost").over(_quarter_window()),
        "circular": circular_lag("ovs_cost", _quarter_window()),
    }[baseline]
    plausible_costs = filter_spikes(
        costs.withColumn("baseline_cost", baseline_cost), "ovs_cost", "baseline_cost"
    )
    latest_costs = keep_last(plausible_costs, ["material"], ["calendar_order"])
    return latest_costs.select("material", "quarter_label", "ovs_cost", "baseline_cost")


def current_costs(costs: DataFrame, baseline: Baseline = "previous") -> DataFrame:
    """Select ``material`` and ``ovs_cost`` from `latest_plausible_cost`."""
    return latest_plausible_cost(costs, baseline).select("material", "ovs_cost")


def ovs_cost_trend(
    ovs_orders: DataFrame,
    routing: DataFrame,
    quarter_calendar: DataFrame,
    key_prefix: str = OUTSIDE_PREFIX,
) -> DataFrame:
    """Return the outside-processing cost per material and quarter, with the previous cost and relative change."""
    return cost_changes(
        quarterly_costs(ovs_orders, routing, quarter_calendar, key_prefix)
    )


def ovs_current_cost(
    ovs_orders: DataFrame,
    routing: DataFrame,
    quarter_calendar: DataFrame,
    key_prefix: str = OUTSIDE_PREFIX,
    baseline: Baseline = "previous",
) -> DataFrame:
    """Return the outside-processing cost to quote for each material; see `latest_plausible_cost`."""
    return current_costs(
        quarterly_costs(ovs_orders, routing, quarter_calendar, key_prefix), baseline
    )


def ovs_spend_breakdown(ovs_orders: DataFrame, routing: DataFrame) -> DataFrame:
    """Split quarterly spend into routed work and the rework, unassigned and unrouted lines excluded from costs."""
    grouped_lines = dated_lines(filter_not_null(ovs_orders, "po_amount")).groupBy(
        when(col("quarter_no").isNotNull(), col("fiscal_year")).alias("fiscal_year"),
        "quarter_no",
        *STEP_KEYS,
        "is_rework",
    )
    step_spend = grouped_lines.agg(
        count("*").alias("line_count"), F.sum("po_amount").alias("spend")
    )
    category = (
        when(col("is_rework"), "rework")
        .when(~is_assigned("material") | col("operation").isNull(), "unassigned")
        .when(col("routing_rows").isNotNull(), "routed")
        .otherwise("unrouted")
    )
    categorized = step_spend.join(outside_steps(routing), STEP_KEYS, "left").withColumn(
        "category", category
    )
    return categorized.groupBy("fiscal_year", "quarter_no", "category").agg(
        F.sum("line_count").alias("line_count"), F.sum("spend").alias("spend")
    )


def _quarter_window() -> WindowSpec:
    """Return a per-material window in calendar order. Partitions hold one row per quarter regardless of volume."""
    return Window.partitionBy("material").orderBy("calendar_order")
