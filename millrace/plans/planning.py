"""Requirements planning for open sales orders: weekly material demand and work center hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from millrace.functions.numeric import (
    hours_per_unit,
    infinity_to_null,
    null_to_zero,
    total,
)
from millrace.functions.text import UNASSIGNED, parse_integer
from millrace.operators import graph
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.skew import fan_out_join, salted_join
from millrace.plans.bills import bom_edges, cyclic_assemblies
from millrace.plans.labor_hours import direct_bookings, timed_steps, usual_lot_sizes
from millrace.scratch import LayeredScratchTable, save, save_and_count

_STEP_KEYS = ["material", "operation"]


def open_lines(sales_orders: DataFrame) -> DataFrame:
    """Return unshipped order lines with an assigned material and a positive quantity."""
    return filter_assigned(sales_orders, "material").filter(
        col("ship_date").isNull() & (col("quantity") > 0)
    )


def material_requirements(
    sales_orders: DataFrame, bom_lines: DataFrame, lead_times: DataFrame
) -> DataFrame:
    """Compute weekly gross requirements per material across all BOM levels. Inventory is not deducted.

    Demand for an assembly creates demand for its components, due earlier by the assembly's ``lead_days``. Each
    iteration explodes one level and aggregates by material and date, so the row count scales with those rather
    than with the number of BOM paths. Lines for a material whose BOM reaches a cycle are excluded.
    """
    edges = (
        bom_edges(bom_lines)
        .groupBy(col("source").alias("material"), "target")
        .agg(F.sum("weight").alias("each"))
    )
    edges, edge_count = save_and_count(
        salted_join(
            save(edges),
            lead_times.select("material", "lead_days"),
            ["material"],
            "left",
        )
    )
    by_due_date = filter_not_null(open_lines(sales_orders), "due_date").groupBy(
        "material", col("due_date").alias("need_date")
    )
    order_demand = by_due_date.agg(F.sum("quantity").alias("quantity")).join(
        cyclic_assemblies(bom_lines), "material", "left_anti"
    )
    levels = LayeredScratchTable(bom_lines.sparkSession)
    high_degree_nodes = graph.find_high_degree_nodes(edges, "material", edge_count)
    demand, row_count = levels.add(order_demand)
    while row_count:
        component_need_date = date_sub(
            "need_date", null_to_zero("lead_days").cast("int")
        ).alias("need_date")
        by_component = fan_out_join(
            demand, edges, ["material"], high_degree_nodes
        ).groupBy(col("target").alias("material"), component_need_date)
        demand, row_count = levels.add(
            by_component.agg(F.sum(col("quantity") * col("each")).alias("quantity"))
        )
    return (
        levels.read()
        .groupBy("material", trunc("need_date", "week").alias("need_week"))
        .agg(
            total(when(col("layer") == 0, col("quantity"))).alias("ordered_qty"),
            total(when(col("layer") > 0, col("quantity"))).alias("dependent_qty"),
            F.min("need_date").alias("first_need_date"),
        )
    )


def work_center_backlog(
    sales_orders: DataFrame,
    labor: DataFrame,
    routing: DataFrame,
    burden_rates: DataFrame,
) -> DataFrame:
    """Sum the planned hours of the remaining steps of open order lines, by work center and due week.

    All steps up to and including a work order's highest booked operation count as complete. Lines with the same
    material, progress and due week are pre-aggregated before the join to their steps.
    """
    parsed_labor = filter_not_null(
        with_columns_evaluated_once(labor, operation=parse_integer("operation")),
        *_STEP_KEYS,
    )
    order_keys = ["material", "order_id"]
    progress = (
        filter_assigned(parsed_labor, "order_id")
        .groupBy(*order_keys)
        .agg(F.max("operation").alias("reached"))
    )
    lines = salted_join(open_lines(sales_orders), progress, order_keys, "left")
    open_demand = lines.groupBy(
        "material", "reached", trunc("due_date", "week").alias("due_week")
    ).agg(count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    open_steps = salted_join(
        save(open_demand),
        _planned_steps(parsed_labor, labor, routing, burden_rates),
        ["material"],
    )
    open_steps = open_steps.filter(
        col("reached").isNull() | (col("operation") > col("reached"))
    )
    backlog = open_steps.groupBy(
        coalesce("work_center", lit(UNASSIGNED)).alias("work_center"), "due_week"
    ).agg(
        F.sum("lines").alias("open_steps"),
        total(col("quantity") * col("unit_hours")).alias("backlog_hours"),
    )
    cumulative_window = Window.partitionBy("work_center").orderBy(
        asc_nulls_last("due_week")
    )
    return backlog.withColumn(
        "cumulative_hours", F.sum("backlog_hours").over(cumulative_window)
    )


def _planned_steps(
    parsed_labor: DataFrame,
    labor: DataFrame,
    routing: DataFrame,
    burden_rates: DataFrame,
) -> DataFrame:
    """Return each routing step with its planned ``unit_hours`` and most frequently booked ``work_center``."""
    lot_sizes = usual_lot_sizes(direct_bookings(labor, burden_rates))
    unit_hours = hours_per_unit(
        "setup", "labor_run", "labor_run_unit", coalesce("lot_size", "base_qty")
    )
    steps_with_lot_size = salted_join(
        timed_steps(routing, burden_rates), lot_sizes, ["material"], "left"
    )
    step_hours = steps_with_lot_size.groupBy(*_STEP_KEYS).agg(
        avg(infinity_to_null(unit_hours)).alias("unit_hours")
    )
    booking_counts = (
        filter_assigned(parsed_labor, "work_center")
        .groupBy(*_STEP_KEYS, "work_center")
        .count()
    )
    top_work_center = min_by("work_center", struct(-col("count"), "work_center")).alias(
        "work_center"
    )
    steps = filter_not_null(routing, *_STEP_KEYS).select(*_STEP_KEYS).distinct()
    return steps.join(step_hours, _STEP_KEYS, "left").join(
        booking_counts.groupBy(*_STEP_KEYS).agg(top_work_center), _STEP_KEYS, "left"
    )
