"""Multi-level bill of materials (BOM) traversal, with cycle detection to guarantee termination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    lit,
    min_by,
    quarter,
    struct,
    when,
    year,
)

from millrace.functions.numeric import infinity_to_null, null_to_zero
from millrace.operators import graph
from millrace.operators.filters import filter_not_null
from millrace.operators.skew import find_hot_keys, salted_join
from millrace.plans.bookings import work_orders
from millrace.plans.vendors import current_vendors
from millrace.scratch import save

ROLLED_UP = ("material_cost", "ovs_cost", "labor_hours")


def bom_edges(bom_lines: DataFrame) -> DataFrame:
    """Convert valid BOM lines to assembly-to-component edges weighted by quantity."""
    valid_lines = filter_not_null(bom_lines, "material", "component").filter(
        col("qty_per") > 0
    )
    return valid_lines.select("material", "component", "qty_per").toDF(
        "source", "target", "weight"
    )


def bom_levels(bom_lines: DataFrame) -> DataFrame:
    """Return each material's low-level code (maximum depth in any BOM), or null if it is in or below a cycle."""
    depths, unresolved_edges = graph.topological_levels(bom_edges(bom_lines))
    cycle_nodes = graph.nodes_on_cycles(unresolved_edges).withColumn(
        "in_loop", lit(True)
    )
    status = (
        when(col("in_loop"), "in_loop")
        .when(col("depth").isNull(), "below_loop")
        .otherwise("ok")
    )
    return depths.join(cycle_nodes, "node", "left").select(
        col("node").alias("material"),
        status.alias("status"),
        col("depth").alias("low_level_code"),
    )


def cyclic_assemblies(bom_lines: DataFrame) -> DataFrame:
    """Return each ``material`` that cannot be exploded because it is part of a cycle or contains one."""
    _, unresolved_edges = graph.topological_levels(graph.reverse(bom_edges(bom_lines)))
    return unresolved_edges.select(col("target").alias("material")).distinct()


def bom_explosion(
    bom_lines: DataFrame, cyclic_materials: DataFrame | None = None
) -> DataFrame:
    """Explode each assembly into its components at all depths, with the total quantity per unit.

    Excludes `cyclic_assemblies`; pass them as ``cyclic_materials`` if already computed.
    """
    edges = bom_edges(bom_lines)
    cyclic_materials = (
        cyclic_assemblies(bom_lines) if cyclic_materials is None else cyclic_materials
    )
    paths = graph.path_totals(
        edges.join(cyclic_materials.toDF("source"), "source", "left_anti")
    )
    totals = paths.groupBy(
        col("source").alias("material"), col("target").alias("component")
    ).agg(
        F.sum("weight").alias("total_qty"),
        F.min("length").alias("min_depth"),
        F.max("length").alias("max_depth"),
    )
    assemblies = edges.select(
        col("source").alias("component"), lit(False).alias("is_leaf")
    ).distinct()
    hot_keys = find_hot_keys(
        paths.withColumnRenamed("target", "component"), ["component"]
    )
    flagged = salted_join(totals, assemblies, ["component"], "left", hot_keys).fillna(
        {"is_leaf": True}
    )
    return flagged.select(*totals.columns, "is_leaf")


def bom_cost_rollup(bom_lines: DataFrame, metrics: DataFrame) -> DataFrame:
    """Roll up each assembly's purchase cost, outside-processing cost and planned hours across all BOM levels.

    ``metrics`` holds the per-material values from `millrace.plans.costing.material_metrics`. Only leaves
    contribute a purchase cost. An assembly with a cycle gets nulls and is not ``fully_priced``.
    """
    edges = bom_edges(bom_lines)

    def metric_or_zero(metric: str) -> Column:
        return null_to_zero(infinity_to_null(metric))

    def build_rollup_struct(*measures: Column) -> Column:
        return struct(
            *(
                measure.alias(name)
                for measure, name in zip(measures, (*ROLLED_UP, "fully_priced"))
            )
        )

    ovs_cost = metric_or_zero("ovs_cost")
    hours = metric_or_zero("planned_hours_per_unit")
    child_sums = {
        f"all_{name}": F.sum(col("weight") * col("value")[name]) for name in ROLLED_UP
    }
    child_material_cost, child_ovs_cost, child_hours = map(col, child_sums)
    rollup = graph.aggregate_bottom_up(
        edges,
        facts=save(metrics.withColumnRenamed("material", "node")),
        leaf=build_rollup_struct(
            metric_or_zero("actual_cost"),
            ovs_cost,
            hours,
            col("actual_cost").isNotNull(),
        ),
        below={**child_sums, "all_priced": every("value.fully_priced")},
        inner=build_rollup_struct(
            child_material_cost,
            ovs_cost + child_ovs_cost,
            hours + child_hours,
            col("all_priced"),
        ),
    )
    assemblies = graph.sources(edges).join(rollup, "node", "left")
    return assemblies.select(col("node").alias("material"), "value.*").fillna(
        {"fully_priced": False}
    )


def bom_critical_lead_time(bom_lines: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Return each assembly's cumulative lead time in days and the direct component on its critical path."""
    edges = bom_edges(bom_lines).drop("weight")
    node_lead_times = save(
        lead_times.select(col("material").alias("node"), "lead_days")
    )
    own_days = null_to_zero("lead_days")
    child_days = col("value.total_days")
    critical_paths = graph.aggregate_bottom_up(
        edges,
        node_lead_times,
        leaf=struct(
            own_days.alias("total_days"),
            lit(None).cast("string").alias("critical_component"),
        ),
        below={
            "wait_days": F.max(child_days),
            "critical_component": min_by("target", struct(-child_days, "target")),
        },
        inner=struct(
            (own_days + col("wait_days")).alias("total_days"), "critical_component"
        ),
    )
    assemblies = (
        graph.sources(edges)
        .join(node_lead_times, "node", "left")
        .join(critical_paths, "node", "left")
    )
    return assemblies.select(
        col("node").alias("material"), own_days.alias("own_days"), "value.*"
    )


def component_demand(bom_lines: DataFrame, labor: DataFrame) -> DataFrame:
    """Aggregate demand for each direct component by the calendar quarter in which the work orders started."""
    quarter_cols = year("start_ts").alias("work_year"), quarter("start_ts").alias(
        "quarter_no"
    )
    grouped = (
        work_orders(labor)
        .filter(col("quantity") > 0)
        .groupBy(col("material").alias("source"), *quarter_cols)
    )
    production = grouped.agg(
        count("*").alias("orders"), F.sum("quantity").alias("units")
    )
    lines = bom_edges(bom_lines).groupBy("source", col("target").alias("component"))
    requirements = lines.agg(F.sum("weight").alias("per_unit")).join(
        production, "source"
    )
    return requirements.groupBy("component", "work_year", "quarter_no").agg(
        F.sum("orders").alias("orders"),
        F.sum(col("units") * col("per_unit")).alias("quantity"),
    )


def vendor_where_used(bom_lines: DataFrame, vendor_history: DataFrame) -> DataFrame:
    """Report supply risk by mapping each current vendor to the end products that use its materials at any depth."""
    edges = bom_edges(bom_lines)
    components = graph.shortest_distances(
        edges, graph.leaves(graph.reverse(edges))
    ).filter(col("depth") > 0)
    vendors = current_vendors(vendor_history).select(
        col("material").alias("node"), "vendor"
    )
    grouped = salted_join(components, vendors, ["node"]).groupBy(
        "vendor", col("start").alias("end_product")
    )
    return grouped.agg(
        count("*").alias("components"), F.min("depth").alias("min_depth")
    )
