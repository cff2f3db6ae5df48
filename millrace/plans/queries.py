"""Query entry points that run each analysis on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.columns import narrow_types
from millrace.plans import (
    audits,
    bills,
    costing,
    labor_hours,
    listings,
    order_flow,
    outside_processing,
    planning,
    price_rules,
    prices,
    sketches,
    variances,
    vendors,
    work_centers,
)
from millrace.sources.extracts import Extracts, read_extracts


def period_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchase periods in chronological order, with their sizes."""
    return audits.period_catalog(
        *read_extracts(spark, data_dir, "purchase_history", "vendor_history")
    )


def fiscal_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each fiscal period string is parsed and where the parsers disagree."""
    return audits.fiscal_period_audit(
        *read_extracts(spark, data_dir, "labor", "ovs_orders")
    )


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lookup keys and the bookings they affect."""
    return audits.lookup_key_audit(
        *read_extracts(spark, data_dir, "burden_rates", "routing", "labor")
    )


def late_booking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking arrival delays by month."""
    return audits.late_booking_report(Extracts(spark, data_dir).labor)


def material_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mistyped material IDs and their corrections."""
    tables = zip(
        audits.MATERIAL_COLUMNS.items(),
        read_extracts(spark, data_dir, *audits.MATERIAL_COLUMNS),
    )
    return audits.material_id_repairs(
        {name: table.select(*columns) for (name, columns), table in tables}
    )


def booking_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to the booking it cancels."""
    return audits.booking_reversals(Extracts(spark, data_dir).labor)


def ovs_lines_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all outside-processing lines, newest and most expensive first."""
    return listings.ovs_lines_newest_first(Extracts(spark, data_dir).ovs_orders)


def routing_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast routing columns to the narrowest numeric types and flag lossy casts."""
    return narrow_types(Extracts(spark, data_dir).routing)


def labor_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up labor and overhead cost with subtotals by period and year."""
    return work_centers.labor_cost_rollup(Extracts(spark, data_dir).labor)


def labor_hours_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each work center's monthly hours by time category."""
    return work_centers.labor_hours_breakdown(
        *read_extracts(spark, data_dir, "labor", "burden_rates")
    )


def work_center_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work center's daily hours with a moving average and a year-to-date total."""
    return work_centers.work_center_daily_load(Extracts(spark, data_dir).labor)


def work_center_overload_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a work center exceeded its typical load."""
    return work_centers.work_center_overload_runs(Extracts(spark, data_dir).labor)


def work_center_top_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five materials by hours per work center and year."""
    return work_centers.work_center_top_materials(Extracts(spark, data_dir).labor)


def material_hours_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank materials by labor hours and assign ABC classes."""
    return work_centers.material_hours_abc(Extracts(spark, data_dir).labor)


def actual_vs_planned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned hours per unit for each material."""
    labor, routing, burden_rates = read_extracts(
        spark, data_dir, "labor", "routing", "burden_rates"
    )
    planned_hours = labor_hours.planned_hours(routing, labor, burden_rates)
    return labor_hours.actual_vs_planned_hours(
        labor_hours.work_order_hours(labor, burden_rates), planned_hours
    )


def hours_per_unit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period trend in each material's hours per unit."""
    return labor_hours.hours_per_unit_trend(_work_order_hours(spark, data_dir))


def work_order_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work orders whose hours per unit are outliers for their material."""
    return labor_hours.work_order_hours_outliers(_work_order_hours(spark, data_dir))


def labor_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work center's monthly labor variance against routing standards."""
    return variances.labor_variance(*read_extracts(spark, data_dir, "labor", "routing"))


def work_center_scrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scrapped units per work center and month."""
    return variances.work_center_scrap(Extracts(spark, data_dir).labor)


def material_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's lead time and slowest operation."""
    return order_flow.material_lead_time(
        *read_extracts(spark, data_dir, "labor", "routing")
    )


def order_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each material's order cycle times, from first booking to last."""
    return order_flow.order_cycle_times(Extracts(spark, data_dir).labor)


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, finished and open orders per day."""
    return order_flow.open_orders_by_day(Extracts(spark, data_dir).labor)


def work_center_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order handoffs between work centers."""
    return order_flow.work_center_handoffs(Extracts(spark, data_dir).labor)


def routing_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each order followed its routing."""
    return order_flow.routing_conformance(
        *read_extracts(spark, data_dir, "labor", "routing")
    )


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct routes taken by each material's orders."""
    return order_flow.route_variants(Extracts(spark, data_dir).labor)


def ovs_current_cost_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outside-processing cost to quote, including materials purchased in only one quarter."""
    tables = read_extracts(spark, data_dir, "ovs_orders", "routing", "quarter_calendar")
    return outside_processing.latest_plausible_cost(
        outside_processing.quarterly_costs(*tables), "circular"
    )


def ovs_spend_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down quarterly outside-processing spend by line category."""
    return outside_processing.ovs_spend_breakdown(
        *read_extracts(spark, data_dir, "ovs_orders", "routing")
    )


def purchase_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase price with the material's previous price."""
    return prices.purchase_price_change(
        *read_extracts(spark, data_dir, "purchase_history", "frames")
    )


def price_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each material's price across periods."""
    return prices.price_carry_forward(Extracts(spark, data_dir).purchase_history)


def purchase_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained index of purchase prices."""
    return prices.purchase_price_index(Extracts(spark, data_dir).purchase_history)


def price_inliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that remain after removing price outliers per material."""
    return price_rules.apply_price_rule(
        Extracts(spark, data_dir).purchase_history, price_rules.REMOVE_OUTLIERS
    )


def material_cost_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute material costs, removing outliers iteratively until convergence."""
    return price_rules.material_cost_converged(
        Extracts(spark, data_dir).purchase_history
    )


def newest_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's latest vendor within the ten most recent periods."""
    tables = read_extracts(
        spark,
        data_dir,
        "vendor_history",
        "purchase_history",
        "frames",
        "extra_exclusions",
    )
    return vendors.vendor_within_periods(*tables, newest=True)


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's total, current and sole-source materials."""
    return vendors.vendor_scorecard(Extracts(spark, data_dir).vendor_history)


def vendor_switch_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor change with the price before and after."""
    return vendors.vendor_switch_price_effect(
        *read_extracts(spark, data_dir, "vendor_history", "purchase_history")
    )


def vendor_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor name variant to a canonical name."""
    return vendors.vendor_name_groups(Extracts(spark, data_dir).vendor_history)


def work_order_actual_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booked cost and component cost of each work order."""
    return costing.work_order_actual_cost(
        *read_extracts(spark, data_dir, "labor", "bom_lines", "purchase_history")
    )


def bom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-level codes and detect cycles in the bills of materials."""
    return bills.bom_levels(Extracts(spark, data_dir).bom_lines)


def bom_critical_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assembly's critical-path lead time in days."""
    bom_lines, labor, routing = read_extracts(
        spark, data_dir, "bom_lines", "labor", "routing"
    )
    return bills.bom_critical_lead_time(
        bom_lines, order_flow.material_lead_time(labor, routing)
    )


def component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity of each component required by each quarter's orders."""
    return bills.component_demand(*read_extracts(spark, data_dir, "bom_lines", "labor"))


def vendor_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the end products that depend on each vendor."""
    return bills.vendor_where_used(
        *read_extracts(spark, data_dir, "bom_lines", "vendor_history")
    )


def material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly material requirements for open sales orders."""
    sales, bom_lines, labor, routing = read_extracts(
        spark, data_dir, "sales_orders", "bom_lines", "labor", "routing"
    )
    return planning.material_requirements(
        sales, bom_lines, order_flow.material_lead_time(labor, routing)
    )


def work_center_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining planned hours for open sales orders, by work center and due week."""
    tables = read_extracts(
        spark, data_dir, "sales_orders", "labor", "routing", "burden_rates"
    )
    return planning.work_center_backlog(*tables)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles of each material."""
    return sketches.approx_price_quartiles(Extracts(spark, data_dir).purchase_history)


def approx_frequent_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently booked materials per work center."""
    return sketches.approx_frequent_materials(Extracts(spark, data_dir).labor)


def _work_order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor_hours.work_order_hours(
        *read_extracts(spark, data_dir, "labor", "burden_rates")
    )
