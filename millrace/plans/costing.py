"""Costing reports: quote costs, actual work order costs and customer profitability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    last,
    lit,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from millrace.functions.fiscal import parse_period_key, period_sort_key
from millrace.functions.numeric import infinity_to_null, null_to_zero, total
from millrace.functions.text import UNASSIGNED, is_assigned
from millrace.operators.columns import union_all
from millrace.operators.filters import LOOKBACK_DAYS, filter_assigned, filter_not_null
from millrace.operators.quantiles import group_quantiles
from millrace.operators.skew import salted_join
from millrace.plans.bookings import work_orders
from millrace.plans.outside_processing import STEP_KEYS, dated_lines, outside_steps
from millrace.plans.prices import price_levels
from millrace.scratch import save

_ORDER_KEYS = ["material", "order_id"]
_COSTS = ("labor_cost", "overhead_cost", "ovs_cost", "material_cost")


def material_metrics(
    actual_costs: DataFrame, ovs_costs: DataFrame, planned_hours: DataFrame
) -> DataFrame:
    """Combine purchase cost, outside-processing cost and planned hours for each material in any input."""
    combined = union_all([actual_costs, ovs_costs, planned_hours])
    metric_cols = ("actual_cost", "ovs_cost", "planned_hours_per_unit")
    return combined.groupBy("material").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def plant_hourly_rate(labor: DataFrame) -> Column:
    """Return labor plus overhead cost per hour across all complete bookings, as a scalar subquery."""
    complete_bookings = filter_not_null(
        labor, "labor_cost", "overhead_cost", "hours_worked"
    )
    total_cost = F.sum(col("labor_cost") + col("overhead_cost"))
    return complete_bookings.agg(
        null_to_zero(try_divide(total_cost, F.sum("hours_worked")))
    ).scalar()


def quote_cost_table(
    metrics: DataFrame, last_vendors: DataFrame, labor: DataFrame
) -> DataFrame:
    """Enrich `material_metrics` with the last vendor and the unit conversion cost at the plant's hourly rate."""
    hours = infinity_to_null(null_to_zero("planned_hours_per_unit"))
    conversion_cost = (
        null_to_zero("ovs_cost") + hours * plant_hourly_rate(labor)
    ).alias("conversion_cost")
    with_vendor = filter_assigned(metrics, "material").join(
        last_vendors, "material", "left"
    )
    return with_vendor.select(
        "material",
        "actual_cost",
        "last_vendor",
        "ovs_cost",
        "planned_hours_per_unit",
        conversion_cost,
    )


def work_order_actual_cost(
    labor: DataFrame, bom_lines: DataFrame, purchase_history: DataFrame
) -> DataFrame:
    """Compute each order's booked cost and its direct component cost, priced as of its start quarter."""
    booked_cost = (total("labor_cost") + total("overhead_cost")).alias("booked_cost")
    orders = _orders_by_quarter(labor, booked_cost)
    component_costs = component_unit_costs(orders, bom_lines, purchase_history)
    return salted_join(orders, component_costs, ["material", "quarter"], "left").select(
        "order_id",
        "material",
        "quantity",
        "booked_cost",
        null_to_zero(col("quantity") * col("component_unit_cost")).alias(
            "component_cost"
        ),
        null_to_zero("unpriced_lines").alias("unpriced_lines"),
    )


def component_unit_costs(
    orders: DataFrame, bom_lines: DataFrame, purchase_history: DataFrame
) -> DataFrame:
    """Compute the direct component cost per unit for each ``material`` and ``quarter`` in ``orders``."""
    valid_lines = filter_not_null(bom_lines, "material", "component").filter(
        col("qty_per") > 0
    )
    lines = valid_lines.groupBy("material", "component").agg(
        F.sum("qty_per").alias("qty_per"), count("*").alias("lines")
    )
    _, period = parse_period_key()
    prices = price_levels(purchase_history.filter(period.between(1, 4)))
    prices = prices.select(
        col("material").alias("component"), period_sort_key().alias("quarter"), "level"
    )
    priced_lines = _join_level_as_of(
        _expand_to_order_quarters(lines, orders), prices, ["component"]
    )
    return priced_lines.groupBy("material", "quarter").agg(
        F.sum(col("qty_per") * col("level")).alias("component_unit_cost"),
        F.sum(when(col("level").isNull(), col("lines"))).alias("unpriced_lines"),
    )


def outside_unit_costs(
    orders: DataFrame, routing: DataFrame, ovs_orders: DataFrame
) -> DataFrame:
    """Compute the outside-processing cost per unit for each ``material`` and ``quarter`` in ``orders``."""
    non_rework_lines = dated_lines(ovs_orders.filter(col("po_price") > 0)).filter(
        ~col("is_rework")
    )
    lines = non_rework_lines.withColumn(
        "quarter", col("fiscal_year") * 100 + col("quarter_no")
    )
    prices = group_quantiles(lines, [*STEP_KEYS, "quarter"], "po_price", {"level": 0.5})
    priced_steps = _join_level_as_of(
        _expand_to_order_quarters(outside_steps(routing), orders), prices, STEP_KEYS
    )
    return priced_steps.groupBy("material", "quarter").agg(
        F.sum("level").alias("outside_unit_cost")
    )


def customer_profit_and_loss(
    sales_orders: DataFrame,
    labor: DataFrame,
    routing: DataFrame,
    burden_rates: DataFrame,
    ovs_orders: DataFrame,
    purchase_history: DataFrame,
    bom_lines: DataFrame,
) -> DataFrame:
    """Compute revenue (net of returns), cost and profit per customer and calendar quarter of shipment.

    A work order's cost is allocated to its sales lines in proportion to quantity. Cost allocated to an
    open line is reported under a null quarter, as work in progress. Orders without a sales line and
    bookings without an order are reported under the `UNASSIGNED` customer in the quarter worked, or a
    null quarter if undated. This ensures every booking's cost is counted exactly once.

    A missing booking cost defaults to hours times the booking's rate; the overhead rate falls back to the
    work center's burden rate. Components and outside steps use the median price as of the order's start.
    Two columns show where missing data overstates profit: ``unpriced_lines`` is the allocated count of
    BOM lines without a price, and ``uncosted_revenue`` is revenue from lines whose order has no bookings.
    """
    costs = _order_costs(
        labor, routing, burden_rates, ovs_orders, purchase_history, bom_lines
    )
    quantity = col("quantity")
    customer = coalesce("customer", lit(UNASSIGNED)).alias("customer")
    sales = sales_orders.groupBy(
        *_ORDER_KEYS, customer, trunc("ship_date", "quarter").alias("period")
    ).agg(
        total(when(col("ship_date").isNotNull(), quantity * col("unit_price"))).alias(
            "revenue"
        ),
        total(when(quantity > 0, quantity)).alias("units"),
    )
    sales = save(sales)
    order_units = (
        sales.filter(col("units") > 0)
        .groupBy(*_ORDER_KEYS)
        .agg(F.sum("units").alias("all_units"))
    )
    costs = save(costs.join(order_units, _ORDER_KEYS, "left"))
    allocated = salted_join(sales, costs, _ORDER_KEYS, "left").withColumn(
        "share", col("units") / col("all_units")
    )
    unallocated = costs.filter(col("all_units").isNull()).withColumns(
        {"customer": lit(UNASSIGNED), "period": col("finished"), "share": lit(1.0)}
    )
    quarter_cols = year("period").alias("work_year"), F.quarter("period").alias(
        "quarter_no"
    )
    customer_totals = (
        union_all([allocated, unallocated])
        .groupBy("customer", *quarter_cols)
        .agg(
            count_if((col("share") > 0) & col("order_id").isNotNull()).alias("orders"),
            total("revenue").alias("revenue"),
            *(
                total(col("share") * col(name)).alias(name)
                for name in (*_COSTS, "unpriced_lines")
            ),
            total(when(col("labor_cost").isNull(), col("revenue"))).alias(
                "uncosted_revenue"
            ),
        )
    )
    profit = col("revenue") - sum(map(col, _COSTS))
    return customer_totals.withColumns(
        {"profit": profit, "margin": try_divide(profit, "revenue")}
    )


def quote_margin_review(
    sales_orders: DataFrame, assembly_costs: DataFrame, labor: DataFrame
) -> DataFrame:
    """Compare each customer's latest price for a material with its rolled-up cost to find items to requote.

    ``shortfall`` is the loss at that price on the quantity ordered in the last 210 days of the data.
    """
    lines = filter_not_null(
        filter_assigned(sales_orders, "customer", "material"), "order_date"
    )
    lines = lines.filter((col("quantity") > 0) & (col("unit_price") > 0))
    is_recent = (
        col("order_date")
        > lines.agg(date_sub(F.max("order_date"), LOOKBACK_DAYS)).scalar()
    )
    prices = lines.groupBy("customer", "material").agg(
        max_by("unit_price", struct("order_date", "row_seq")).alias("latest_price"),
        total(when(is_recent, col("quantity"))).alias("recent_qty"),
    )
    unit_cost = (
        col("material_cost")
        + col("ovs_cost")
        + col("labor_hours") * plant_hourly_rate(labor)
    )
    costs = assembly_costs.select(
        "material", unit_cost.alias("unit_cost"), "fully_priced"
    )
    unit_loss = col("unit_cost") - col("latest_price")
    return salted_join(save(prices), costs, ["material"], "left").select(
        *prices.columns,
        "unit_cost",
        coalesce("fully_priced", lit(False)).alias("fully_priced"),
        (col("unit_cost") / col("latest_price")).alias("cost_to_price"),
        (col("recent_qty") * when(unit_loss <= 0, 0.0).otherwise(unit_loss)).alias(
            "shortfall"
        ),
    )


def _order_costs(
    labor: DataFrame,
    routing: DataFrame,
    burden_rates: DataFrame,
    ovs_orders: DataFrame,
    purchase_history: DataFrame,
    bom_lines: DataFrame,
) -> DataFrame:
    """Compute each work order's costs and ``finished`` quarter. Indirect bookings are aggregated by quarter."""
    center_rates = burden_rates.groupBy("work_center").agg(
        avg("burden_rate").alias("center_rate")
    )
    hours = col("hours_worked")
    is_direct = is_assigned("material") & is_assigned("order_id")
    work_quarter = trunc(col("end_ts").cast("date"), "quarter")
    grouped = labor.join(center_rates, "work_center", "left").groupBy(
        *(when(is_direct, col(name)).alias(name) for name in _ORDER_KEYS),
        when(~is_direct, work_quarter).alias("indirect"),
    )
    orders = grouped.agg(
        total(coalesce("labor_cost", hours * col("labor_rate"))).alias("labor_cost"),
        total(
            coalesce("overhead_cost", hours * coalesce("overhead_rate", "center_rate"))
        ).alias("overhead_cost"),
        greatest(F.max("operation_qty"), lit(0)).alias("made"),
        (year(F.min(work_quarter)) * 100 + F.quarter(F.min(work_quarter))).alias(
            "quarter"
        ),
        F.max(work_quarter).alias("finished"),
    )
    orders = save(orders)
    join_keys = ["material", "quarter"]
    unit_costs = component_unit_costs(orders, bom_lines, purchase_history).join(
        outside_unit_costs(orders, routing, ovs_orders), join_keys, "full"
    )
    quantity = col("made")
    purchase_costs = {
        "ovs_cost": quantity * col("outside_unit_cost"),
        "material_cost": quantity * col("component_unit_cost"),
    }
    costed_orders = salted_join(orders, unit_costs, join_keys, "left").withColumns(
        purchase_costs
    )
    return costed_orders.select(*_ORDER_KEYS, "finished", *_COSTS, "unpriced_lines")


def _orders_by_quarter(labor: DataFrame, *measures: Column) -> DataFrame:
    """Return work orders with their start ``quarter``, encoded the same way as `period_sort_key`."""
    quarter = year("start_ts") * 100 + F.quarter("start_ts")
    orders = work_orders(labor, *measures).withColumns(
        {"quarter": quarter, "quantity": null_to_zero("quantity")}
    )
    return save(orders.drop("start_ts", "hours"))


def _expand_to_order_quarters(requirements: DataFrame, orders: DataFrame) -> DataFrame:
    """Replicate each material's requirements once per quarter with orders, rather than once per order."""
    return requirements.join(
        orders.select("material", "quarter").distinct(), "material"
    )


def _join_level_as_of(
    requirements: DataFrame, prices: DataFrame, keys: list[str]
) -> DataFrame:
    """As-of join each requirement to the latest price ``level`` for its key in or before its ``quarter``.

    Prices are forward-filled across the quarters of each key, which allows an equi-join on the quarter.
    """
    requirements = save(requirements)
    join_keys = [*keys, "quarter"]
    timeline = (
        union_all([requirements.select(*join_keys), prices])
        .groupBy(*join_keys)
        .agg(F.max("level").alias("level"))
    )
    effective_price = last("level", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("quarter")
    )
    return salted_join(
        requirements, timeline.withColumn("level", effective_price), join_keys
    )
