"""Report tables published alongside the marts. Each job overwrites its tables and reads the result back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from millrace.jobs.marts import build_mart, get_required_extracts
from millrace.plans import bills, costing, listings, sketches
from millrace.session import run_concurrently
from millrace.sources.extracts import Extracts
from millrace.sources.store import Store

QUOTE_COSTS = "quote_costs"
ASSEMBLY_COSTS = "assembly_costs"
BOM_EXPLOSION = "bom_explosion"
LOOPING_ASSEMBLIES = "looping_assemblies"
LABOR_LISTING = "labor_in_period_order"
ORDER_SKETCHES = "order_sketches"
PROFIT_AND_LOSS = "profit_and_loss"
MARGIN_REVIEW = "margin_review"

_QUOTE_INPUT_MARTS = ("material_actual_cost", "ovs_current_cost", "planned_hours")


def publish_quote_costs(extracts: Extracts, results: Store) -> DataFrame:
    """Publish one row of quoting metrics per material."""
    *metric_marts, vendors = _build_marts_concurrently(
        extracts, *_QUOTE_INPUT_MARTS, "last_vendor"
    )
    quotes = costing.quote_cost_table(
        costing.material_metrics(*metric_marts), vendors, extracts.labor
    )
    return results.table(QUOTE_COSTS).replace(quotes)


def publish_assembly_costs(extracts: Extracts, results: Store) -> DataFrame:
    """Publish the quoting metrics rolled up through the bills of materials (BOMs)."""
    metrics = costing.material_metrics(
        *_build_marts_concurrently(extracts, *_QUOTE_INPUT_MARTS)
    )
    return results.table(ASSEMBLY_COSTS).replace(
        bills.bom_cost_rollup(extracts.bom_lines, metrics)
    )


def publish_margin_review(extracts: Extracts, results: Store) -> DataFrame:
    """Publish the assembly costs and a margin review that compares them with customer prices."""
    sales, labor = extracts.open("sales_orders", "labor")
    review = costing.quote_margin_review(
        sales, publish_assembly_costs(extracts, results), labor
    )
    return results.table(MARGIN_REVIEW).replace(review)


def publish_bom_explosion(extracts: Extracts, results: Store) -> DataFrame:
    """Publish the BOM explosion and a separate table of the assemblies excluded because of a cycle."""
    cyclic_df = results.table(LOOPING_ASSEMBLIES).replace(
        bills.cyclic_assemblies(extracts.bom_lines)
    )
    return results.table(BOM_EXPLOSION).replace(
        bills.bom_explosion(extracts.bom_lines, cyclic_df)
    )


def publish_labor_listing(extracts: Extracts, results: Store) -> DataFrame:
    """Publish all bookings in fiscal period order.

    Reading the output files in filename order yields rows sorted by line number.
    """
    return results.table(LABOR_LISTING).replace(
        listings.labor_in_period_order(extracts.labor)
    )


def publish_order_sketches(extracts: Extracts, results: Store) -> DataFrame:
    """Publish one order sketch per work center and month, and return count estimates from the stored sketches."""
    stored_sketches = results.table(ORDER_SKETCHES).replace(
        sketches.order_sketches(extracts.labor)
    )
    return sketches.approx_distinct_orders(stored_sketches)


def publish_profit_and_loss(extracts: Extracts, results: Store) -> DataFrame:
    """Publish revenue, cost and profit per customer and quarter."""
    tables = extracts.open(
        "sales_orders",
        "labor",
        "routing",
        "burden_rates",
        "ovs_orders",
        "purchase_history",
        "bom_lines",
    )
    return results.table(PROFIT_AND_LOSS).replace(
        costing.customer_profit_and_loss(*tables)
    )


def _build_marts_concurrently(extracts: Extracts, *mart_names: str) -> list[DataFrame]:
    extracts.open(*get_required_extracts(mart_names))
    return run_concurrently(
        extracts.spark, *(partial(build_mart, extracts, name) for name in mart_names)
    )
