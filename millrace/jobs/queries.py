"""Query wrappers for the publishing jobs.

Each reads a directory of extracts, publishes to a new scratch store and reads the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import refresh, reports
from millrace.jobs.marts import MARTS, publish_marts
from millrace.jobs.validation import validate_inputs
from millrace.sources.extracts import Extracts
from millrace.sources.store import Store


def _publish_and_read(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    results = Store.scratch(spark)
    publish_marts(
        Extracts(spark, data_dir), [mart], results, Store.scratch(spark, "quarantine")
    )
    return results.table(MARTS[mart].table).read()


def work_center_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per work center and fiscal month, with each work center's monthly average."""
    return _publish_and_read(spark, data_dir, "work_center_load")


def process_wait_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average processing and wait days per routing step, based on recent bookings."""
    return _publish_and_read(spark, data_dir, "process_wait_days")


def ovs_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outside-processing costs and cost changes per material and quarter."""
    return _publish_and_read(spark, data_dir, "ovs_cost_trend")


def ovs_current_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outside-processing cost to quote for each material."""
    return _publish_and_read(spark, data_dir, "ovs_current_cost")


def purchase_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase prices and price changes per material and period."""
    return _publish_and_read(spark, data_dir, "purchase_price_trend")


def material_actual_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's recent mean purchase price, excluding outliers."""
    return _publish_and_read(spark, data_dir, "material_actual_cost")


def last_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published vendor for each material."""
    return _publish_and_read(spark, data_dir, "last_vendor")


def work_order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual hours per unit for each work order."""
    return _publish_and_read(spark, data_dir, "work_order_hours")


def planned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned hours per unit for each material."""
    return _publish_and_read(spark, data_dir, "planned_hours")


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return the row count of each mart."""
    results = Store.scratch(spark)
    quarantine = Store.scratch(spark, "quarantine")
    return refresh.refresh_marts(Extracts(spark, data_dir), results, quarantine).drop(
        "attempt"
    )


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, unassigned, valid and malformed values in each parsed column."""
    return validate_inputs(
        Extracts(spark, data_dir), Store.scratch(spark, "quarantine")
    )


def quote_cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per material with all of its quoting metrics."""
    return reports.publish_quote_costs(Extracts(spark, data_dir), Store.scratch(spark))


def bom_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assembly's quoting metrics, rolled up across all BOM levels."""
    return reports.publish_assembly_costs(
        Extracts(spark, data_dir), Store.scratch(spark)
    )


def quote_margin_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's latest price for a material with its rolled-up cost."""
    return reports.publish_margin_review(
        Extracts(spark, data_dir), Store.scratch(spark)
    )


def customer_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and profit per customer and quarter."""
    return reports.publish_profit_and_loss(
        Extracts(spark, data_dir), Store.scratch(spark)
    )


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every component of each acyclic assembly, with its total quantity."""
    return reports.publish_bom_explosion(
        Extracts(spark, data_dir), Store.scratch(spark)
    )


def labor_in_period_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings, numbered in fiscal period order."""
    return reports.publish_labor_listing(
        Extracts(spark, data_dir), Store.scratch(spark)
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct work order counts per work center and month, with rollup totals."""
    return reports.publish_order_sketches(
        Extracts(spark, data_dir), Store.scratch(spark)
    )
