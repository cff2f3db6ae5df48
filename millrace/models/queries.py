"""Query entry points that run the models on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.models import (
    anomalies,
    forecasts,
    order_hours,
    process_text,
    rework,
    routings,
    shipments,
    standards,
)
from millrace.scratch import create_scratch_path
from millrace.sources.extracts import Extracts, read_extracts
from millrace.sources.store import Store


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each material's hours per unit decrease with production experience."""
    return standards.learning_curves(Extracts(spark, data_dir).labor)


def fitted_routing_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operation's setup and run hours from the labor bookings."""
    return standards.fitted_routing_standards(Extracts(spark, data_dir).labor)


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's forecast and actual price for the latest period."""
    return forecasts.price_forecast(Extracts(spark, data_dir).purchase_history)


def work_center_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work center's forecast and actual hours for the last three months."""
    return forecasts.work_center_load_forecast(Extracts(spark, data_dir).labor)


def order_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hours for the most recent work orders."""
    labor, routing = read_extracts(spark, data_dir, "labor", "routing")
    return order_hours.order_hours_model(labor, routing, Store.scratch(spark, "model"))


def ship_date_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days until shipment for the sales lines that were open 210 days ago."""
    return shipments.ship_date_forecast(
        *read_extracts(spark, data_dir, "sales_orders", "labor", "routing")
    )


def ovs_rework_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rework risk of each outside processing step, alongside the latest year's actuals."""
    return rework.ovs_rework_risk(
        *read_extracts(spark, data_dir, "ovs_orders", "routing")
    )


def material_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster materials into eight families by process mix."""
    return routings.material_families(Extracts(spark, data_dir).routing)


def similar_routing_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unbuilt material to a previously built one with a similar routing."""
    return routings.similar_routing_donor(
        *read_extracts(spark, data_dir, "routing", "labor")
    )


def text_key_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the process family of recent and unlabelled bookings from their text."""
    return process_text.text_key_imputation(
        Extracts(spark, data_dir).labor, create_scratch_path(spark, "model")
    )


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each booking's hours, cost and timing."""
    return anomalies.booking_anomaly_scores(
        *read_extracts(spark, data_dir, "labor", "routing")
    )
