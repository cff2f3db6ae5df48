"""Aggregation and deduplication queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.operators import aggregates, grouped, quantiles
from millrace.plans.price_rules import REMOVE_OUTLIERS
from millrace.plans.prices import priced_purchases
from millrace.sources.extracts import Extracts

GROUP_SUM_SQL = """
SELECT material, order_id, coalesce(sum(hours_worked), 0) AS hours_worked
FROM labor WHERE material IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hours booked on each order."""
    return aggregates.group_sum(
        Extracts(spark, data_dir).labor, ["material", "order_id"], "hours_worked"
    )


GROUP_MEAN_SQL = """
SELECT material, operation, avg(po_price) AS po_price
FROM ovs_orders WHERE material IS NOT NULL AND operation IS NOT NULL AND po_price IS NOT NULL GROUP BY ALL
"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean unit price of each outside operation."""
    return aggregates.group_mean(
        Extracts(spark, data_dir).ovs_orders, ["material", "operation"], "po_price"
    )


GROUP_AVERAGE_MULTI_SQL = """
SELECT work_center, avg(labor_rate) AS labor_rate, avg(overhead_rate) AS overhead_rate
FROM labor WHERE work_center IS NOT NULL AND coalesce(labor_rate, overhead_rate) IS NOT NULL GROUP BY ALL
"""


def group_average_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean labor and overhead rates booked at each work center."""
    return aggregates.group_mean(
        Extracts(spark, data_dir).labor, ["work_center"], "labor_rate", "overhead_rate"
    )


GROUP_TIME_SPAN_SQL = """
SELECT order_id, operation, min(end_ts) AS first_ts, max(end_ts) AS last_ts
FROM labor WHERE order_id IS NOT NULL AND operation IS NOT NULL AND end_ts IS NOT NULL GROUP BY ALL
"""


def group_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last booking timestamps per order and operation."""
    return aggregates.group_time_span(
        Extracts(spark, data_dir).labor, ["order_id", "operation"], "end_ts"
    )


GLOBAL_MAX_SQL = "SELECT max(end_ts) AS latest_ts FROM labor"


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest end timestamp across all bookings."""
    return Extracts(spark, data_dir).labor.agg(F.max("end_ts").alias("latest_ts"))


GROUP_QUARTILES_SQL = """
SELECT material, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3, q3 - q1 AS iqr
FROM @period_purchases WHERE material IS NOT NULL AND price IS NOT NULL GROUP BY material
"""


def group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact price quartiles and interquartile range of each material."""
    prices_df = priced_purchases(Extracts(spark, data_dir).purchase_history)
    quartiles_df = quantiles.group_quantiles(
        prices_df, ["material"], "price", quantiles.QUARTILES
    )
    return quartiles_df.withColumn("iqr", col("q3") - col("q1"))


GROUP_TWO_LEVEL_SQL = f"SELECT material, avg(hours_worked) AS hours_worked FROM ({GROUP_SUM_SQL}) GROUP BY ALL"


def group_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours per order for each material."""
    return aggregates.group_mean(
        group_sum(spark, data_dir), ["material"], "hours_worked"
    )


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM routing"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the routing rows."""
    return Extracts(spark, data_dir).routing.distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT material FROM ovs_orders"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct materials that have outside-processing orders."""
    return Extracts(spark, data_dir).ovs_orders.select("material").distinct()


GROUP_ROBUST_MEAN_SQL = (
    "SELECT material, avg(price) AS price FROM @price_inliers_by_group GROUP BY ALL"
)


def group_robust_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each material's mean price over the full history, excluding outliers."""
    return quantiles.group_robust_mean(
        priced_purchases(Extracts(spark, data_dir).purchase_history),
        ["material"],
        "price",
    )


GROUPED_MAP_SQL = """
SELECT row_seq, material, price, quantile_cont(price, 0.25) OVER own AS q1, quantile_cont(price, 0.75) OVER own AS q3
FROM @period_purchases WHERE material IS NOT NULL AND price IS NOT NULL
WINDOW own AS (PARTITION BY material)
QUALIFY price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
"""


def grouped_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each material's price outliers across all periods using a grouped map."""
    prices_df = priced_purchases(Extracts(spark, data_dir).purchase_history).select(
        "row_seq", "material", "price"
    )
    return grouped.grouped_map(prices_df, ["material"], REMOVE_OUTLIERS)
