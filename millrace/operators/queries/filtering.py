"""Row filtering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.text import OUTSIDE_PREFIX, REWORK_MARK
from millrace.operators import filters, quantiles
from millrace.operators.ordered import previous, scan_groups
from millrace.plans.prices import priced_purchases
from millrace.sources.extracts import Extracts

DROP_SENTINEL_SQL = """
SELECT row_seq, material, order_id FROM labor WHERE material IS DISTINCT FROM '#' AND order_id IS DISTINCT FROM '#'
"""


def drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that are not marked as indirect time."""
    bookings_df = Extracts(spark, data_dir).labor.select(
        "row_seq", "material", "order_id"
    )
    return filters.drop_sentinel(bookings_df, "material", "order_id")


FILTER_NULL_SQL = (
    "SELECT * FROM ovs_orders WHERE po_amount IS NOT NULL AND po_price IS NULL"
)


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outside-processing lines that have an amount but no unit price."""
    return filters.filter_not_null(
        Extracts(spark, data_dir).ovs_orders, "po_amount"
    ).filter(col("po_price").isNull())


EXCLUDE_SUBSTRING_SQL = "SELECT * FROM ovs_orders WHERE operation_desc IS NULL OR operation_desc NOT LIKE '%QN%'"


def exclude_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outside-processing lines that are not rework."""
    return filters.exclude_substring(
        Extracts(spark, data_dir).ovs_orders, "operation_desc", REWORK_MARK
    )


FILTER_REGEX_SQL = "SELECT * FROM routing WHERE std_text_key LIKE '21-%'"


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing steps performed by an outside vendor."""
    return Extracts(spark, data_dir).routing.filter(
        col("std_text_key").rlike(f"^{OUTSIDE_PREFIX}")
    )


FILTER_NONZERO_SQL = "SELECT row_seq, std_text_key, overhead_rate FROM labor WHERE overhead_rate IS DISTINCT FROM 0"


def filter_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings whose overhead rate is nonzero or null."""
    bookings_df = Extracts(spark, data_dir).labor.select(
        "row_seq", "std_text_key", "overhead_rate"
    )
    return bookings_df.filter(filters.is_nonzero("overhead_rate"))


DROP_NULL_ANY_SQL = "SELECT * FROM routing WHERE COLUMNS(*) IS NOT NULL"


def drop_null_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the routing steps that have a null in any column."""
    return Extracts(spark, data_dir).routing.dropna(how="any")


DROP_NULL_ALL_SQL = "SELECT * FROM @listed_rates"


def drop_null_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the burden rate rows in which every column is null. Partially populated rows are kept."""
    return Extracts(spark, data_dir).burden_rates.dropna(how="all")


DROP_NULL_SUBSET_SQL = (
    "SELECT * FROM bom_lines WHERE material IS NOT NULL AND component IS NOT NULL"
)


def drop_null_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM lines that have both a material and a component."""
    return filters.filter_not_null(
        Extracts(spark, data_dir).bom_lines, "material", "component"
    )


FILTER_TRAILING_DAYS_SQL = """
SELECT row_seq, order_id, end_ts FROM labor WHERE end_ts > (SELECT max(end_ts) FROM labor) - INTERVAL 210 DAY
"""


def filter_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings from the last 210 days of the data."""
    return filters.filter_trailing_days(
        Extracts(spark, data_dir).labor.select("row_seq", "order_id", "end_ts"),
        "end_ts",
    )


FILTER_SPIKES_SQL = """
SELECT row_seq, material, price, lag(price) OVER (PARTITION BY material ORDER BY row_seq) AS previous_price
FROM @period_purchases WHERE material IS NOT NULL AND price IS NOT NULL QUALIFY price < 10 * previous_price
"""


def filter_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases priced below ten times the material's previous price."""
    prices_df = scan_groups(
        _prices(spark, data_dir),
        ["material"],
        ["row_seq"],
        previous_price=previous("price"),
    )
    return filters.filter_spikes(prices_df, "price", "previous_price")


FILTER_IQR_OUTLIERS_SQL = "SELECT * FROM @price_inliers_by_group"


def filter_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases priced within their material's IQR fences, without using Python UDFs."""
    return quantiles.filter_iqr_outliers(
        _prices(spark, data_dir), ["material"], "price"
    )


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_purchases(Extracts(spark, data_dir).purchase_history).select(
        "row_seq", "material", "price"
    )
