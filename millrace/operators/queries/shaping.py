"""Projection, rename, update, union and unpivot queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.operators import columns
from millrace.sources.extracts import Extracts, read_extracts

SELECT_COLUMNS_SQL = "SELECT order_id, operation, material, end_ts FROM labor"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each booking's order, operation, material and end timestamp. Only these columns are read."""
    return Extracts(spark, data_dir).labor.select(
        "order_id", "operation", "material", "end_ts"
    )


SELECT_BY_POSITION_SQL = "SELECT #1, #2, #3 FROM routing"


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first three routing columns, which identify a step."""
    return columns.select_by_position(Extracts(spark, data_dir).routing, 0, 3)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (material_text, operation_text) FROM labor"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text columns from the bookings."""
    return Extracts(spark, data_dir).labor.drop("material_text", "operation_text")


RENAME_COLUMNS_SQL = (
    "SELECT * RENAME (po_price AS unit_price, po_amount AS line_value) FROM ovs_orders"
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the price and amount columns of the outside-processing lines descriptive names."""
    return Extracts(spark, data_dir).ovs_orders.withColumnsRenamed(
        {"po_price": "unit_price", "po_amount": "line_value"}
    )


RENAME_BY_POSITION_SQL = "SELECT * FROM bom_lines AS line(assembly, part, quantity)"


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the BOM columns by position to ``assembly``, ``part`` and ``quantity``."""
    return Extracts(spark, data_dir).bom_lines.toDF("assembly", "part", "quantity")


TAG_LITERAL_SQL = "SELECT *, 'USD' AS currency FROM ovs_orders"


def tag_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant currency column to the outside-processing lines."""
    return Extracts(spark, data_dir).ovs_orders.withColumn("currency", lit("USD"))


UPDATE_WHERE_SQL = """
SELECT * REPLACE (if(labor_run_unit IN ('h', 'HR'), 'H', labor_run_unit) AS labor_run_unit) FROM routing
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nonstandard hour units in the routings, which the plan would otherwise treat as minutes."""
    unit = col("labor_run_unit")
    return Extracts(spark, data_dir).routing.withColumn(
        "labor_run_unit", when(unit.isin("h", "HR"), "H").otherwise(unit)
    )


UNION_ALL_SQL = (
    "SELECT * FROM purchase_history UNION ALL BY NAME SELECT * FROM vendor_history"
)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the purchase and vendor histories by column name. Each row has either a price or a vendor."""
    return columns.union_all(
        read_extracts(spark, data_dir, "purchase_history", "vendor_history")
    )


UNPIVOT_MEASURES_SQL = """
SELECT row_seq, unnest(['labor_cost', 'overhead_cost']) AS cost_type, unnest([labor_cost, overhead_cost]) AS amount
FROM labor
"""


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cost columns into one row per booking and cost type."""
    return Extracts(spark, data_dir).labor.unpivot(
        "row_seq", ["labor_cost", "overhead_cost"], "cost_type", "amount"
    )
