"""Join and lookup queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import parse_step_number
from millrace.operators import aggregates, joins
from millrace.operators.skew import salted_join
from millrace.plans import bookings
from millrace.plans.outside_processing import STEP_KEYS
from millrace.plans.prices import priced_purchases
from millrace.sources.extracts import read_extracts

JOIN_LEFT_LOOKUP_SQL = """
SELECT material, operation, routing.std_text_key, work_center, burden_rate
FROM routing LEFT JOIN burden_rates ON routing.std_text_key IS NOT DISTINCT FROM burden_rates.std_text_key
"""


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each routing step to every work center and rate listed for its text key."""
    routing_df, rates_df = read_extracts(spark, data_dir, "routing", "burden_rates")
    return joins.join_null_safe(
        routing_df.select(*STEP_KEYS, "std_text_key"), rates_df, ["std_text_key"]
    )


JOIN_LEFT_MULTIKEY_SQL = r"""
SELECT material, operation, std_text_key, po_price
FROM routing LEFT JOIN (
    SELECT material, trunc(operation::DECIMAL(38, 28))::BIGINT AS operation, avg(po_price) AS po_price FROM ovs_orders
    WHERE regexp_full_match(ovs_orders.operation, '[0-9]{1,9}(\.[0-9]+)?') AND po_price IS NOT NULL GROUP BY ALL
) USING (material, operation)
"""


def join_left_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routing step with its mean outside-processing price, if any."""
    return _steps_with_prices(spark, data_dir, "left")


JOIN_MATCHED_SQL = (
    f"SELECT * FROM ({JOIN_LEFT_MULTIKEY_SQL}) WHERE po_price IS NOT NULL"
)


def join_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the routing steps purchased from outside vendors, with their mean price."""
    return _steps_with_prices(spark, data_dir, "inner")


JOIN_NATURAL_SQL = """
SELECT booked.*, setup
FROM (SELECT material, std_text_key, sum(hours_worked) AS hours_worked FROM labor GROUP BY ALL) AS booked
LEFT JOIN (SELECT material, std_text_key, sum(setup) AS setup FROM routing GROUP BY ALL) AS planned
  ON booked.material IS NOT DISTINCT FROM planned.material
 AND booked.std_text_key IS NOT DISTINCT FROM planned.std_text_key
"""


def join_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the booked hours per material and text key to the planned setup time."""
    labor_df, routing_df = read_extracts(spark, data_dir, "labor", "routing")
    hours_df = labor_df.groupBy("material", "std_text_key").agg(
        F.sum("hours_worked").alias("hours_worked")
    )
    return joins.join_natural(
        hours_df,
        routing_df.groupBy("material", "std_text_key").agg(
            F.sum("setup").alias("setup")
        ),
    )


JOIN_ONE_TO_ONE_SQL = """
SELECT material, price, actual_cost
FROM (SELECT material, avg(price) AS price FROM @period_purchases
      WHERE material IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
LEFT JOIN cost_overrides USING (material)
"""


def join_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each material's mean price to its cost override. Fails if a material has multiple overrides."""
    purchases_df, overrides_df = read_extracts(
        spark, data_dir, "purchase_history", "cost_overrides"
    )
    return joins.join_one_to_one(_mean_prices(purchases_df), overrides_df, ["material"])


OVERRIDE_BY_KEY_SQL = f"SELECT material, coalesce(actual_cost, price) AS actual_cost FROM ({JOIN_ONE_TO_ONE_SQL})"


def override_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's cost override, falling back to its mean price over the full history."""
    purchases_df, overrides_df = read_extracts(
        spark, data_dir, "purchase_history", "cost_overrides"
    )
    return joins.override_by_key(
        _mean_prices(purchases_df).toDF("material", "actual_cost"),
        overrides_df,
        "material",
        "actual_cost",
    )


JOIN_ANTI_SQL = (
    "SELECT * FROM purchase_history ANTI JOIN @excluded_parts ON material = part_number"
)


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases whose material is on neither exclusion list."""
    purchases_df, *exclusion_dfs = read_extracts(
        spark, data_dir, "purchase_history", "frames", "extra_exclusions"
    )
    return joins.exclude_listed(purchases_df, "material", *exclusion_dfs)


EXCLUDE_OVERHEAD_KEYS_SQL = """
SELECT row_seq, labor.std_text_key, hours_worked, count(*) AS weight
FROM labor LEFT JOIN @listed_rates AS rate ON labor.std_text_key IS NOT DISTINCT FROM rate.std_text_key
WHERE burden_rate IS DISTINCT FROM 0 GROUP BY ALL
"""


def exclude_overhead_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-overhead bookings, with a ``weight`` giving the number of times each is counted."""
    labor_df, rates_df = read_extracts(spark, data_dir, "labor", "burden_rates")
    return bookings.exclude_overhead_keys(
        labor_df.select("row_seq", "std_text_key", "hours_worked"), rates_df
    )


JOIN_MEAN_WITH_FALLBACK_SQL = """
SELECT material, operation, base_qty, coalesce(usual, base_qty) AS operation_qty
FROM routing LEFT JOIN (SELECT material, avg(operation_qty) AS usual FROM labor GROUP BY ALL) USING (material)
"""


def join_mean_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the material's mean lot size to each routing step, using the base quantity if it was never built."""
    routing_df, labor_df = read_extracts(spark, data_dir, "routing", "labor")
    return aggregates.join_mean_with_fallback(
        routing_df.select(*STEP_KEYS, "base_qty"),
        labor_df,
        "material",
        "operation_qty",
        "base_qty",
    )


def _steps_with_prices(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    routing_df, po_lines_df = read_extracts(spark, data_dir, "routing", "ovs_orders")
    prices_df = aggregates.group_mean(
        po_lines_df.withColumn("operation", parse_step_number("operation")),
        STEP_KEYS,
        "po_price",
    )
    return salted_join(
        routing_df.select(*STEP_KEYS, "std_text_key"), prices_df, STEP_KEYS, how
    )


def _mean_prices(purchase_history: DataFrame) -> DataFrame:
    return aggregates.group_mean(
        priced_purchases(purchase_history), ["material"], "price"
    )
