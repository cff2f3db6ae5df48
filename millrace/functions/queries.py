"""Example queries that each apply one column function to the extracts, paired with the equivalent SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from millrace.functions import fiscal, numeric, temporal, text
from millrace.operators import columns
from millrace.sources.extracts import Extracts

EXTRACT_REGEX_SQL = """
SELECT row_seq, work_center, nullif(regexp_extract(work_center, '[0-9]+'), '') AS center_number FROM labor
"""


def extract_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each booking's work center number, ignoring the surrounding text."""
    center_number = text.extract_regex("work_center", "[0-9]+")
    return Extracts(spark, data_dir).labor.select(
        "row_seq", "work_center", center_number.alias("center_number")
    )


PARSE_FISCAL_SHORT_SQL = r"""
SELECT row_seq, nullif(regexp_extract(fiscal_period, '[0-9]{2}$'), '') AS short_year,
       try_cast(regexp_extract(fiscal_period, '\b[0-9]{2}\b') AS INT) AS month_no
FROM labor
"""


def parse_fiscal_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking's year and month using the same rules as the load table."""
    year, month = fiscal.parse_fiscal_short("fiscal_period")
    return Extracts(spark, data_dir).labor.select(
        "row_seq", year.alias("short_year"), month.cast("int").alias("month_no")
    )


PARSE_FISCAL_LONG_SQL = r"""
SELECT row_seq, try_cast(regexp_extract(fiscal_period, '\s([0-9]{4})', 1) AS INT) AS fiscal_year,
       try_cast(regexp_extract(fiscal_period, '\s([0-9]{2})', 1) AS INT) AS period_no
FROM labor
"""


def parse_fiscal_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking's year and period using the same rules as the work-order table."""
    year, period = fiscal.parse_fiscal_long("fiscal_period")
    return Extracts(spark, data_dir).labor.select(
        "row_seq", year.alias("fiscal_year"), period.alias("period_no")
    )


PARSE_PERIOD_KEY_SQL = """
SELECT row_seq, right(period_key, 4)::INT AS fiscal_year, left(period_key, 2)::INT AS period_no FROM @period_purchases
"""


def parse_period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year and period of each purchase with a valid period key."""
    year, period = fiscal.parse_period_key()
    purchases = Extracts(spark, data_dir).purchase_history.filter(
        fiscal.is_period_key()
    )
    return purchases.select(
        "row_seq", year.alias("fiscal_year"), period.alias("period_no")
    )


MONTH_TO_QUARTER_SQL = f"""
SELECT *, CASE WHEN month_no BETWEEN 1 AND 12 THEN 'Q' || ((month_no + 2) // 3) END AS quarter_name
FROM ({PARSE_FISCAL_SHORT_SQL})
"""


def month_to_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each booking's fiscal quarter, which is null for the year-end period."""
    return parse_fiscal_short(spark, data_dir).withColumn(
        "quarter_name", fiscal.month_to_quarter(col("month_no"))
    )


CONCAT_LABEL_SQL = """
SELECT material, coalesce(std_text_key, 'nan') || '(' || coalesce(operation::VARCHAR, 'nan') || ')' AS op_label
FROM routing
"""


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart label for each routing step."""
    label = text.concat_label(col("std_text_key"), "(", col("operation"), ")")
    return Extracts(spark, data_dir).routing.select("material", label.alias("op_label"))


PARSE_CURRENCY_SQL = r"""
SELECT row_seq, price_text,
       try_cast(regexp_extract(translate(price_text, '$,', ''), '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS price
FROM purchase_history
"""


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each purchase's price as a double."""
    price = text.parse_currency("price_text")
    return Extracts(spark, data_dir).purchase_history.select(
        "row_seq", "price_text", price.alias("price")
    )


CAST_VALUE_SQL = r"""
SELECT material, operation, try_cast(regexp_extract(operation, '^([0-9]{1,9})(\.[0-9]+)?$', 1) AS BIGINT) AS step_no,
       trunc(po_amount)::BIGINT AS whole_dollars
FROM ovs_orders
"""


def cast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each outside-processing order line's step and amount to integers, truncating any fraction."""
    step = text.parse_step_number("operation")
    dollars = col("po_amount").cast("bigint")
    order_lines = Extracts(spark, data_dir).ovs_orders
    return order_lines.select(
        "material", "operation", step.alias("step_no"), dollars.alias("whole_dollars")
    )


PARSE_TIMESTAMP_SQL = """
SELECT row_seq, CASE WHEN regexp_full_match(fiscal_period, '(?i)Period [0-9]{2} [0-9]{4}')
                     THEN try_strptime(fiscal_period[8:], '%m %Y') END AS period_start
FROM labor
"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking's fiscal month into its start timestamp."""
    period_start = temporal.parse_timestamp("fiscal_period", "'Period' MM yyyy")
    return Extracts(spark, data_dir).labor.select(
        "row_seq", period_start.alias("period_start")
    )


ELAPSED_DAYS_SQL = f"""
SELECT row_seq, date_sub('day', period_start, end_ts) AS days_into_period
FROM labor JOIN ({PARSE_TIMESTAMP_SQL}) USING (row_seq)
"""


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days from each booking's fiscal month start to ``end_ts``; negative if charged to a later month."""
    days = temporal.elapsed_days(
        temporal.parse_timestamp("fiscal_period", "'Period' MM yyyy"), "end_ts"
    )
    return Extracts(spark, data_dir).labor.select(
        "row_seq", days.alias("days_into_period")
    )


MINUS_DAYS_SQL = (
    "SELECT row_seq, end_ts - INTERVAL 210 DAY AS lookback_start FROM labor"
)


def minus_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start of each booking's 210-day lookback window."""
    return Extracts(spark, data_dir).labor.select(
        "row_seq", temporal.minus_days("end_ts", 210).alias("lookback_start")
    )


RATIO_SQL = "SELECT row_seq, nullif(hours_worked / operation_qty, 'NaN'::DOUBLE) AS hours_per_unit FROM labor"


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's hours per unit; infinite for nonzero hours with zero quantity."""
    unit_hours = numeric.ratio("hours_worked", "operation_qty")
    return Extracts(spark, data_dir).labor.select(
        "row_seq", unit_hours.alias("hours_per_unit")
    )


ROUND_SCALED_SQL = f"SELECT row_seq, round_even(hours_per_unit * 100, 0) / 100 AS hours_per_unit FROM ({RATIO_SQL})"


def round_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each booking's hours per unit to two decimals."""
    return ratio(spark, data_dir).withColumn(
        "hours_per_unit", numeric.round_scaled("hours_per_unit")
    )


INFINITY_TO_NULL_SQL = "SELECT row_seq, hours_worked / nullif(operation_qty, 0) AS hours_per_unit FROM labor"


def infinity_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's hours per unit; null when the quantity is zero."""
    return ratio(spark, data_dir).withColumn(
        "hours_per_unit", numeric.infinity_to_null("hours_per_unit")
    )


FILL_MISSING_SQL = "SELECT row_seq, coalesce(labor_cost, hours_worked * labor_rate, 0) AS labor_cost FROM labor"


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null labor costs with hours worked times the labor rate, falling back to 0."""
    cost = numeric.null_to_zero(
        coalesce("labor_cost", col("hours_worked") * col("labor_rate"))
    )
    return Extracts(spark, data_dir).labor.select("row_seq", cost.alias("labor_cost"))


CLAMP_MIN_SQL = (
    "SELECT row_seq, if(hours_worked > 0, hours_worked, 0) AS hours_worked FROM labor"
)


def clamp_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's hours, replacing negative values (reversals) and nulls with 0."""
    return Extracts(spark, data_dir).labor.select(
        "row_seq", greatest("hours_worked", lit(0)).alias("hours_worked")
    )


HOURS_PER_UNIT_SQL = """
SELECT material, operation,
       nullif((setup + if(labor_run_unit = 'H', labor_run, labor_run / 60)) / base_qty, 'NaN'::DOUBLE) AS hours_per_unit
FROM routing
"""


def hours_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each routing step's planned hours per unit at its standard lot size."""
    unit_hours = numeric.hours_per_unit(
        "setup", "labor_run", "labor_run_unit", "base_qty"
    )
    return Extracts(spark, data_dir).routing.select(
        "material", "operation", unit_hours.alias("hours_per_unit")
    )


DOWNCAST_NUMERIC_SQL = (
    "SELECT material, component, qty_per::FLOAT AS qty_per FROM bom_lines"
)


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the numeric bill-of-materials columns to narrower types."""
    bom_lines = Extracts(spark, data_dir).bom_lines
    return bom_lines.withColumns(
        {
            field.name: columns.downcast_numeric(col(field.name), field.dataType)
            for field in bom_lines.schema
        }
    )
