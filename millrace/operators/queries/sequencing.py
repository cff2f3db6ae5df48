"""Queries for window functions, first and last rows per group, and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    desc_nulls_last,
    greatest,
    lag,
    lit,
)

from millrace.functions.fiscal import is_period_key, period_sort_key
from millrace.functions.numeric import relative_change
from millrace.functions.temporal import elapsed_days
from millrace.operators import aggregates, periods
from millrace.operators.ordered import following, previous, scan_groups, with_position
from millrace.plans.work_centers import monthly_hours
from millrace.sources.extracts import Extracts, read_extracts

WINDOW_LAG_SQL = """
SELECT *, lag(vendor) OVER (PARTITION BY material ORDER BY row_seq) AS previous_vendor FROM vendor_history
"""


def window_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the material's previous vendor to each vendor history row."""
    history_df = Extracts(spark, data_dir).vendor_history
    return scan_groups(
        history_df, ["material"], ["row_seq"], previous_vendor=previous("vendor")
    )


WINDOW_LEAD_SQL = """
SELECT row_seq, order_id, work_center, lead(work_center) OVER (PARTITION BY order_id ORDER BY row_seq) AS next_center
FROM labor
"""


def window_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the work center of the next booking on the same order."""
    bookings_df = Extracts(spark, data_dir).labor.select(
        "row_seq", "order_id", "work_center"
    )
    return scan_groups(
        bookings_df, ["order_id"], ["row_seq"], next_center=following("work_center")
    )


WINDOW_CIRCULAR_LAG_SQL = """
SELECT work_center, month_start, worked AS hours_worked,
       coalesce(lag(worked) OVER (PARTITION BY work_center ORDER BY month_start),
                arg_max(worked, month_start) OVER (PARTITION BY work_center)) AS baseline_hours
FROM @monthly_hours
"""


def window_circular_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work center's monthly hours with the previous month's; the first month wraps around to the last."""
    baseline = periods.circular_lag(
        "hours_worked", Window.partitionBy("work_center").orderBy("month_start")
    )
    return monthly_hours(Extracts(spark, data_dir).labor).withColumn(
        "baseline_hours", baseline
    )


PERIOD_CHANGE_SQL = """
SELECT work_center, month_start, worked AS hours_worked,
       coalesce(nullif(round_even((worked - earlier) / earlier * 100, 0) / 100, 'NaN'::DOUBLE), 0) AS delta_pct
FROM (SELECT *, lag(worked) OVER (PARTITION BY work_center ORDER BY month_start) AS earlier FROM @monthly_hours)
"""


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in each work center's hours from its previous month with bookings."""
    previous_hours = lag("hours_worked").over(
        Window.partitionBy("work_center").orderBy("month_start")
    )
    return monthly_hours(Extracts(spark, data_dir).labor).withColumn(
        "delta_pct", relative_change("hours_worked", previous_hours)
    )


WINDOW_GAP_DAYS_SQL = """
SELECT *, greatest(date_sub('day', lag(last_ts) OVER (PARTITION BY material ORDER BY first_ts, order_id), first_ts), 0)
          AS gap_days
FROM (SELECT material, order_id, min(end_ts) AS first_ts, max(end_ts) AS last_ts
      FROM labor WHERE material IS NOT NULL AND order_id IS NOT NULL AND end_ts IS NOT NULL GROUP BY ALL)
"""


def window_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each order's start and the end of the material's previous order; 0 if they overlap."""
    orders_df = aggregates.group_time_span(
        Extracts(spark, data_dir).labor, ["material", "order_id"], "end_ts"
    )
    lagged_df = scan_groups(
        orders_df, ["material"], ["first_ts", "order_id"], ended_ts=previous("last_ts")
    )
    return lagged_df.select(
        *orders_df.columns,
        greatest(elapsed_days("ended_ts", "first_ts"), lit(0)).alias("gap_days"),
    )


WINDOW_GROUP_MEAN_SQL = """
SELECT work_center, month_start, worked AS hours_worked, avg(worked) OVER (PARTITION BY work_center) AS mean_hours
FROM @monthly_hours
"""


def window_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work center's hours per calendar month, along with its monthly mean."""
    mean_hours = avg("hours_worked").over(Window.partitionBy("work_center"))
    return monthly_hours(Extracts(spark, data_dir).labor).withColumn(
        "mean_hours", mean_hours
    )


KEEP_LAST_SQL = """
SELECT row_seq, order_id, fiscal_period, operation FROM labor
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY order_id)
"""


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last booking received for each order."""
    bookings_df = Extracts(spark, data_dir).labor.select(
        "row_seq", "order_id", "fiscal_period", "operation"
    )
    return aggregates.keep_last(bookings_df, ["order_id"], ["row_seq"])


KEEP_FIRST_SQL = "SELECT * FROM vendor_history QUALIFY row_seq = min(row_seq) OVER (PARTITION BY material)"


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first vendor reported for each material."""
    return aggregates.keep_first(
        Extracts(spark, data_dir).vendor_history, ["material"], ["row_seq"]
    )


SORT_ASCENDING_SQL = "SELECT row_seq, end_ts, row_number() OVER (ORDER BY end_ts, row_seq) AS line_no FROM labor"


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the bookings by end timestamp, ascending with nulls last."""
    bookings_df = Extracts(spark, data_dir).labor.select("row_seq", "end_ts")
    return with_position(bookings_df, [asc_nulls_last("end_ts"), "row_seq"], "line_no")


SORT_DESCENDING_SQL = """
SELECT row_seq, hours_worked, row_number() OVER (ORDER BY hours_worked DESC, row_seq) AS line_no FROM labor
"""


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the bookings by hours worked, descending with nulls last."""
    bookings_df = Extracts(spark, data_dir).labor.select("row_seq", "hours_worked")
    return with_position(
        bookings_df, [desc_nulls_last("hours_worked"), "row_seq"], "line_no"
    )


SORT_BY_PERIOD_SQL = """
SELECT row_seq, period_key, material, price_text, row_number() OVER (ORDER BY from_oldest, row_seq) AS line_no
FROM @period_purchases
"""


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the purchases by period, oldest first."""
    purchases_df = Extracts(spark, data_dir).purchase_history.filter(is_period_key())
    return with_position(
        purchases_df.withColumn("order", period_sort_key()),
        ["order", "row_seq"],
        "line_no",
    ).drop("order")


SORT_BY_CALENDAR_SQL = r"""
WITH line AS (
    SELECT *, try_cast(regexp_extract(fiscal_period, '\b[0-9]{2}\b') AS INT) AS mm FROM ovs_orders
), spend AS (
    SELECT if(mm BETWEEN 1 AND 12, 'Q' || ((mm + 2) // 3), 'nan') || ' '
               || coalesce(nullif(regexp_extract(fiscal_period, '[0-9]{2}$'), ''), 'nan') AS quarter_label,
           material, coalesce(sum(po_amount), 0) AS po_amount
    FROM line WHERE mm IS NOT NULL AND material IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT * FROM quarter_calendar
    QUALIFY row_number() OVER (PARTITION BY quarter_label ORDER BY cal_year, cal_month) = 1
)
SELECT spend.*, row_number() OVER (ORDER BY cal_year, cal_month, quarter_label, material) AS line_no
FROM spend LEFT JOIN calendar USING (quarter_label)
"""


def sort_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outside-processing spend per quarter and material, numbered in quarter calendar order."""
    po_lines_df, calendar_df = read_extracts(
        spark, data_dir, "ovs_orders", "quarter_calendar"
    )
    spend_df = aggregates.group_sum(
        periods.with_quarter_label(po_lines_df),
        ["quarter_label", "material"],
        "po_amount",
    )
    numbered_df = with_position(
        periods.with_calendar_order(spend_df, calendar_df),
        ["calendar_order", "material"],
        "line_no",
    )
    return numbered_df.drop("calendar_order")


TAKE_PERIODS_SQL = "SELECT row_seq, period_key, material, price_text FROM @period_purchases WHERE from_newest <= 5"


def take_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases from the five most recent periods."""
    return periods.take_periods(Extracts(spark, data_dir).purchase_history, 5)
