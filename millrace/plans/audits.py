"""Data profiling and data quality reports on the source extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, signum, when

from millrace.functions import fiscal
from millrace.functions.numeric import null_to_zero, total
from millrace.functions.temporal import elapsed_days, month_start
from millrace.functions.text import is_assigned, normalize_id, parse_integer
from millrace.operators.columns import union_all
from millrace.operators.filters import filter_not_null
from millrace.operators.joins import join_null_safe
from millrace.operators.ordered import (
    following,
    previous,
    running_max,
    running_sum,
    scan_groups,
    scan_table,
)
from millrace.operators.skew import HotKeys, find_hot_keys, salted_join
from millrace.plans.prices import COST_PERIODS
from millrace.plans.vendors import VENDOR_PERIODS
from millrace.scratch import save

LATE_DAYS = 7

MATERIAL_COLUMNS = {
    "labor": ["material"],
    "routing": ["material"],
    "ovs_orders": ["material"],
    "purchase_history": ["material"],
    "vendor_history": ["material"],
    "frames": ["part_number"],
    "extra_exclusions": ["part_number"],
    "cost_overrides": ["material"],
    "bom_lines": ["material", "component"],
    "sales_orders": ["material"],
}


class DataQualityError(ValueError):
    """Raised when the extracts fail a strict data quality check."""


def period_catalog(purchase_history: DataFrame, vendor_history: DataFrame) -> DataFrame:
    """List purchase periods with their row counts, flagging those used for material costs and vendors."""
    price_counts = purchase_history.groupBy("period_key").agg(
        count("*").alias("price_rows")
    )
    vendor_counts = vendor_history.groupBy("period_key").agg(
        count("*").alias("vendor_rows")
    )
    periods = (
        price_counts.join(vendor_counts, "period_key", "full")
        .filter(fiscal.is_period_key())
        .fillna(0)
    )
    has_prices = col("price_rows") > 0
    period_window = Window.orderBy(fiscal.period_sort_key())
    rank = count_if(has_prices).over(period_window)
    recency_rank = count_if(has_prices).over(
        Window.orderBy(fiscal.period_sort_key().desc())
    )
    year, period = fiscal.parse_period_key()
    return periods.select(
        "period_key",
        year.alias("fiscal_year"),
        period.alias("period_no"),
        "price_rows",
        "vendor_rows",
        when(has_prices, rank).cast("int").alias("period_rank"),
        (has_prices & (recency_rank <= COST_PERIODS)).alias("in_cost_window"),
        (has_prices & (rank <= VENDOR_PERIODS)).alias("in_vendor_window"),
    )


def fiscal_period_audit(labor: DataFrame, ovs_orders: DataFrame) -> DataFrame:
    """Parse each fiscal period string in both the short and long formats and flag whether the results match."""
    tables = {"labor": labor, "ovs_orders": ovs_orders}
    tagged = union_all(
        [
            table.select(lit(name).alias("table_name"), "fiscal_period")
            for name, table in tables.items()
        ]
    )
    period_counts = tagged.groupBy("table_name", "fiscal_period").agg(
        count("*").alias("row_count")
    )
    short_year, month_text = fiscal.parse_fiscal_short("fiscal_period")
    long_year, long_period = fiscal.parse_fiscal_long("fiscal_period")
    short_month = month_text.cast("int")
    formats_match = (short_month == long_period) & (
        short_year.cast("int") == long_year % 100
    )
    return period_counts.withColumns(
        {
            "short_month": short_month,
            "short_year": short_year,
            "quarter_name": fiscal.month_to_quarter(short_month),
            "long_period": long_period,
            "long_year": long_year,
            "agree": coalesce(formats_match, lit(False)),
        }
    )


def lookup_key_audit(
    burden_rates: DataFrame, routing: DataFrame, labor: DataFrame, strict: bool = False
) -> DataFrame:
    """Report duplicate lookup keys that fan out joins or inflate sums, with the number of bookings each affects.

    If ``strict`` is set, raises `DataQualityError` on any duplicate.
    """
    key_cols = ["lookup", "key_text", "operation"]

    def count_keys(count_col: str, **lookups: DataFrame) -> DataFrame:
        tagged = [
            df.withColumnRenamed(df.columns[0], "key_text").withColumn(
                "lookup", lit(lookup)
            )
            for lookup, df in lookups.items()
        ]
        return union_all(tagged).groupBy(*key_cols).agg(count("*").alias(count_col))

    duplicate_keys = count_keys(
        "copies",
        text_key=burden_rates.dropna(how="all").select("std_text_key"),
        work_center=filter_not_null(burden_rates, "work_center")
        .select("work_center", "burden_rate")
        .distinct(),
        routing_step=filter_not_null(routing, "material", "operation").select(
            "material", "operation"
        ),
    ).filter(col("copies") > 1)
    if strict and (examples := duplicate_keys.take(3)):
        raise DataQualityError(
            f"Lookup keys repeat, for example {[tuple(row) for row in examples]}"
        )
    booking_counts = count_keys(
        "bookings",
        text_key=labor.select("std_text_key"),
        work_center=labor.select("work_center"),
        routing_step=labor.select(
            "material", parse_integer("operation").alias("operation")
        ),
    )
    return join_null_safe(duplicate_keys, booking_counts, key_cols).withColumn(
        "bookings", null_to_zero("bookings")
    )


def late_booking_report(labor: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Summarize late-arriving bookings by work month, measuring delay against the ``end_ts`` high-water mark."""
    bookings = filter_not_null(labor, "end_ts").select(
        "row_seq", "end_ts", "hours_worked"
    )
    delay = elapsed_days("end_ts", "newest_ts")
    with_high_water_mark = scan_table(
        bookings, ["row_seq"], newest_ts=running_max("end_ts")
    )
    return with_high_water_mark.groupBy(month_start("end_ts").alias("month_start")).agg(
        count("*").alias("bookings"),
        count_if(delay >= late_days).alias("late_bookings"),
        total(when(delay >= late_days, col("hours_worked"))).alias("late_hours"),
        F.max(delay).alias("max_delay_days"),
    )


def material_id_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the malformed material IDs in every column of the given tables, with their normalized forms.

    Malformed IDs split a material's metrics, bypass exclusions or leave a component unpriced.
    ``is_known`` indicates whether the normalized ID already appears verbatim in any of the columns.
    """
    unpivoted = [
        table.unpivot([], table.columns, "column_name", "id").withColumn(
            "table_name", lit(name)
        )
        for name, table in tables.items()
    ]
    grouped = filter_not_null(union_all(unpivoted), "id").groupBy(
        "table_name", "column_name", col("id").alias("material")
    )
    ids = grouped.agg(count("*").alias("row_count"))
    ids = save(ids.withColumn("standard_id", normalize_id("material")))
    is_normalized = col("material") == col("standard_id")
    known_ids = (
        ids.filter(is_normalized)
        .select("standard_id", lit(True).alias("is_known"))
        .distinct()
    )
    repairs = (
        ids.filter(~is_normalized)
        .join(known_ids, "standard_id", "left")
        .fillna({"is_known": False})
    )
    return repairs.select(*ids.columns, "is_known")


def booking_reversals(labor: DataFrame) -> DataFrame:
    """Return each reversal with the booking it cancels, or null if no eligible booking remains.

    A reversal cancels an earlier unmatched booking with the same order, operation, work center and hours.
    The latest booking with the same end time takes priority. The fallback is the latest with any end time,
    but only for assigned orders, because indirect bookings are related only by their timestamp.
    """
    step_keys = ["order_id", "operation", "work_center"]
    hours = col("hours_worked")
    match_keys = [*step_keys, "hours"]
    bookings = (
        filter_not_null(labor, *step_keys)
        .filter(hours != 0)
        .select(
            "row_seq",
            *step_keys,
            "end_ts",
            F.abs(hours).alias("hours"),
            signum(hours).cast("int").alias("sign"),
        )
    )
    hot_keys = find_hot_keys(bookings, match_keys)
    is_reversal = col("sign") < 0
    candidates = salted_join(
        bookings,
        bookings.filter(is_reversal).select(*match_keys).distinct(),
        match_keys,
        "left_semi",
        hot_keys,
    )
    first_pass = _match_reversals(
        filter_not_null(candidates, "end_ts"), [*match_keys, "end_ts"], hot_keys
    )
    first_pass = save(
        union_all([first_pass, candidates.filter(col("end_ts").isNull())])
    )
    needs_fallback = col("partner").isNull() & is_assigned("order_id")
    pairs = union_all(
        [
            first_pass.filter(~needs_fallback),
            _match_reversals(
                first_pass.filter(needs_fallback).drop("partner"), match_keys, hot_keys
            ),
        ]
    )
    return pairs.filter(is_reversal).select(
        "row_seq", *match_keys, col("partner").alias("cancelled_row_seq")
    )


def _match_reversals(
    bookings: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``partner``, the ``row_seq`` of each row's matching booking or reversal.

    This works like parenthesis matching: paired rows are adjacent within the same nesting depth.
    """
    is_reversal = col("sign") < 0
    with_depth = scan_groups(
        bookings, keys, ["row_seq"], hot_keys, depth=running_sum("sign")
    )
    depth_aligned = with_depth.withColumn(
        "depth", col("depth") + is_reversal.cast("int")
    )
    neighbor_exprs = {"before": previous("row_seq"), "after": following("row_seq")}
    with_neighbors = scan_groups(
        depth_aligned, [*keys, "depth"], ["row_seq"], hot_keys, **neighbor_exprs
    )
    return with_neighbors.select(
        *bookings.columns,
        when(is_reversal, col("before")).otherwise(col("after")).alias("partner"),
    )
