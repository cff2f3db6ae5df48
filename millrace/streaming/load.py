"""Streaming work-center load aggregates. Late bookings update the month or windows they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.fiscal import month_label
from millrace.functions.numeric import total
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import filter_not_null
from millrace.plans.bookings import dated_bookings
from millrace.plans.work_centers import order_bookings
from millrace.sources.store import Store
from millrace.streaming.sinks import start_upsert_sink

MONTHLY_LOAD = "monthly_load"
SLIDING_LOAD = "sliding_load"


def build_booking_aggregates() -> list[Column]:
    return [count("*").alias("bookings"), total("hours_worked").alias("hours_worked")]


def track_monthly_load(
    labor: DataFrame, burden_rates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate bookings and hours by fiscal month for each work center in the static ``burden_rates``."""
    key_columns = ["work_center", "month_label"]
    rated_bookings = order_bookings(labor).join(
        burden_rates, "work_center", "left_semi"
    )
    with_month = filter_not_null(
        with_columns_evaluated_once(
            rated_bookings, month_label=month_label("fiscal_period")
        ),
        "month_label",
    )
    totals = with_month.groupBy(*key_columns).agg(*build_booking_aggregates())
    return start_upsert_sink(
        totals,
        store,
        MONTHLY_LOAD,
        key_columns,
        "try_cast(right(month_label, 2) AS INT)",
        interval,
    )


def track_sliding_load(
    labor: DataFrame, store: Store, interval: str | None = None, days: int = 7
) -> StreamingQuery:
    """Aggregate bookings and hours per work center over sliding windows of ``days`` days, starting each midnight."""
    windows = dated_bookings(labor, "work_center").groupBy(
        "work_center", window("end_ts", f"{days} days", "1 day")
    )
    window_start = col("window.start").cast("date").alias("window_start")
    totals = windows.agg(*build_booking_aggregates()).select(
        "work_center", window_start, "bookings", "hours_worked"
    )
    return start_upsert_sink(
        totals,
        store,
        SLIDING_LOAD,
        ["work_center", "window_start"],
        "year(window_start)",
        interval,
    )
