"""Streaming jobs for work orders: progress tracking, sessionization and overrun alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.numeric import is_finite, null_to_zero
from millrace.functions.temporal import elapsed_hours
from millrace.operators.filters import filter_assigned
from millrace.operators.ordered import running_sum, scan_groups
from millrace.operators.skew import find_hot_keys, salted_join
from millrace.plans.bookings import dated_bookings
from millrace.scratch import save
from millrace.sources.store import Store, partition_by_id_range
from millrace.streaming.load import build_booking_aggregates
from millrace.streaming.sinks import (
    start_batch_sink,
    start_upsert_sink,
    union_with_stored_rows,
)

ORDER_PROGRESS = "order_progress"
ORDER_SESSIONS = "order_sessions"
OVERRUN_ALERTS = "overrun_alerts"
RUNNING_HOURS = "running_hours"

SESSION_GAP_HOURS = 72
OVERRUN_FACTOR = 2
OVERRUN_TOLERANCE = 1e-9

_SESSION_KEY = ["order_id", "work_center"]
_ORDER_KEY = ["order_id", "material"]


def track_order_progress(
    labor: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Track each order's hours and latest operation and work center. Late bookings never roll its progress back."""
    orders = (
        dated_bookings(labor, "order_id")
        .groupBy("order_id")
        .agg(
            *build_booking_aggregates(),
            F.min("end_ts").alias("first_ts"),
            F.max(struct("end_ts", "row_seq", "operation", "work_center")).alias(
                "latest"
            ),
        )
    )
    latest_fields = {
        "last_ts": "end_ts",
        "current_operation": "operation",
        "current_work_center": "work_center",
    }
    progress = orders.withColumns(
        {name: col("latest")[field] for name, field in latest_fields.items()}
    ).drop("latest")
    return start_upsert_sink(
        progress,
        store,
        ORDER_PROGRESS,
        ["order_id"],
        partition_by_id_range("order_id"),
        interval,
    )


def track_order_sessions(
    labor: DataFrame,
    store: Store,
    interval: str | None = None,
    gap_hours: int = SESSION_GAP_HOURS,
) -> StreamingQuery:
    """Sessionize bookings by order and work center. A gap of more than ``gap_hours`` ends a session.

    A late booking can bridge two stored sessions, which Spark's session windows cannot emit without
    a watermark. Instead, each batch merges its bookings with the stored sessions and upserts the result.
    """
    sessions_table = store.table(ORDER_SESSIONS)
    partitioning = partition_by_id_range("order_id")

    def write_batch(batch: DataFrame, label: str) -> None:
        # Bookings in the same gap-sized time bucket always share a session, so they can be pre-aggregated.
        time_bucket = floor(
            elapsed_hours(lit("1970-01-01").cast("timestamp_ntz"), "end_ts") / gap_hours
        )
        spans = batch.groupBy(*_SESSION_KEY, time_bucket.alias("slot")).agg(
            F.min("end_ts").alias("first_ts"),
            F.max("end_ts").alias("last_ts"),
            *build_booking_aggregates(),
        )
        sessions = _merge_spans(
            union_with_stored_rows(spans, sessions_table, _SESSION_KEY, label),
            gap_hours,
        )
        sessions_table.merge(sessions, _SESSION_KEY, label, partition_by=partitioning)

    bookings = dated_bookings(labor, *_SESSION_KEY).select(
        *_SESSION_KEY, "end_ts", "hours_worked"
    )
    return start_batch_sink(bookings, store, ORDER_SESSIONS, write_batch, interval)


def alert_on_overruns(
    labor: DataFrame,
    planned_hours: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per order, at the first booking where cumulative hours exceed twice the planned hours.

    ``planned_hours`` is static, ideally a stored table. Batches must arrive in ``row_seq`` order.
    """
    alerts_table = store.table(OVERRUN_ALERTS)
    totals_table = store.table(RUNNING_HOURS)
    hours_per_unit = col("planned_hours_per_unit")
    quantity = col("operation_qty")
    valid_plans = planned_hours.filter(is_finite(hours_per_unit) & (hours_per_unit > 0))

    def write_batch(batch: DataFrame, label: str) -> None:
        bookings = salted_join(batch, valid_plans, ["material"]).withColumns(
            {
                "budget_hours": when(quantity > 0, hours_per_unit * quantity),
                "alerted": lit(False),
            }
        )
        combined = union_with_stored_rows(bookings, totals_table, _ORDER_KEY, label)
        hot_keys = find_hot_keys(batch, _ORDER_KEY)
        running_totals = scan_groups(
            combined,
            _ORDER_KEY,
            ["is_new", "row_seq"],
            hot_keys,
            running_hours=running_sum("hours"),
        )
        exceeds_threshold = (
            col("running_hours") - OVERRUN_FACTOR * col("budget_hours")
            > OVERRUN_TOLERANCE
        )
        orders = running_totals.groupBy(*_ORDER_KEY).agg(
            F.sum("hours").alias("hours"),
            F.max("alerted").alias("alerted"),
            F.min(
                when(
                    exceeds_threshold,
                    struct("row_seq", "running_hours", "budget_hours"),
                )
            ).alias("overrun"),
        )
        orders = save(orders)
        has_overrun = col("overrun").isNotNull()
        updated_totals = orders.withColumn(
            "alerted", col("alerted") | has_overrun
        ).drop("overrun")
        totals_table.merge(
            updated_totals,
            _ORDER_KEY,
            label,
            partition_by=partition_by_id_range("order_id"),
        )
        alerts_table.append(
            orders.filter(has_overrun & ~col("alerted")).select(
                *_ORDER_KEY, "overrun.*"
            ),
            label,
        )

    bookings = filter_assigned(labor, *_ORDER_KEY).select(
        *_ORDER_KEY, "row_seq", quantity, null_to_zero("hours_worked").alias("hours")
    )
    return start_batch_sink(bookings, store, OVERRUN_ALERTS, write_batch, interval)


def _merge_spans(spans: DataFrame, gap_hours: int) -> DataFrame:
    """Merge time spans that overlap or are at most ``gap_hours`` apart, per order and work center."""
    window = Window.partitionBy(*_SESSION_KEY).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "is_break",
        col("first_ts") > max_previous_end + make_dt_interval(hours=lit(gap_hours)),
    )
    sessions = flagged_spans.withColumn(
        "session", count_if("is_break").over(window)
    ).groupBy(*_SESSION_KEY, "session")
    return sessions.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("bookings").alias("bookings"),
        F.sum("hours_worked").alias("hours_worked"),
    ).drop("session")
