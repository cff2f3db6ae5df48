"""Work order flow analysis: process times, wait times, work center handoffs and route variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    min_by,
    percentile,
    sort_array,
    struct,
    when,
)

from millrace.functions import ColumnOrName
from millrace.functions.numeric import null_to_zero
from millrace.functions.temporal import (
    duration_days,
    elapsed_days,
    elapsed_hours,
    minus_days,
)
from millrace.functions.text import concat_label, parse_integer
from millrace.operators.aggregates import group_mean, group_time_span
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import (
    LOOKBACK_DAYS,
    drop_sentinel,
    filter_not_null,
    lacks_sentinel,
)
from millrace.operators.ordered import group_total, previous, rank_in_group, scan_groups
from millrace.operators.periods import fill_days
from millrace.operators.quantiles import group_quantiles
from millrace.operators.skew import HotKeys, find_hot_keys, salted_join
from millrace.plans.bookings import dated_bookings
from millrace.scratch import save, save_and_count

PROCESS_PHASE = "PROCESS DAYS"
WAIT_PHASE = "WAIT DAYS"
PATH_SEPARATOR = ">"

_DIRECT = ("material", "order_id", "std_text_key")


def newest_step_end() -> Column:
    """Return an aggregate for the latest end time of any direct booking, which anchors the lookback window.

    The result is cast to a string to avoid time zone conversion.
    """
    return F.max(when(lacks_sentinel(*_DIRECT), col("end_ts"))).cast("string")


def step_days(
    labor: DataFrame, lookback_days: int = LOOKBACK_DAYS, until: str | None = None
) -> DataFrame:
    """Compute ``process_days`` and the preceding ``wait_days`` for each order step in the lookback window.

    Pass a precomputed `newest_step_end` as ``until`` to avoid an extra scan.
    """
    until = lit(until or labor.agg(newest_step_end()).first()[0]).cast("timestamp_ntz")
    recent_bookings = drop_sentinel(labor, *_DIRECT).filter(
        col("end_ts") > minus_days(until, lookback_days)
    )
    step_keys = [*_DIRECT, "operation"]
    parsed_ids = {
        "order_number": parse_integer("order_id"),
        "operation_number": parse_integer("operation"),
    }
    steps, step_count = save_and_count(
        filter_not_null(
            with_columns_evaluated_once(
                group_time_span(recent_bookings, step_keys, "end_ts"), **parsed_ids
            ),
            *parsed_ids,
        )
    )
    hot_keys = find_hot_keys(steps, ["order_number"], step_count)
    with_previous = scan_groups(
        steps,
        ["order_number"],
        ["operation_number", *step_keys],
        hot_keys,
        ready_ts=previous("last_ts"),
    )
    return with_previous.select(
        *step_keys,
        *parsed_ids,
        duration_days("first_ts", "last_ts").alias("process_days"),
        greatest(elapsed_days("ready_ts", "first_ts"), lit(0)).alias("wait_days"),
    )


def average_step_days(
    labor: DataFrame, lookback_days: int = LOOKBACK_DAYS, until: str | None = None
) -> DataFrame:
    """Average `step_days` per material, text key and operation, rounded down to whole days."""
    keys = ["material", "std_text_key", "operation"]
    measures = ["process_days", "wait_days"]
    steps = step_days(labor, lookback_days, until).withColumn(
        "operation", col("operation_number")
    )
    return group_mean(steps, keys, *measures).withColumns(
        {name: floor(name) for name in measures}
    )


def process_wait_days(
    labor: DataFrame,
    routing: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    until: str | None = None,
) -> DataFrame:
    """Return average process and wait days, unpivoted to two rows per routing row with recent bookings."""
    keys = ["material", "operation"]
    routed_steps = average_step_days(labor, lookback_days, until).join(
        routing.select(*keys), keys
    )
    wide = routed_steps.select(
        "material",
        concat_label(col("std_text_key"), "(", col("operation"), ")").alias("op_label"),
        "operation",
        col("process_days").alias(PROCESS_PHASE),
        col("wait_days").alias(WAIT_PHASE),
    )
    return wide.unpivot(
        ["material", "op_label", "operation"],
        [PROCESS_PHASE, WAIT_PHASE],
        "phase",
        "days",
    )


def material_lead_time(
    labor: DataFrame, routing: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each material's lead time as the sum of process and wait days over its routed operations.

    An operation with several text keys is counted once, using its highest average process and wait days.
    """
    keys = ["material", "operation"]
    operations = (
        average_step_days(labor, lookback_days)
        .groupBy(*keys)
        .agg(
            F.max("process_days").alias("process_days"),
            F.max("wait_days").alias("wait_days"),
        )
    )
    operation_days = col("process_days") + col("wait_days")
    return (
        operations.join(routing.select(*keys).distinct(), keys)
        .groupBy("material")
        .agg(
            count("*").alias("operations"),
            F.sum("process_days").alias("process_days"),
            F.sum("wait_days").alias("wait_days"),
            F.sum(operation_days).alias("lead_days"),
            min_by("operation", struct(-operation_days, "operation")).alias(
                "slowest_operation"
            ),
        )
    )


def order_cycle_times(labor: DataFrame) -> DataFrame:
    """Compute the median, 90th percentile and maximum order cycle time (first to last booking) per material."""
    orders = group_time_span(
        dated_bookings(labor, "material", "order_id"),
        ["material", "order_id"],
        "end_ts",
    )
    cycle_days = duration_days("first_ts", "last_ts")
    # An exact percentile keeps one counter per distinct value, which is safe because whole days have low cardinality.
    quantiles = percentile(cycle_days, [0.5, 0.9])
    return orders.groupBy("material").agg(
        count("*").alias("orders"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
        F.max(cycle_days).alias("max_days"),
    )


def open_orders_by_day(labor: DataFrame) -> DataFrame:
    """Report work in progress as the number of started, finished and open orders on each calendar day."""
    orders = group_time_span(dated_bookings(labor, "order_id"), ["order_id"], "end_ts")
    events = orders.unpivot([], ["first_ts", "last_ts"], "event", "event_ts")
    daily_counts = events.groupBy(col("event_ts").cast("date").alias("work_date")).agg(
        count_if(col("event") == "first_ts").alias("started"),
        count_if(col("event") == "last_ts").alias("finished"),
    )
    open_at_day_end = F.sum(col("started") - col("finished")).over(
        Window.orderBy("work_date")
    )
    return fill_days(daily_counts, [], "work_date").withColumn(
        "open_orders", open_at_day_end + col("finished")
    )


def work_center_arrivals(
    labor: DataFrame, order_keys: list[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the bookings where an order enters a different work center, with the previous booking in ``before``."""
    bookings = dated_bookings(labor, *order_keys, "work_center").select(
        *order_keys, "work_center", "end_ts", "row_seq"
    )
    previous_booking = previous(struct("work_center", "end_ts"))
    with_previous = scan_groups(
        bookings, order_keys, ["end_ts", "row_seq"], hot_keys, before=previous_booking
    )
    return with_previous.filter(
        ~col("work_center").eqNullSafe(col("before.work_center"))
    )


def work_center_handoffs(labor: DataFrame) -> DataFrame:
    """Compute handoff counts and the mean and median gap in hours for each pair of work centers."""
    pair_keys = ["from_center", "to_center"]
    handoffs = filter_not_null(
        work_center_arrivals(labor, ["order_id"]), "before"
    ).select(
        col("before.work_center").alias("from_center"),
        col("work_center").alias("to_center"),
        "order_id",
        elapsed_hours("before.end_ts", "end_ts").alias("gap"),
    )
    handoffs = save(handoffs)
    stats = handoffs.groupBy(*pair_keys).agg(
        count("*").alias("handoffs"),
        count_distinct("order_id").alias("orders"),
        avg("gap").alias("mean_gap_hours"),
    )
    return stats.join(
        group_quantiles(handoffs, pair_keys, "gap", {"median_gap_hours": 0.5}),
        pair_keys,
    )


def route_variants(labor: DataFrame) -> DataFrame:
    """Rank the work center paths taken by each material's orders, most frequent first."""
    order_keys = ["material", "order_id"]
    hot_orders = find_hot_keys(dated_bookings(labor, *order_keys), order_keys)
    segments = work_center_arrivals(labor, order_keys, hot_orders).withColumnRenamed(
        "work_center", "path"
    )
    if hot_orders:
        # Pre-aggregate by day to spread skewed orders across tasks, so the final task only receives path strings.
        segments = _concat_path_segments(
            segments, *order_keys, col("end_ts").cast("date").alias("day")
        )
    paths = _concat_path_segments(segments, *order_keys)
    ranked = scan_groups(
        paths.groupBy("material", "path").agg(count("*").alias("orders")),
        ["material"],
        [desc("orders"), "path"],
        find_hot_keys(dated_bookings(labor, "material"), ["material"]),
        variant_rank=rank_in_group(),
        all_orders=group_total("orders"),
    )
    share = col("orders") / col("all_orders")
    return ranked.select(
        "material", "path", "orders", share.alias("order_share"), "variant_rank"
    )


def routing_conformance(labor: DataFrame, routing: DataFrame) -> DataFrame:
    """Compare each order with its material's routing and count skipped, unplanned and out-of-sequence steps."""
    order_keys = ["order_id", "material"]
    bookings = dated_bookings(labor, *order_keys)
    parsed_bookings = with_columns_evaluated_once(
        bookings, operation=parse_integer("operation")
    )
    steps = group_time_span(parsed_bookings, [*order_keys, "operation"], "end_ts")
    planned_steps = (
        filter_not_null(routing, "material", "operation")
        .select("material", "operation")
        .distinct()
    )
    hot_keys = find_hot_keys(bookings, ["material"])
    flagged = salted_join(
        steps,
        planned_steps.withColumn("is_planned", lit(True)),
        ["material", "operation"],
        "left",
        hot_keys,
    )
    sort_cols = ["first_ts", "operation"]
    with_previous = scan_groups(
        flagged,
        order_keys,
        sort_cols,
        find_hot_keys(bookings, order_keys),
        step_before=previous("operation"),
    )
    orders = with_previous.groupBy(*order_keys).agg(
        count("*").alias("booked_steps"),
        count("is_planned").alias("matched"),
        count_if(col("operation") < col("step_before")).alias("backward_moves"),
    )
    planned_counts = planned_steps.groupBy("material").agg(count("*").alias("planned"))
    return salted_join(orders, planned_counts, ["material"], "left", hot_keys).select(
        *order_keys,
        "booked_steps",
        null_to_zero("planned").alias("planned_steps"),
        (null_to_zero("planned") - col("matched")).alias("missing_steps"),
        (col("booked_steps") - col("matched")).alias("unplanned_steps"),
        "backward_moves",
    )


def _concat_path_segments(segments: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Concatenate each group's ``path`` segments in time order, keeping the first one's ``end_ts`` and ``row_seq``."""
    sorted_segments = sort_array(collect_list(struct("end_ts", "row_seq", "path")))
    first = sorted_segments[0]
    path = array_join(sorted_segments["path"], PATH_SEPARATOR)
    return segments.groupBy(*group_cols).agg(
        first.end_ts.alias("end_ts"), first.row_seq.alias("row_seq"), path.alias("path")
    )
