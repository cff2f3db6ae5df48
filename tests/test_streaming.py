"""Streaming job tests, most of which process two batches with a failure and restart during the second."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from millrace.sources.extracts import read_feed
from millrace.sources.schemas import (
    BURDEN_RATES,
    LABOR,
    PURCHASE_HISTORY,
    VENDOR_HISTORY,
)
from millrace.sources.store import IDS_PER_PARTITION_SETTING, Store
from millrace.streaming import bookings, load, orders, purchases
from tests.support import assert_rows_equal, extract, frame, settings, watched


@pytest.fixture
def replay(spark, store, stop_after, tmp_path):
    def run_with_restart(start_query, layouts, columns, batch1, batch2, fail_after):
        def process_batch(*rows_per_feed):
            for layout, column_names, rows in zip(layouts, columns, rows_per_feed):
                extract(spark, layout, column_names, rows).write.parquet(
                    str(tmp_path / layout.name), "append"
                )
            streams = (
                read_feed(spark, tmp_path / layout.name, layout) for layout in layouts
            )
            start_query(
                *streams, store=Store(spark, store.root.path)
            ).awaitTermination()

        process_batch(*batch1)
        stop_after(fail_after)
        with pytest.raises(StreamingQueryException, match="power cut"):
            process_batch(*batch2)
        process_batch()

    return run_with_restart


@pytest.fixture
def replay_labor(replay):
    return lambda start_query, columns, batch1, batch2, fail_after: replay(
        start_query, [LABOR], [columns], [batch1], [batch2], fail_after
    )


def test_late_booking_updates_load_for_past_month(spark, store, replay_labor):
    start_query = partial(
        load.track_monthly_load,
        burden_rates=extract(spark, BURDEN_RATES, "burden_rate", [(1,), (2,)]),
    )
    batch1 = [
        ("A", "Period 01 2021", 1),
        ("A", "Period 06 2023", 2),
        ("unlisted", "Period 06 2023", 4),
    ]
    batch2 = [("A", "Period 01 2021", 8), ("A", "Period 01 2021", None), ("A", "#", 16)]
    replay_labor(
        start_query,
        "work_center fiscal_period hours_worked",
        batch1,
        batch2,
        load.MONTHLY_LOAD,
    )
    assert_rows_equal(
        store.table(load.MONTHLY_LOAD).read(),
        [("A", "01 21", 3, 9), ("A", "06 23", 1, 2)],
    )


def test_sliding_windows_start_at_midnight_and_include_late_bookings(
    store, replay_labor
):
    batch1 = [("2023-03-12 00:00", 1)]
    batch2 = [("2023-03-11 23:59", 2)]
    replay_labor(
        partial(load.track_sliding_load, days=2),
        "end_ts hours_worked",
        batch1,
        batch2,
        load.SLIDING_LOAD,
    )
    expected = [
        ("A", date(2023, 3, 10), 1, 2),
        ("A", date(2023, 3, 11), 2, 3),
        ("A", date(2023, 3, 12), 1, 1),
    ]
    assert_rows_equal(store.table(load.SLIDING_LOAD).read(), expected)


def test_deduplication_keeps_first_occurrence(store, replay_labor):
    batch1 = [
        (1, "2021-01-01", 1, None),
        (2, "2021-01-01", 1, None),
        (3, None, 1, None),
    ]
    batch2 = [
        (4, "2021-01-01", 1, None),
        (5, None, 1, None),
        (6, "2021-01-01", -1, None),
        (7, "2021-01-01", None, 1),
    ]
    replay_labor(
        bookings.pass_first_arrivals,
        "row_seq end_ts hours_worked labor_rate",
        batch1,
        batch2,
        bookings.CLEAN_BOOKINGS_TABLE,
    )
    clean_df = store.table(bookings.CLEAN_BOOKINGS_TABLE).read()
    assert set(LABOR.columns) <= set(clean_df.columns)
    assert_rows_equal(clean_df.select("row_seq"), [(1,), (3,), (6,), (7,)])


def test_deduplication_keeps_distinct_bookings_on_hash_collision(store, replay_labor):
    # Spark's hash skips nulls, so moving the 1 between these columns produces the same hash.
    batch1 = [(1, 1, None, None), (2, None, 1, None), (3, 1, None, None)]
    batch2 = [(4, None, None, 1), (4, None, None, 1), (5, None, 1, None)]
    columns = "row_seq hours_worked labor_rate labor_cost"
    replay_labor(
        bookings.pass_first_arrivals,
        columns,
        batch1,
        batch2,
        bookings.CLEAN_BOOKINGS_TABLE,
    )
    assert_rows_equal(
        store.table(bookings.CLEAN_BOOKINGS_TABLE).read().select("row_seq"),
        [(1,), (2,), (4,)],
    )


def test_deduplication_treats_signed_zeros_as_equal(store, replay_labor):
    replay_labor(
        bookings.pass_first_arrivals,
        "row_seq hours_worked",
        [(1, -0.0)],
        [(2, 0.0)],
        bookings.CLEAN_BOOKINGS_TABLE,
    )
    assert_rows_equal(
        store.table(bookings.CLEAN_BOOKINGS_TABLE).read().select("row_seq"), [(1,)]
    )


def test_deduplication_has_low_write_amplification(spark, store, tmp_path):
    template_df = extract(spark, LABOR, "row_seq", [(0,)])
    feed_path = tmp_path / "feed"
    batch_size = 20_000
    for batch_index in range(2):
        batch_df = spark.range(
            batch_index * batch_size, (batch_index + 1) * batch_size, numPartitions=2
        ).crossJoin(template_df)
        order_id = (col("id") % (2 * batch_size - 100)).cast("string")
        batch_df.withColumns({"row_seq": col("id"), "order_id": order_id}).drop(
            "id"
        ).write.parquet(str(feed_path), "append")
        with watched(spark, tmp_path / f"log{batch_index}") as activity:
            bookings.pass_first_arrivals(
                read_feed(spark, feed_path, LABOR), store
            ).awaitTermination()
    assert (
        store.table(bookings.CLEAN_BOOKINGS_TABLE).read().count()
        == 2 * batch_size - 100
    )
    assert sum(task.bytes_written for task in activity.tasks) < 100 * batch_size


def test_deduplication_does_not_rescan_batch_for_months_or_recompute_hashes(
    spark, store, tmp_path
):
    feed_path, batch_size = tmp_path / "feed", 1000
    for batch_index, row_count in enumerate([1, batch_size]):
        extract(
            spark, LABOR, "order_id", [(str(n),) for n in range(row_count)]
        ).write.parquet(str(feed_path), "append")
        with watched(spark, tmp_path / f"log{batch_index}") as activity:
            bookings.pass_first_arrivals(
                read_feed(spark, feed_path, LABOR), store
            ).awaitTermination()
    clean_df = store.table(bookings.CLEAN_BOOKINGS_TABLE).read()
    assert clean_df.columns == LABOR.columns and clean_df.count() == batch_size
    assert sum(task.rows_read for task in activity.tasks) < 4.1 * batch_size
    (count_plan,) = (plan for plan in activity.plans if "partial_count" in plan)
    assert "ReadSchema: struct<content_hash:bigint>" in count_plan


def test_deduplication_handles_month_boundaries_and_extreme_dates(
    spark, store, tmp_path
):
    timestamps = [
        None,
        "2023-01-31 23:59:59.999999",
        "2023-03-01",
        "1582-10-10",
        "-0044-03-15",
        "+12023-01-01",
    ]
    feed_path = tmp_path / "feed"
    original_rows = list(enumerate(timestamps))
    for rows in (
        original_rows + original_rows,
        [],
        [(row_seq + 10, ts) for row_seq, ts in original_rows] + [(20, "2023-02-01")],
    ):
        labor_df = extract(spark, LABOR, "row_seq operation_text", rows)
        labor_df.withColumn(
            "end_ts", col("operation_text").cast("timestamp_ntz")
        ).write.parquet(str(feed_path), "append")
        bookings.pass_first_arrivals(
            read_feed(spark, feed_path, LABOR), store
        ).awaitTermination()
    assert_rows_equal(
        store.table(bookings.CLEAN_BOOKINGS_TABLE).read().select("row_seq"),
        [(n,) for n in (0, 1, 2, 3, 4, 5, 20)],
    )


def test_empty_first_batch_does_not_block_later_batches(store, replay_labor):
    replay_labor(
        bookings.pass_first_arrivals,
        "row_seq",
        [],
        [(1,), (2,)],
        bookings.CLEAN_BOOKINGS_TABLE,
    )
    assert_rows_equal(
        store.table(bookings.CLEAN_BOOKINGS_TABLE).read().select("row_seq"), [(1,)]
    )


def test_late_booking_adds_hours_without_overwriting_latest_operation(
    store, replay_labor
):
    batch1 = [(1, "2023-01-05", "20"), (2, "2023-01-05", None)]
    batch2 = [(3, "2023-01-02", "10")]
    replay_labor(
        orders.track_order_progress,
        "row_seq end_ts operation",
        batch1,
        batch2,
        orders.ORDER_PROGRESS,
    )
    assert_rows_equal(
        store.table(orders.ORDER_PROGRESS).read(),
        [("1", 3, 3, datetime(2023, 1, 2), datetime(2023, 1, 5), None, "A")],
    )


def test_late_booking_merges_two_sessions(store, replay_labor):
    batch1 = [("2023-01-01",), ("2023-01-07",), ("2023-01-10 00:00:01",)]
    batch2 = [("2023-01-04",)]
    replay_labor(
        orders.track_order_sessions, "end_ts", batch1, batch2, orders.ORDER_SESSIONS
    )
    after_gap_ts = datetime(2023, 1, 10, 0, 0, 1)
    expected = [
        ("1", "A", datetime(2023, 1, 1), datetime(2023, 1, 7), 3, 3),
        ("1", "A", after_gap_ts, after_gap_ts, 1, 1),
    ]
    assert_rows_equal(store.table(orders.ORDER_SESSIONS).read(), expected)


def test_overrun_alert_is_emitted_once_per_order(spark, store, replay_labor):
    planned_hours_df = frame(
        spark, "material string, planned_hours_per_unit double", [("M", 1.0)]
    )
    batch1 = [(1, "a", 3), (2, "b", 2), (3, "c", 1)]
    batch2 = [(4, "a", -3), (5, "a", 9), (6, "b", 1), (7, "c", 1)]
    start_query = partial(orders.alert_on_overruns, planned_hours=planned_hours_df)
    replay_labor(
        start_query,
        "row_seq order_id hours_worked",
        batch1,
        batch2,
        orders.RUNNING_HOURS,
    )
    assert_rows_equal(
        store.table(orders.OVERRUN_ALERTS).read(),
        [("a", "M", 1, 3, 1), ("b", "M", 6, 3, 1)],
    )


def test_spike_detection_uses_previous_price_across_batches(store, replay):
    batch1 = [(1, "$9"), (2, "$0.07")]
    batch2 = [(3, "$0.00"), (4, "$0.70"), (5, "$6.99"), (6, "$70")]
    replay(
        purchases.alert_on_price_spikes,
        [PURCHASE_HISTORY],
        ["row_seq price_text"],
        [batch1],
        [batch2],
        purchases.LAST_PRICES,
    )
    assert_rows_equal(
        store.table(purchases.PRICE_SPIKES).read(),
        [(4, "012023", "M", 0.7, 0.07), (6, "012023", "M", 70, 6.99)],
    )


def test_prices_join_to_vendors_regardless_of_arrival_order(store, replay):
    batch1 = [(1, "early", "$1"), (2, "revised", "*"), (3, "alone", "$3")], [
        (7, "revised", "second"),
        (8, "late", "L"),
    ]
    batch2 = [(4, "late", "$4")], [
        (5, "revised", "first"),
        (9, "early", None),
        (10, "late", "other"),
    ]
    layouts = [PURCHASE_HISTORY, VENDOR_HISTORY]
    columns = ["row_seq material price_text", "row_seq material vendor"]
    replay(
        purchases.match_prices_with_vendors,
        layouts,
        columns,
        batch1,
        batch2,
        purchases.FIRST_VENDORS,
    )
    assert_rows_equal(
        store.table(purchases.PRICES_WITH_VENDORS).read().drop("period_key"),
        [
            (1, "early", 1, None, 9),
            (2, "revised", None, "first", 5),
            (3, "alone", 3, None, None),
            (4, "late", 4, "L", 8),
        ],
    )


@pytest.mark.parametrize(
    "start", [orders.track_order_sessions, bookings.pass_first_arrivals]
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, start):
    def measure_rows_read(num_months):
        feed_path = tmp_path / f"feed{num_months}"
        store = Store(spark, tmp_path / f"store{num_months}")
        history = [
            (str(100 * month + n), f"2023-{month:02d}-01")
            for month in range(1, num_months + 1)
            for n in range(100)
        ]
        for batch_index, rows in enumerate([history, history[-10:]]):
            extract(spark, LABOR, "order_id end_ts", rows).write.parquet(
                str(feed_path), "append"
            )
            with watched(
                spark, tmp_path / f"log{num_months}-{batch_index}"
            ) as activity:
                start(read_feed(spark, feed_path, LABOR), store).awaitTermination()
        return sum(task.rows_read for task in activity.tasks)

    with settings(spark, {IDS_PER_PARTITION_SETTING: "100"}):
        assert measure_rows_read(10) <= 1.1 * measure_rows_read(1)
