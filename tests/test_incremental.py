"""Test incremental merge jobs with duplicate, late-arriving and interrupted batches."""

import pytest

from millrace.jobs import incremental
from millrace.sources.extracts import Extracts
from millrace.sources.schemas import BURDEN_RATES, LABOR, PERIOD_PRICES, VENDOR_HISTORY
from millrace.sources.store import Store
from tests.support import assert_rows_equal, extract, watched

JANUARY = "Period 01 2023"
MARCH = "Period 03 2023"


@pytest.fixture
def deliver(spark, store):
    def merge_batch(*bookings):
        batch_df = extract(
            spark, LABOR, "row_seq order_id fiscal_period hours_worked", bookings
        )
        table = incremental.merge_labor_batch(
            batch_df, extract(spark, BURDEN_RATES), Store(spark, store.root.path)
        )
        return table.read().select("order_id", "fiscal_period", "hours_worked")

    return merge_batch


def test_deleted_order_is_reinserted_with_all_hours(deliver):
    first_batch = (1, "a", JANUARY, 2), (2, "a", JANUARY, 2), (3, "b", JANUARY, 1)
    assert_rows_equal(deliver(*first_batch), [("a", JANUARY, 4), ("b", JANUARY, 1)])
    assert_rows_equal(deliver((4, "a", "#", 8)), [("b", JANUARY, 1)])
    assert_rows_equal(
        deliver((3, "b", JANUARY, 1), (5, "a", MARCH, 16)),
        [("a", MARCH, 28), ("b", JANUARY, 1)],
    )
    assert_rows_equal(deliver(*first_batch), [("a", MARCH, 28), ("b", JANUARY, 1)])


@pytest.mark.parametrize("table", [incremental.BOOKINGS, incremental.ORDER_PARTS])
def test_next_batch_recovers_from_interrupted_merge(deliver, stop_after, table):
    deliver((1, "a", JANUARY, 1))
    stop_after(table)
    with pytest.raises(OSError):
        deliver((2, "a", MARCH, 2))
    assert_rows_equal(
        deliver((2, "a", MARCH, 2), (3, "b", MARCH, 4)),
        [("a", MARCH, 3), ("b", MARCH, 4)],
    )


def test_rows_read_per_batch_do_not_grow_with_history_size(spark, tmp_path):
    def count_rows_read(num_orders):
        store = Store(spark, tmp_path / f"store{num_orders}")
        rates_df = extract(spark, BURDEN_RATES)
        history_df = extract(
            spark,
            LABOR,
            "row_seq order_id",
            [(n, str(20 * n)) for n in range(num_orders)],
        )
        recent_rows = [
            (n + 5, str(20 * n)) for n in range(num_orders - 5, num_orders + 5)
        ]
        batch_df = extract(spark, LABOR, "row_seq order_id", recent_rows)
        for predicate in ("row_seq < 250", "row_seq >= 250"):
            incremental.merge_labor_batch(history_df.filter(predicate), rates_df, store)
        with watched(spark, tmp_path / f"log{num_orders}") as metrics:
            hours_table = incremental.merge_labor_batch(batch_df, rates_df, store)
        assert hours_table.read().count() == num_orders + 5
        return sum(task.rows_read for task in metrics.tasks)

    assert count_rows_read(5000) <= 1.1 * count_rows_read(500)


def test_new_period_inserts_updates_and_deletes_costs(
    spark, empty_dir, store, tmp_path
):
    period_store = Store(spark, tmp_path / "periods")
    lookups = Extracts(spark, empty_dir)

    def make_prices_df(*rows):
        return extract(spark, PERIOD_PRICES, "material price_text", rows)

    period_store.table("012022").replace(make_prices_df(("gone", "$1")))
    for key in ("022022", "032022", "042022", "012023"):
        period_store.table(key).replace(
            make_prices_df(
                ("steady", "$2"), *([("dearer", "$4")] if key == "012023" else [])
            )
        )
    incremental.update_material_costs(period_store, lookups, store)
    original_dirs = period_store.table("012023").folders()
    new_prices_df = make_prices_df(("dearer", "$6"), ("new", "$7"))

    report_df = incremental.merge_purchase_period(
        "022023", new_prices_df, period_store, lookups, store
    )
    expected_changes = [
        ("gone", 1, None, "delete"),
        ("steady", 2, 2, "keep"),
        ("dearer", 4, 5, "update"),
        ("new", None, 7, "insert"),
    ]
    assert_rows_equal(report_df, expected_changes)
    costs_table = store.table(incremental.MATERIAL_COSTS)
    assert_rows_equal(costs_table.read(), [("steady", 2), ("dearer", 5), ("new", 7)])
    assert period_store.table("012023").folders() == original_dirs

    commits_before = costs_table.commits()
    assert_rows_equal(
        incremental.merge_purchase_period(
            "022023", new_prices_df, period_store, lookups, store
        ),
        expected_changes,
    )
    assert costs_table.commits() == commits_before


def test_vendor_tenures_handle_out_of_order_periods_and_interrupted_merge(
    spark, store, stop_after
):
    def merge_batch(*rows):
        return incremental.merge_vendor_periods(
            extract(spark, VENDOR_HISTORY, "row_seq period_key vendor", rows), store
        )

    assert_rows_equal(
        merge_batch((1, "042022", "A"), (5, "032023", "A")).read(),
        [("M", "042022", None, "A", 2)],
    )
    late_rows = (2, "012023", "A"), (3, "022023", "B"), (4, "022023", "C")
    stop_after(incremental.VENDOR_TENURES)
    with pytest.raises(OSError):
        merge_batch(*late_rows)
    tenures_table = merge_batch(*late_rows)
    expected = [
        ("M", "042022", "022023", "A", 2),
        ("M", "022023", "032023", "B", 1),
        ("M", "032023", None, "A", 1),
    ]
    assert_rows_equal(tenures_table.read(), expected)
    commits_before = tenures_table.commits()
    assert merge_batch(*late_rows).commits() == commits_before
