"""Test the nine data marts on small inputs against hand-calculated results."""

import math

import pytest

from millrace.plans import (
    labor_hours,
    order_flow,
    outside_processing,
    prices,
    vendors,
    work_centers,
)
from millrace.sources.schemas import (
    BURDEN_RATES,
    COST_OVERRIDES,
    FRAMES,
    LABOR,
    OVS_ORDERS,
    PURCHASE_HISTORY,
    QUARTER_CALENDAR,
    ROUTING,
    VENDOR_HISTORY,
)
from tests.support import SMALL_GROUP_SPLIT_CONF, assert_rows_equal, extract, settings

QUARTERS = [
    f"{quarter:02d}{year}" for year in (2021, 2022, 2023) for quarter in (1, 2, 3, 4)
]


def format_fiscal_period(month):
    return f"Period {month:02d} 2023"


def make_parts_df(spark, *parts):
    return extract(spark, FRAMES, "part_number", [(part,) for part in parts])


@pytest.fixture
def rates(spark):
    return extract(
        spark, BURDEN_RATES, "std_text_key burden_rate", [("K", 50), ("Z", 0)]
    )


def test_work_center_load_repeats_per_distinct_rate_and_drops_unmatched_centers(spark):
    bookings = [
        ("A", format_fiscal_period(1), 4),
        ("A", format_fiscal_period(1), 6),
        ("A", format_fiscal_period(3), 5),
        ("A", "#", 9),
    ]
    bookings += [
        ("B", format_fiscal_period(1), None),
        ("C", format_fiscal_period(1), 7),
    ]
    labor_df = extract(spark, LABOR, "work_center fiscal_period hours_worked", bookings)
    rates_df = extract(
        spark,
        BURDEN_RATES,
        "work_center burden_rate",
        [("A", 50), ("A", 50), ("B", 0), ("B", 60)],
    )
    expected = [
        ("01 23", "A", 10, 7.5),
        ("03 23", "A", 5, 7.5),
        ("01 23", "B", 0, 0),
        ("01 23", "B", 0, 0),
    ]
    assert_rows_equal(work_centers.work_center_load(labor_df, rates_df), expected)


def test_process_wait_days_truncates_days_and_excludes_booking_at_cutoff(spark):
    bookings = [
        ("1", "10", "2023-01-01"),
        ("1", "10", "2023-01-04"),
        ("1", "20", "2023-01-09"),
    ]
    bookings += [
        ("2", "10", "2023-02-01"),
        ("2", "10", "2023-02-05"),
        ("2", "20", "2023-02-03"),
    ]
    labor_df = extract(
        spark,
        LABOR,
        "order_id operation end_ts",
        [*bookings, ("3", "10", "2022-07-10")],
    )
    routing_df = extract(spark, ROUTING, "operation", [(10,), (20,), (30,)])
    assert_rows_equal(
        order_flow.process_wait_days(labor_df, routing_df),
        [
            ("M", "K(10)", 10, "PROCESS DAYS", 3),
            ("M", "K(10)", 10, "WAIT DAYS", 0),
            ("M", "K(20)", 20, "PROCESS DAYS", 1),
            ("M", "K(20)", 20, "WAIT DAYS", 2),
        ],
    )


@pytest.fixture
def outside(spark):
    po_lines = [
        ("M", 1, "10", 10),
        ("M", 2, "10", 20),
        ("M", 2, "20", 5),
        ("M", 2, "30", 99),
        ("M", 4, "10", 30),
    ]
    po_lines += [
        ("M", 10, "10", 300),
        ("N", 1, "10", 8),
        ("Z", 1, "10", 0),
        ("Z", 4, "10", 0),
        ("Z", 7, "10", 5),
    ]
    po_lines = [
        (material, format_fiscal_period(month), step, price, None)
        for material, month, step, price in po_lines
    ]
    po_lines.append(("M", format_fiscal_period(4), "10", 500, "QN rework"))
    steps = [
        ("M", 10, "21-1"),
        ("M", 20, "21-1"),
        ("M", 30, "10-1"),
        ("N", 10, "21-1"),
        ("Z", 10, "21-1"),
    ]
    months = [(f"Q{(month + 2) // 3} 23", 2023, month) for month in range(1, 13)]
    return (
        extract(
            spark,
            OVS_ORDERS,
            "material fiscal_period operation po_price operation_desc",
            po_lines,
        ),
        extract(spark, ROUTING, "material operation std_text_key", steps),
        extract(spark, QUARTER_CALENDAR, "quarter_label cal_year cal_month", months),
    )


def test_ovs_cost_change_is_zero_when_undefined_and_null_for_increase_from_zero(
    outside,
):
    assert_rows_equal(
        outside_processing.ovs_cost_trend(*outside),
        [
            ("Q1 23", "M", 20, None, 0),
            ("Q2 23", "M", 30, 20, 0.5),
            ("Q4 23", "M", 300, 30, 9),
            ("Q1 23", "N", 8, None, 0),
            ("Q1 23", "Z", 0, None, 0),
            ("Q2 23", "Z", 0, 0, 0),
            ("Q3 23", "Z", 5, 0, None),
        ],
    )


def test_ovs_current_cost_skips_spikes_and_requires_two_quarters_unless_circular(
    outside,
):
    assert_rows_equal(outside_processing.ovs_current_cost(*outside), [("M", 30)])
    assert_rows_equal(
        outside_processing.ovs_current_cost(*outside, baseline="circular"),
        [("M", 30), ("N", 8), ("Z", 0)],
    )


def test_price_trend_compares_to_next_price_and_includes_frame_parts_by_default(spark):
    purchases = [("012023", "P", "$1,000.00")] * 2 + [("022023", "P", "$1,250.00")]
    purchases += [("012023", "R", "$0.00"), ("042022", "R", "$5.00")]
    history_df = extract(
        spark, PURCHASE_HISTORY, "period_key material price_text", purchases
    )
    frame_parts_df = make_parts_df(spark, "P")
    assert_rows_equal(
        prices.purchase_price_trend(history_df, frame_parts_df),
        [
            ("012023", "P", 1000, 1250, -0.2),
            ("022023", "P", 1250, None, 0),
            ("042022", "R", 5, 0, math.inf),
            ("012023", "R", 0, None, 0),
        ],
    )
    assert_rows_equal(
        prices.purchase_price_trend(
            history_df, frame_parts_df, compare_to="previous", exclude_on="material"
        ),
        [("042022", "R", 5, None, 0), ("012023", "R", 0, 5, -1)],
    )


@pytest.mark.parametrize("copies", [2, 10], ids=["ordinary", "hot"])
def test_price_change_keeps_first_duplicate_with_null_and_malformed_values(
    spark, copies
):
    # Synthetic purchases, some with corrupt prices and period keys.
    purchases = [
        (9, "012023", "P", "$4"),
        (1, "012023", "P", "$4"),
        (None, "012023", "P", "$4"),
    ]
    purchases += [
        (2, "012023", "P", "$2"),
        (3, "012023", "P", "*"),
        (4, "012023", "P", "4.0"),
    ]
    purchases += [
        (6, "022023", "P", None),
        (5, "022023", "P", None),
        (7, "022023", "P", "$8"),
    ]
    purchases += [
        (8, "122022", "P", "$1"),
        (10, "012023", None, "$1"),
        (11, None, "#", "$1"),
    ]
    purchases += [
        (12, "12023", "#", "$1"),
        (13, "012023", "#", "$1"),
        (14, "012023", "F", "$1"),
    ]
    history_df = extract(
        spark,
        PURCHASE_HISTORY,
        "row_seq period_key material price_text",
        purchases * copies,
    )
    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        assert_rows_equal(
            prices.purchase_price_change(
                history_df, make_parts_df(spark, "F", "F", None)
            ),
            [
                (8, "122022", "P", 1, None, 0),
                (1, "012023", "P", 4, 1, 3),
                (2, "012023", "P", 2, 4, -0.5),
                (4, "012023", "P", 4, 2, 1),
                (5, "022023", "P", None, 4, 0),
                (7, "022023", "P", 8, None, 0),
                (13, "012023", "#", 1, None, 0),
            ],
        )


def test_material_cost_drops_stale_prices_outliers_and_excluded_parts(spark):
    purchases = [
        (key, "P", f"${price}")
        for key, price in zip(QUARTERS, (9, 10, 11, 12, 13, 100))
    ]
    purchases += [(QUARTERS[5], material, "$7") for material in "RFE"]
    history_df = extract(
        spark, PURCHASE_HISTORY, "period_key material price_text", purchases
    )
    overrides_df = extract(
        spark, COST_OVERRIDES, "material actual_cost", [("R", 99), ("Z", 1)]
    )
    costs_df = prices.material_actual_cost(
        history_df, make_parts_df(spark, "F"), make_parts_df(spark, "E"), overrides_df
    )
    assert_rows_equal(costs_df, [("P", 11.5), ("R", 99)])


def test_last_vendor_uses_ten_oldest_periods_by_default(spark):
    period_keys = QUARTERS[:11]
    vendor_rows = [
        (key, "P", f"V{number}") for number, key in enumerate(period_keys, start=1)
    ]
    history_df = extract(
        spark,
        VENDOR_HISTORY,
        "period_key material vendor",
        [*vendor_rows, (period_keys[9], "P", "W"), (period_keys[10], "R", "X")],
    )
    input_dfs = (
        history_df,
        extract(spark, PURCHASE_HISTORY, "period_key", zip(period_keys)),
        make_parts_df(spark),
        make_parts_df(spark),
    )
    assert_rows_equal(vendors.last_vendor(*input_dfs), [("P", "V10")])
    assert_rows_equal(
        vendors.last_vendor(*input_dfs, newest=True), [("P", "V11"), ("R", "X")]
    )


def test_order_hours_use_period_of_last_eligible_booking(spark, rates):
    bookings = [
        ("1", 4, format_fiscal_period(2), "K", 6),
        ("1", 4, format_fiscal_period(1), "U", 2),
        ("1", 4, format_fiscal_period(3), "Z", 50),
    ]
    bookings += [
        ("2", 0, format_fiscal_period(2), "K", 3),
        ("3", 4, format_fiscal_period(1), "K", 1),
        ("3", 4, "#", "K", 1),
    ]
    labor_df = extract(
        spark,
        LABOR,
        "order_id operation_qty fiscal_period std_text_key hours_worked",
        bookings,
    )
    expected = [
        (format_fiscal_period(1), "1", "M", 4, 8, 2),
        (format_fiscal_period(2), "2", None, None, None, None),
    ]
    assert_rows_equal(labor_hours.work_order_hours(labor_df, rates), expected)


def test_order_hours_raise_if_order_matches_multiple_periods(spark, rates):
    labor_df = extract(
        spark,
        LABOR,
        "row_seq fiscal_period",
        [(5, format_fiscal_period(1)), (5, format_fiscal_period(2))],
    )
    with pytest.raises(Exception, match="Order 1 pairs with several periods"):
        labor_hours.work_order_hours(labor_df, rates).collect()


def test_planned_hours_use_typical_lot_size_with_base_quantity_fallback(spark, rates):
    steps = [
        ("M", "K", 1, 1, "H", 3, "H"),
        ("M", "K", 1, 2, "MIN", 120, "MIN"),
        ("M", "Z", 1, 9, "H", 9, "H"),
    ]
    steps += [
        ("M", "K", 1, 9, "#", 9, "H"),
        ("N", "U", 10, 1, "H", 4, "H"),
        ("O", "K", 0, 1, "H", 1, "H"),
    ]
    routing_df = extract(
        spark,
        ROUTING,
        "material std_text_key base_qty setup setup_unit labor_run labor_run_unit",
        steps,
    )
    labor_df = extract(spark, LABOR, "operation_qty", [(2,), (6,)])
    assert_rows_equal(
        labor_hours.planned_hours(routing_df, labor_df, rates),
        [("M", 2), ("N", 0.5), ("O", math.inf)],
    )
