"""Test the analyses on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date
from functools import partial
from itertools import permutations
from math import inf

import pytest

from millrace.catalog import QUERIES
from millrace.models import standards
from millrace.plans import (
    audits,
    bills,
    costing,
    labor_hours,
    listings,
    order_flow,
    outside_processing,
    planning,
    price_rules,
    prices,
    variances,
    vendors,
    work_centers,
)
from millrace.sources import schemas
from tests.support import assert_rows_equal, extract, frame, collect_tuples

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def labor(spark):
    return partial(extract, spark, schemas.LABOR)


@pytest.fixture
def routing(spark):
    return partial(extract, spark, schemas.ROUTING)


@pytest.fixture
def outside(spark):
    return partial(extract, spark, schemas.OVS_ORDERS)


@pytest.fixture
def rates(spark):
    return partial(extract, spark, schemas.BURDEN_RATES, "std_text_key burden_rate")


@pytest.fixture
def purchases(spark):
    return partial(
        extract, spark, schemas.PURCHASE_HISTORY, "period_key material price_text"
    )


@pytest.fixture
def supplies(spark):
    return partial(extract, spark, schemas.VENDOR_HISTORY, "period_key material vendor")


@pytest.fixture
def order_hours(spark):
    ddl = (
        "fiscal_period string, order_id string, material string,"
        " operation_qty double, hours_worked double, hours_per_unit double"
    )
    return partial(frame, spark, ddl)


@pytest.fixture
def bill(spark):
    """Build a BOM where A uses S on two lines and P both directly and via S. The L-K cycle has parent T and child X."""
    acyclic_lines = [
        ("A", "S", 1),
        ("A", "S", 1),
        ("A", "P", 1),
        ("S", "P", 3),
        ("S", "Q", 0.5),
        ("B", "P", 2),
    ]
    cyclic_lines = [("T", "L", 1), ("L", "K", 1), ("K", "L", 1), ("K", "X", 1)]
    invalid_lines = [
        ("A", "Z", 0),
        ("A", "Z", -1),
        ("A", None, 1),
        (None, "A", 1),
        ("A", "Z", None),
    ]
    return extract(
        spark,
        schemas.BOM_LINES,
        "material component qty_per",
        [*acyclic_lines, *cyclic_lines, *invalid_lines],
    )


def test_low_level_codes_use_longest_path(bill):
    levels = [("A", 0), ("B", 0), ("T", 0), ("S", 1), ("P", 2), ("Q", 2)]
    cycle_rows = [
        ("L", "in_loop", None),
        ("K", "in_loop", None),
        ("X", "below_loop", None),
    ]
    assert_rows_equal(
        bills.bom_levels(bill),
        [*((material, "ok", code) for material, code in levels), *cycle_rows],
    )


def test_cost_rollup_includes_purchase_cost_only_for_leaf_components(spark, bill):
    ddl = "material string, actual_cost double, ovs_cost double, planned_hours_per_unit double"
    metrics_df = frame(
        spark,
        ddl,
        [
            ("P", 10, None, inf),
            ("S", 999, 4, 1),
            ("A", None, None, 0.5),
            ("Q", None, 2, 2),
        ],
    )
    assert_rows_equal(
        bills.bom_cost_rollup(bill, metrics_df),
        [("A", 70, 10, 4.5, False), ("S", 30, 5, 2, False), ("B", 20, 0, 0, True)]
        + [(material, None, None, None, False) for material in "TLK"],
    )


def test_critical_component_has_longest_lead_time_with_ties_broken_by_lowest_id(
    spark, bill
):
    lead_times_df = frame(
        spark,
        "material string, lead_days bigint",
        [("A", 1), ("S", 2), ("P", 4), ("Q", 4), ("T", 9)],
    )
    assert_rows_equal(
        bills.bom_critical_lead_time(bill, lead_times_df),
        [("A", 1, 7, "S"), ("S", 2, 6, "P"), ("B", 0, 4, "P")]
        + [("T", 9, None, None), ("L", 0, None, None), ("K", 0, None, None)],
    )


def test_where_used_links_current_vendors_to_end_products_through_cycles(
    bill, supplies
):
    history_df = supplies(
        [
            ("042022", "P", "old"),
            ("012023", "P", "V"),
            ("012023", "Q", "V"),
            ("012023", "X", "W"),
        ]
    )
    assert_rows_equal(
        bills.vendor_where_used(bill, history_df),
        [("V", "A", 2, 1), ("V", "B", 1, 1), ("W", "T", 1, 3)],
    )


def test_component_demand_is_assigned_to_order_start_quarter(bill, labor):
    bookings = [
        ("A", "1", "2023-03-31", 10),
        ("A", "1", "2023-04-01", 8),
        ("B", "2", "2023-01-01", 1),
    ]
    labor_df = labor(
        "material order_id end_ts operation_qty",
        [*bookings, ("B", "#", "2023-01-01", 5), ("B", "3", None, 5)],
    )
    assert_rows_equal(
        bills.component_demand(bill, labor_df),
        [("S", 2023, 1, 1, 20), ("P", 2023, 1, 2, 12)],
    )


def test_material_requirements_are_offset_by_lead_time_at_each_level(spark, bill):
    open_lines = [
        ("A", "2023-01-16", None, 2),
        ("P", "2023-01-15", None, 1),
        ("T", "2023-01-16", None, 1),
    ]
    excluded_lines = [
        ("A", "2023-01-16", "2023-01-10", 9),
        ("A", None, None, 9),
        ("A", "2023-01-16", None, 0),
    ]
    sales_df = extract(
        spark,
        schemas.SALES_ORDERS,
        "material due_date ship_date quantity",
        [*open_lines, *excluded_lines],
    )
    lead_times_df = frame(
        spark, "material string, lead_days bigint", [("A", 1), ("S", 7)]
    )
    expected = [
        ("A", 16, 2, 0, 16),
        ("S", 9, 0, 4, 15),
        ("P", 9, 1, 2, 15),
        ("P", 2, 0, 12, 8),
        ("Q", 2, 0, 2, 8),
    ]
    assert_rows_equal(
        planning.material_requirements(sales_df, bill, lead_times_df),
        [
            (
                material,
                date(2023, 1, week),
                independent_qty,
                dependent_qty,
                date(2023, 1, day),
            )
            for material, week, independent_qty, dependent_qty, day in expected
        ],
    )


def test_backlog_includes_operations_after_highest_booked_operation(
    spark, labor, routing, rates
):
    lines = [("1", "2023-01-08", 2), ("#", None, 10)]
    sales_df = extract(spark, schemas.SALES_ORDERS, "order_id due_date quantity", lines)
    labor_df = labor(
        "order_id operation work_center",
        [("1", "10", "A"), ("2", "20", "C"), ("2", "0020", "B")],
    )
    routing_df = routing(
        "operation setup labor_run", [(10, 1, 0), (20, 1, 1), (20, 2, 2), (30, None, 1)]
    )
    week = date(2023, 1, 2)
    assert_rows_equal(
        planning.work_center_backlog(sales_df, labor_df, routing_df, rates([])),
        [
            ("A", None, 1, 10, 10),
            ("B", week, 1, 6, 6),
            ("B", None, 1, 30, 36),
            ("#", week, 1, 0, 0),
            ("#", None, 1, 0, 0),
        ],
    )


def test_quote_costs_exclude_vendor_only_materials_and_infinite_hours_give_null_conversion_cost(
    spark, labor
):
    metrics_df = costing.material_metrics(
        frame(spark, "material string, actual_cost double", [("P", 7), ("#", 1)]),
        frame(spark, "material string, ovs_cost double", [("M", 5)]),
        frame(
            spark,
            "material string, planned_hours_per_unit double",
            [("M", 2), ("N", inf)],
        ),
    )
    vendors_df = frame(
        spark, "material string, last_vendor string", [("P", "V"), ("other", "W")]
    )
    labor_df = labor(
        "hours_worked labor_cost overhead_cost", [(2, 50, 30), (1, 999, None)]
    )
    assert_rows_equal(
        costing.quote_cost_table(metrics_df, vendors_df, labor_df),
        [
            ("P", 7, "V", None, None, 0),
            ("M", None, None, 5, 2, 85),
            ("N", None, None, None, inf, None),
        ],
    )


def test_conformance_counts_skipped_unplanned_and_out_of_sequence_operations(
    labor, routing
):
    steps = [
        ("30", "2023-01-01"),
        ("0010", "2023-01-02"),
        ("10", "2023-01-09"),
        ("99", "2023-01-02"),
        ("20A", "2023-01-03"),
    ]
    labor_df = labor(
        "material operation end_ts",
        [*(("M", *step) for step in steps), ("N", "10", "2023-01-01")],
    )
    routing_df = routing("operation", zip([10, 10, 20, 30, None]))
    assert_rows_equal(
        order_flow.routing_conformance(labor_df, routing_df),
        [("1", "M", 3, 3, 1, 1, 1), ("1", "N", 1, 0, 0, 1, 0)],
    )


def test_route_variants_drop_consecutive_duplicates_and_break_ties_alphabetically(
    labor,
):
    visits = ["1A", "1A", "1B", "1A", "2B", "2#", "2B", "3B", "4A"]
    assert_rows_equal(
        order_flow.route_variants(labor("order_id work_center", visits)),
        [("M", "B", 2, 0.5, 1), ("M", "A", 1, 0.25, 2), ("M", "A>B>A", 1, 0.25, 3)],
    )


def test_handoff_time_starts_at_last_booking_in_work_center(labor):
    bookings = [
        ("1", "A", 0),
        ("1", "A", 1),
        ("1", "B", 1),
        ("1", "A", 2),
        ("1", "B", 3),
        ("2", "A", 0),
        ("2", "B", 8),
    ]
    labor_df = labor(
        "order_id work_center end_ts",
        [(*row, f"2023-01-01 0{hour}:00") for *row, hour in bookings],
    )
    assert_rows_equal(
        order_flow.work_center_handoffs(labor_df),
        [("A", "B", 3, 2, 3, 1), ("B", "A", 1, 1, 1, 1)],
    )


def test_lead_time_counts_each_routed_operation_once(labor, routing):
    steps = [
        ("10", "2023-01-01"),
        ("10", "2023-01-04"),
        ("20", "2023-01-06"),
        ("99", "2023-01-30"),
    ]
    lead_times_df = order_flow.material_lead_time(
        labor("operation end_ts", steps), routing("operation", zip([10, 10, 20, 30]))
    )
    assert_rows_equal(lead_times_df, [("M", 2, 4, 2, 6, 10)])


def test_open_orders_include_first_and_last_day_and_fill_date_gaps(labor):
    bookings = [
        ("1", "2023-01-01 23:59"),
        ("1", "2023-01-02"),
        ("01", "2023-01-04"),
        ("#", "2023-02-01"),
        ("2", None),
    ]
    expected_counts = [(1, 0, 1), (0, 1, 1), (0, 0, 0), (1, 1, 1)]
    assert_rows_equal(
        order_flow.open_orders_by_day(labor("order_id end_ts", bookings)),
        [
            (date(2023, 1, day), *row)
            for day, row in enumerate(expected_counts, start=1)
        ],
    )


def test_cycle_times_are_whole_days_with_minimum_of_one(labor):
    bookings = [
        ("1", "2023-01-01"),
        ("2", "2023-01-01"),
        ("2", "2023-01-03 23:59"),
        ("3", "2023-01-01"),
        ("3", "2023-01-13"),
    ]
    assert_rows_equal(
        order_flow.order_cycle_times(labor("order_id end_ts", bookings)),
        [("M", 3, 2, 10, 12)],
    )


def test_actual_vs_planned_hours_is_weighted_by_order_quantity(spark, order_hours):
    orders = [
        ("M", 1, 9),
        ("M", 9, 11),
        ("M", 0, 5),
        ("N", 1, 1),
        ("O", 1, 1),
        (None, None, None),
    ]
    planned_df = frame(
        spark,
        "material string, planned_hours_per_unit double",
        [("M", 4), ("N", inf), ("unbuilt", 1)],
    )
    assert_rows_equal(
        labor_hours.actual_vs_planned_hours(
            order_hours([(None, "1", *order, None) for order in orders]), planned_df
        ),
        [
            ("M", 2, 10, 2, 4, 0.5),
            ("N", 1, 1, 1, inf, None),
            ("O", 1, 1, 1, None, None),
        ],
    )


def test_hours_trend_skips_missing_periods_and_includes_year_end_period(order_hours):
    periods = [
        ("Period 13 2021", 0),
        ("Period 02 2022", 4),
        ("Period 02 2022", 8),
        ("Period 01 2023", 3),
        ("#", 9),
    ]
    assert_rows_equal(
        labor_hours.hours_per_unit_trend(
            order_hours(
                [(period, "1", "M", 2, hours, None) for period, hours in periods]
            )
        ),
        [
            ("M", 2021, 13, 1, 0, None, None),
            ("M", 2022, 2, 2, 3, 0, None),
            ("M", 2023, 1, 1, 1.5, 3, 0.5),
        ],
    )


def test_order_exactly_on_iqr_bound_is_not_an_outlier(order_hours):
    hours_by_material = {
        "M": [-2, 2, 3, 4, 7],
        "N": [-1, 2, 3, 4, 8],
        "few": [1, 1, 99, None],
    }
    orders = [
        (None, f"{material}{value}", material, 1, 1, value)
        for material, values in hours_by_material.items()
        for value in values
    ]
    assert_rows_equal(
        labor_hours.work_order_hours_outliers(order_hours(orders)),
        [("M-2", "M", -2, 2, 4, "low"), ("N8", "N", 8, 2, 4, "high")],
    )


def test_learning_curve_requires_at_least_five_orders(labor):
    lots = [
        ("M", str(n), size, size * 10 * 0.8**n)
        for n, size in enumerate([1, 1, 2, 4, 8])
    ]
    orders = [*lots, ("M", "9", 0, 5), *(("N", *lot[1:]) for lot in lots[:4])]
    assert_rows_equal(
        standards.learning_curves(
            labor("material order_id operation_qty hours_worked", orders)
        ),
        [("M", 5, 16, 10, 0.8)],
    )


def test_rollup_distinguishes_null_group_keys_from_subtotals(labor):
    labor_df = labor(
        "fiscal_period work_center labor_cost",
        [("Period 13 2022", "A", 5), ("PERIOD 01 2023", None, -2)],
    )
    assert_rows_equal(
        work_centers.labor_cost_rollup(labor_df),
        [
            ("work_center", 2022, 13, "A", 1, 1, 5, 0),
            ("period", 2022, 13, None, 1, 1, 5, 0),
            ("year", 2022, None, None, 1, 1, 5, 0),
            *(
                (level, None, None, None, 1, 1, -2, 0)
                for level in ("work_center", "period", "year")
            ),
            ("total", None, None, None, 2, 2, 3, 0),
        ],
    )


def test_labor_hours_are_assigned_to_first_matching_category(labor, rates):
    bookings = [
        ("#", "zero", 1),
        (None, "mixed", 2),
        ("1", None, 4),
        ("1", "new", 8),
        ("1", "zero", 16),
        ("1", "mixed", 32),
    ]
    rates_df = rates(
        [("zero", 0), ("zero", 0), ("mixed", 0), ("mixed", None), (None, 5)]
    )
    assert_rows_equal(
        work_centers.labor_hours_breakdown(
            labor("order_id std_text_key hours_worked", bookings), rates_df
        ),
        [("A", JANUARY, 32, 16, 12, 3)],
    )


def test_daily_load_fills_date_gaps_and_resets_year_to_date_total(labor):
    load_df = work_centers.work_center_daily_load(
        labor("end_ts hours_worked", [("2022-12-31", 28), ("2023-01-28", 56)])
    )
    idle_rows = [
        ("A", date(2023, 1, day), 0, 28 / (day + 1), 0) for day in range(1, 28)
    ]
    assert_rows_equal(
        load_df,
        [
            ("A", date(2022, 12, 31), 28, 28, 28),
            *idle_rows,
            ("A", date(2023, 1, 28), 56, 2, 56),
        ],
    )


def test_overload_run_spans_year_boundary_but_ends_at_missing_month(labor):
    monthly_hours = [
        ("2022-11-01", 5),
        ("2022-12-01", 6),
        ("2023-01-01", 7),
        ("2023-03-01", 7),
        ("2023-04-01", None),
    ]
    assert_rows_equal(
        work_centers.work_center_overload_runs(
            labor("end_ts hours_worked", monthly_hours)
        ),
        [
            ("A", date(2022, 12, 1), JANUARY, 2, 13, 5),
            ("A", date(2023, 3, 1), date(2023, 3, 1), 1, 7, 5),
        ],
    )


def test_top_material_share_is_relative_to_all_materials_with_positive_hours(labor):
    hours = [
        ("z", 5),
        *((material, 1) for material in "edcba"),
        ("reversed", -3),
        ("#", 9),
    ]
    assert_rows_equal(
        work_centers.work_center_top_materials(labor("material hours_worked", hours)),
        [
            ("A", 2023, 1, "z", 5, 0.5),
            *(
                ("A", 2023, rank, name, 1, 0.1)
                for rank, name in enumerate("abcd", start=2)
            ),
        ],
    )


def test_fiscal_period_audit_flags_mismatch_between_parsers(labor, outside):
    period_rows = zip(["Period 03 2023", "Period 03 2023", "Period 3 2023", None])
    assert_rows_equal(
        audits.fiscal_period_audit(
            labor("fiscal_period", period_rows),
            outside("fiscal_period", [("Period 13 2022",)]),
        ),
        [
            ("labor", "Period 03 2023", 2, 3, "23", "Q1", 3, 2023, True),
            ("labor", "Period 3 2023", 1, None, "23", None, 20, 2023, False),
            ("labor", None, 1, None, None, None, None, None, False),
            ("ovs_orders", "Period 13 2022", 1, 13, "22", None, 13, 2022, True),
        ],
    )


def test_booking_is_late_when_delayed_at_least_seven_full_days(labor):
    bookings = [
        ("2023-02-07", 1),
        ("2023-01-31 00:01", 2),
        ("2023-01-31", 4),
        ("2023-01-01", None),
        (None, 8),
    ]
    assert_rows_equal(
        audits.late_booking_report(labor("end_ts hours_worked", bookings)),
        [(FEBRUARY, 1, 0, 0, 0), (JANUARY, 3, 2, 4, 37)],
    )


def test_period_catalog_ranks_only_periods_in_purchase_history(purchases, supplies):
    years = range(2011, 2022)
    purchases_df = purchases(
        [*((f"01{year}", "P", None) for year in years), ("DRAFT", "P", None)]
    )
    assert_rows_equal(
        audits.period_catalog(purchases_df, supplies([("992010", "P", "V")] * 2)),
        [
            ("992010", 2010, 99, 0, 2, None, False, False),
            *(
                (f"01{year}", year, 1, 1, 0, year - 2010, year >= 2017, year <= 2020)
                for year in years
            ),
        ],
    )


def test_detects_malformed_material_ids_in_reference_lists_and_bom_lines(
    spark, tmp_path
):
    # The malformed IDs are synthetic test data.
    rows_by_table = {
        "frames": [("p-1",), ("P-2",)],
        "extra_exclusions": [("P-2 ",), (None,)],
        "cost_overrides": [("P‑3",)],
        "bom_lines": [("M-1", "p-2"), ("m-1", "p-2")],
    }
    for table_name, columns in audits.MATERIAL_COLUMNS.items():
        df = extract(
            spark,
            getattr(schemas, table_name.upper()),
            " ".join(columns),
            rows_by_table.get(table_name, []),
        )
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert_rows_equal(
        QUERIES["material_id_repairs"](spark, str(tmp_path)),
        [
            ("frames", "part_number", "p-1", 1, "P-1", False),
            ("extra_exclusions", "part_number", "P-2 ", 1, "P-2", True),
            ("cost_overrides", "material", "P‑3", 1, "P-3", False),
            ("bom_lines", "material", "m-1", 1, "M-1", True),
            ("bom_lines", "component", "p-2", 2, "P-2", True),
        ],
    )


def test_reversal_cancels_earlier_booking_and_prefers_matching_timestamp(labor):
    monday, friday = "2023-01-02", "2023-01-06"
    bookings = [
        *(
            (1, "same time", monday, 2),
            (2, "same time", friday, 2),
            (3, "same time", None, 2),
            (4, "same time", friday, -2),
        ),
        *(
            (5, "too early", monday, -2),
            (6, "too early", monday, 2),
            (7, "too early", monday, -2),
        ),
        *((8, "#", monday, 2), (9, "#", friday, -2), (10, "#", monday, -2)),
        *(
            (11, "other time", monday, 2),
            (12, "other time", None, -2),
            (13, "other time", friday, -2),
        ),
    ]
    reversals_df = audits.booking_reversals(
        labor("row_seq order_id end_ts hours_worked", bookings)
    )
    assert_rows_equal(
        reversals_df.select("row_seq", "cancelled_row_seq"),
        [(4, 2), (5, None), (7, 6), (9, None), (10, 8), (12, 11), (13, None)],
    )


def test_labor_variance_does_not_treat_missing_standard_or_cost_as_zero(labor, routing):
    bookings = [
        ("A", "10", 3, 30, 10),
        ("A", "10", 1, None, None),
        ("B", "20", 1, None, 30),
    ]
    unplanned_bookings = [
        ("A", "30", 5, 99, 1),
        ("A", "40", 2, 99, 1),
        ("A", "99", 1, 99, 1),
    ]
    assert_rows_equal(
        variances.labor_variance(
            labor(
                "work_center operation hours_worked labor_cost labor_rate",
                [*bookings, *unplanned_bookings],
            ),
            routing(
                "operation setup labor_run",
                [(10, 1, 2), (20, 0, 2), (30, None, None), (40, 0, 0)],
            ),
        ),
        [
            ("A", JANUARY, 1, 3, 4, 45, 8, -15, 15),
            ("B", JANUARY, 1, 2, 1, 30, 0, 15, -15),
        ],
    )


def test_scrap_is_quantity_decrease_between_consecutive_operations(labor):
    steps = [("10", "A", 10), ("20", "B", 8), ("30", "A", 9), ("40", "C", 9)]
    assert_rows_equal(
        variances.work_center_scrap(
            labor("operation work_center operation_qty", steps)
        ),
        [("A", JANUARY, 19, 2, 2 / 19), ("B", JANUARY, 8, 0, 0)],
    )


def test_ovs_lines_sort_nulls_last_and_keep_duplicates(outside):
    lines = [
        ("#", 9),
        ("Period 12 2022", 9),
        ("Period 01 2023", None),
        ("Period 01 2023", 1),
        ("Period 01 2023", 1),
    ]
    expected = [(23, 1, 1), (23, 1, 1), (23, 1, None), (22, 12, 9), (None, None, 9)]
    assert_rows_equal(
        listings.ovs_lines_newest_first(outside("fiscal_period po_price", lines)),
        [
            (row_number, *line, "M", "0010")
            for row_number, line in enumerate(expected, start=1)
        ],
    )


def test_spend_is_counted_once_in_first_matching_category(outside, routing):
    lines = [
        ("#", "20", "QN", 1),
        ("M", "Not assigned", "qn", 2),
        ("M", "20.9", None, 4),
        ("M", "30", None, -8),
    ]
    dated_lines = [
        *(("Period 03 2023", *line) for line in lines),
        ("Period 13 2023", "M", "20", None, 16),
    ]
    spend_df = outside_processing.ovs_spend_breakdown(
        outside(
            "fiscal_period material operation operation_desc po_amount",
            [*dated_lines, ("#", "M", "20", None, None)],
        ),
        routing("operation std_text_key", [(20, "21-1"), (20, "21-1"), (30, "121-1")]),
    )
    first_quarter = [
        ("rework", 1, 1),
        ("unassigned", 1, 2),
        ("routed", 1, 4),
        ("unrouted", 1, -8),
    ]
    assert_rows_equal(
        spend_df,
        [*((2023, 1, *row) for row in first_quarter), (None, None, "routed", 1, 16)],
    )


def test_half_cent_mean_rounding_is_independent_of_row_order_and_partitioning(
    spark, outside, routing
):
    orderings = dict(enumerate(permutations([10.34, 11.45, 11.95, 10.16])))
    lines_df = outside(
        "material po_price",
        [(str(i), price) for i, ordering in orderings.items() for price in ordering],
    )
    routing_df = routing("material std_text_key", [(str(i), "21-1") for i in orderings])
    calendar_df = extract(spark, schemas.QUARTER_CALENDAR)
    costs = [
        cost
        for partitioned_df in (lines_df.coalesce(1), lines_df.repartition(3))
        for cost in collect_tuples(
            outside_processing.quarterly_costs(
                partitioned_df, routing_df, calendar_df
            ).select("ovs_cost")
        )
    ]
    assert len(costs) == 48 and len(set(costs)) == 1


def test_prices_are_forward_filled_only_for_observed_periods(purchases):
    purchase_rows = [
        ("042022", "P", "$2"),
        ("042022", "P", "$4"),
        ("042022", "P", "$0"),
        ("022023", "P", "*"),
        ("032023", "P", "5"),
    ]
    assert_rows_equal(
        prices.price_carry_forward(
            purchases([*purchase_rows, ("012022", "#", "$1"), ("DRAFT", "P", "$9")])
        ),
        [
            ("P", "042022", 3, "042022", 0),
            ("P", "022023", 3, "042022", 1),
            ("P", "032023", 5, "032023", 0),
        ],
    )


def test_price_index_links_only_materials_purchased_in_consecutive_periods(purchases):
    purchase_rows = [
        ("012023", "P", "1"),
        ("012023", "Q", "9"),
        ("012023", "R", "1"),
        ("022023", "P", "4"),
        ("022023", "Q", "9"),
    ]
    assert_rows_equal(
        prices.purchase_price_index(purchases([*purchase_rows, ("032023", "R", "50")])),
        [("012023", 0, 1, 100), ("022023", 2, 2, 200), ("032023", 0, 1, 200)],
    )


def test_price_rule_keeps_prices_on_iqr_bound_and_single_observations(purchases):
    purchase_rows = [
        *(("012023", "P", price) for price in ("-2", "2", "3", "4", "7")),
        ("012001", "#", "0"),
        ("DRAFT", "P", "3"),
    ]
    assert_rows_equal(
        price_rules.apply_price_rule(purchases(purchase_rows)),
        [
            (20, "P", 2, 2, 4),
            (30, "P", 3, 2, 4),
            (40, "P", 4, 2, 4),
            (50, "P", 7, 2, 4),
            (60, "#", 0, 0, 0),
        ],
    )


def test_iterative_filtering_removes_masked_outliers(purchases):
    purchase_rows = [
        *(("012023", "P", str(price)) for price in (1, 2, 3, 4, 9, 100)),
        ("012023", "Q", "-5"),
        ("012023", None, "1"),
    ]
    assert_rows_equal(
        price_rules.material_cost_converged(purchases(purchase_rows)),
        [("P", 6, 4, 2, 2.5), ("Q", 1, 1, 0, -5)],
    )


def test_vendor_names_are_grouped_transitively_and_most_frequent_is_canonical(supplies):
    names = [
        "Acme Co.",
        "ACME CO",
        "Acne Co",
        "Acne Cox",
        "Acne Cox",
        "Zinc",
        "zink",
        "Bolt",
        None,
    ]
    assert_rows_equal(
        vendors.vendor_name_groups(supplies([(None, None, name) for name in names])),
        [
            *((name, names.count(name), "Acne Cox", 4) for name in names[:4]),
            *(("Zinc", 1, "Zinc", 2), ("zink", 1, "Zinc", 2), ("Bolt", 1, "Bolt", 1)),
        ],
    )


def test_current_vendor_is_first_listed_in_latest_period(supplies):
    rows = [
        ("042022", "P", "W"),
        ("012023", "P", "V"),
        ("012023", "P", "W"),
        ("022021", "Q", "V"),
        ("DRAFT", "Q", "W"),
    ]
    assert_rows_equal(
        vendors.vendor_scorecard(supplies(rows)),
        [("V", 2, 2, 1, "022021", "012023"), ("W", 1, 0, 0, "042022", "012023")],
    )


def test_spelling_change_counts_as_vendor_switch_and_prices_are_not_forward_filled(
    purchases, supplies
):
    history_df = supplies(
        [
            ("012021", "P", "V"),
            ("022021", "P", "V"),
            ("012023", "P", "v"),
            ("022023", "P", "W"),
        ]
    )
    purchases_df = purchases(
        [
            ("022021", "P", "1"),
            ("022021", "P", "3"),
            ("012023", "P", "3"),
            ("022023", "P", "0"),
        ]
    )
    assert_rows_equal(
        vendors.vendor_switch_price_effect(history_df, purchases_df),
        [
            ("P", "012023", "022021", "V", "v", 2, 3, 1.5),
            ("P", "022023", "012023", "v", "W", 3, None, None),
        ],
    )


def test_drops_only_all_null_burden_rate_rows(spark, tmp_path):
    rows = [(None, None, None), (None, "A", None), ("K", "A", 1.0)]
    rates_df = extract(
        spark, schemas.BURDEN_RATES, "std_text_key work_center burden_rate", rows
    )
    rates_df.write.parquet(str(tmp_path / "burden_rates.parquet"))
    assert_rows_equal(QUERIES["drop_null_all"](spark, str(tmp_path)), rows[1:])
