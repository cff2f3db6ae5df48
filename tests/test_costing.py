"""Test order costs and the profit and loss statement against hand-calculated results."""

import pytest

from millrace.catalog import QUERIES
from millrace.plans import costing
from millrace.sources import schemas
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    connect_duckdb,
    extract,
    frame,
)


@pytest.fixture
def plant(spark):
    bookings = [
        ("1", "2023-03-30", 10, 2, 60, 30, 40),
        ("1", "2023-04-02", 9, 1, None, 30, None),
        ("2", "2023-07-01", 1, 1, 5, 30, 5),
    ]
    prices = [
        ("042022", "P", "$2"),
        ("042022", "P", "$4"),
        ("022023", "P", "$8"),
        ("042023", "Q", "$9"),
    ]
    ovs_orders = [
        ("Period 01 2023", "20", 7, None),
        ("Period 02 2023", "20", 70, "QN"),
        ("Period 01 2023", "10", 99, None),
    ]
    return {
        "labor": extract(
            spark,
            schemas.LABOR,
            "order_id end_ts operation_qty hours_worked labor_cost labor_rate overhead_cost",
            bookings,
        ),
        "routing": extract(
            spark,
            schemas.ROUTING,
            "operation std_text_key",
            [(10, "11-1"), (20, "21-1"), (20, "21-1")],
        ),
        "burden_rates": extract(
            spark, schemas.BURDEN_RATES, "burden_rate", [(10,), (30,)]
        ),
        "ovs_orders": extract(
            spark,
            schemas.OVS_ORDERS,
            "fiscal_period operation po_price operation_desc",
            ovs_orders,
        ),
        "purchase_history": extract(
            spark, schemas.PURCHASE_HISTORY, "period_key material price_text", prices
        ),
        "bom_lines": extract(
            spark,
            schemas.BOM_LINES,
            "component qty_per",
            [("P", 1), ("P", 1), ("Q", 5)],
        ),
    }


def test_components_are_priced_as_of_order_start_quarter(plant):
    costs_df = costing.work_order_actual_cost(
        plant["labor"], plant["bom_lines"], plant["purchase_history"]
    )
    assert_rows_equal(costs_df, [("1", "M", 10, 100, 60, 1), ("2", "M", 1, 10, 16, 1)])


def test_profit_and_loss_includes_orders_without_customer(spark, plant):
    sales_df = extract(
        spark,
        schemas.SALES_ORDERS,
        "ship_date quantity unit_price",
        [("2023-04-03", 10, 40)],
    )
    assert_rows_equal(
        costing.customer_profit_and_loss(sales_df, **plant),
        [
            ("C", 2023, 2, 1, 400, 90, 60, 70, 60, 1, 0, 120, 0.3),
            ("#", 2023, 3, 1, 0, 5, 5, 7, 16, 1, 0, -33, None),
        ],
    )


def test_order_cost_is_allocated_across_sales_lines(spark, plant):
    sales_lines = [
        ("1", "C", "2023-04-03", 5, 40),
        ("1", "C", "2023-10-01", -1, 40),
        ("1", "D", None, 5, 99),
        ("#", "D", "2023-01-01", 2, 6),
        ("2", None, "2023-07-02", 1, 66),
    ]
    sales_df = extract(
        spark,
        schemas.SALES_ORDERS,
        "order_id customer ship_date quantity unit_price",
        sales_lines,
    )
    assert_rows_equal(
        costing.customer_profit_and_loss(sales_df, **plant),
        [
            ("C", 2023, 2, 1, 200, 45, 30, 35, 30, 0.5, 0, 60, 0.3),
            ("C", 2023, 4, 0, -40, 0, 0, 0, 0, 0, 0, -40, 1),
            ("D", None, None, 1, 0, 45, 30, 35, 30, 0.5, 0, -140, None),
            ("D", 2023, 1, 0, 12, 0, 0, 0, 0, 0, 12, 12, 1),
            ("#", 2023, 3, 1, 66, 5, 5, 7, 16, 1, 0, 33, 0.5),
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_profit_and_loss_reconciles_with_bookings_and_shipments(
    spark, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else get_data_dir("sf0.01")
    totals_sql = """SELECT sum(coalesce(labor_cost, hours_worked * labor_rate)),
                       sum(coalesce(overhead_cost, hours_worked * coalesce(overhead_rate, center_rate))),
                       (SELECT sum(quantity * unit_price) FROM sales_orders WHERE ship_date IS NOT NULL)
                FROM labor LEFT JOIN (SELECT work_center, avg(burden_rate) AS center_rate FROM burden_rates GROUP BY 1)
                USING (work_center)"""
    pnl_df = QUERIES["customer_profit_and_loss"](spark, data_dir)
    assert_rows_equal(
        pnl_df.groupBy().sum("labor_cost", "overhead_cost", "revenue"),
        connect_duckdb(data_dir).sql(totals_sql).fetchall(),
    )


def test_margin_review_compares_latest_price_to_rolled_up_cost(spark):
    sales_lines = [
        ("C", "M", "2023-01-01", 100, 50),
        ("C", "M", "2023-01-02", 2, 50),
        ("C", "M", "2023-07-30", 1, 40),
        ("C", "M", "2023-07-30", 1, 20),
        ("c", "M", "2022-01-01", 1, 50),
        ("C", "unknown", "2023-07-01", 3, 5),
        ("#", "M", "2024-01-01", 1, 1),
    ]
    sales_df = extract(
        spark,
        schemas.SALES_ORDERS,
        "customer material order_date quantity unit_price",
        sales_lines,
    )
    cost_schema = "material string, material_cost double, ovs_cost double, labor_hours double, fully_priced boolean"
    labor_df = extract(spark, schemas.LABOR, "labor_cost overhead_cost", [(6, 4)])
    assert_rows_equal(
        costing.quote_margin_review(
            sales_df, frame(spark, cost_schema, [("M", 4, 1, 2, True)]), labor_df
        ),
        [
            ("C", "M", 20, 4, 25, True, 1.25, 20),
            ("c", "M", 50, 0, 25, True, 0.5, 0),
            ("C", "unknown", 5, 3, None, False, None, None),
        ],
    )
