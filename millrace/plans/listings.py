"""Globally sorted extracts with sequential line numbers, computed without moving all rows to one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from millrace.functions.fiscal import parse_fiscal_long, parse_fiscal_short
from millrace.operators.ordered import with_position


def labor_in_period_order(labor: DataFrame) -> DataFrame:
    """Number all bookings by fiscal year, period and arrival order. Unparseable periods sort last."""
    year, period = parse_fiscal_long("fiscal_period")
    bookings = labor.select(
        "row_seq",
        "fiscal_period",
        "order_id",
        year.alias("fiscal_year"),
        period.alias("period_no"),
    )
    return with_position(
        bookings,
        [asc_nulls_last("fiscal_year"), asc_nulls_last("period_no"), "row_seq"],
        "line_no",
    )


def ovs_lines_newest_first(ovs_orders: DataFrame) -> DataFrame:
    """Number all outside-processing lines in descending order of year, month and price."""
    year, month = parse_fiscal_short("fiscal_period")
    lines = ovs_orders.select(
        year.cast("int").alias("year_no"),
        month.cast("int").alias("month_no"),
        "po_price",
        "material",
        "operation",
    )
    sort_cols = [
        *map(desc_nulls_last, ("year_no", "month_no", "po_price")),
        *map(asc_nulls_last, ("material", "operation")),
    ]
    return with_position(lines, sort_cols, "line_no", ties=True).select(
        "line_no", *lines.columns
    )
