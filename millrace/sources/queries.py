"""Queries that demonstrate the source readers, each paired with its equivalent SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.fiscal import parse_period_key
from millrace.operators import periods
from millrace.sources.extracts import Extracts, RawStore, read_snapshot
from millrace.sources.schemas import LABOR, ROUTING

SCAN_NAMED_TABLE_SQL = "SELECT * FROM routing"


def scan_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the routing table by name from a `RawStore`."""
    return RawStore(spark, data_dir).read(ROUTING)


SCAN_SNAPSHOT_SQL = "SELECT * FROM labor"


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labor bookings as a single-table snapshot."""
    return read_snapshot(spark, RawStore(spark, data_dir).path(LABOR.name), LABOR)


LIST_PERIODS_SQL = """
SELECT DISTINCT period_key, from_oldest::INT AS period_rank, right(period_key, 4)::INT AS fiscal_year,
       left(period_key, 2)::INT AS period_no
FROM @period_purchases
"""


def list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in the purchase price history, ranked chronologically."""
    year, period = parse_period_key()
    ranked_periods = periods.list_periods(Extracts(spark, data_dir).purchase_history)
    return ranked_periods.withColumns({"fiscal_year": year, "period_no": period})
