"""Booking filters and work order aggregations shared by the labor plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from millrace.operators.filters import is_nonzero, filter_assigned
from millrace.operators.joins import join_null_safe


def dated_bookings(labor: DataFrame, *required_cols: str) -> DataFrame:
    """Return bookings that have an end time and an assigned value in each of ``required_cols``."""
    return filter_assigned(labor, *required_cols).filter(col("end_ts").isNotNull())


def exclude_overhead_keys(df: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Drop rows whose ``std_text_key`` is overhead and add a ``weight`` column to the rest.

    The weight is the number of nonzero rates for the row's key, or 1 if the key has no rates.
    Pre-aggregating the rates into this count avoids join fan-out.
    """
    rates_by_key = burden_rates.dropna(how="all").groupBy("std_text_key")
    weights = rates_by_key.agg(count_if(is_nonzero("burden_rate")).alias("weight"))
    return (
        join_null_safe(df, weights, ["std_text_key"])
        .fillna({"weight": 1})
        .filter(col("weight") > 0)
    )


def work_orders(labor: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate to one row per material and order, with ``start_ts``, ``quantity``, ``hours`` and ``measures``.

    The quantity is the maximum because the lot size is repeated on every booking and decreases after scrap.
    """
    return (
        dated_bookings(labor, "material", "order_id")
        .groupBy("material", "order_id")
        .agg(
            F.min("end_ts").alias("start_ts"),
            F.max("operation_qty").alias("quantity"),
            F.sum("hours_worked").alias("hours"),
            *measures,
        )
    )


def productive_orders(labor: DataFrame) -> DataFrame:
    """Return the `work_orders` with positive hours and quantity."""
    return work_orders(labor).filter((col("hours") > 0) & (col("quantity") > 0))
