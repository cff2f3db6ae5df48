"""Numeric expressions that follow the published tables' conventions. None raise in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    length,
    lit,
    ltrim,
    nanvl,
    replace,
    rint,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from millrace.functions import ColumnOrName, column

HOURS_UNIT = "H"
MINUTES_PER_HOUR = 60


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0 and null for 0/0."""
    num = column(numerator)
    denom = column(denominator)
    return when((denom == 0) & (num != 0), num * math.inf).otherwise(
        try_divide(num, denom)
    )


def round_scaled(value: ColumnOrName, digits: int = 2) -> Column:
    """Scale as a double, round half to even, and scale back.

    ``round`` and ``bround`` use the decimal representation instead, so their results can differ by a cent.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**digits
    return rint(column(value) * scale) / scale + 0.0


def is_finite(value: ColumnOrName) -> Column:
    """Check that ``value`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def infinity_to_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), column(value))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace nulls with 0, preserving the data type."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for a group with no non-null values."""
    return null_to_zero(F.sum(value))


def deterministic_mean(value: ColumnOrName) -> Column:
    """Compute a mean that is bitwise reproducible regardless of row order.

    Each value is split into an integer part and two 31-bit fractional parts. These are summed
    exactly, for totals below 2 ** 53, and recombined once at the end.
    """
    scale, int_part = 2.0**31, rint(value)
    fraction = nanvl(column(value) - int_part, lit(0.0)) * scale
    high_bits = rint(fraction).cast("long")
    low_bits = rint((fraction - rint(fraction)) * scale).cast("long")
    return try_divide(
        F.sum(int_part) + (F.sum(high_bits) + F.sum(low_bits) / scale) / scale,
        count(value),
    )


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the fractional change from ``baseline`` rounded to two decimals, or 0 if undefined."""
    return null_to_zero(round_scaled(ratio(column(value) - column(baseline), baseline)))


def lot_hours(setup: ColumnOrName, run: ColumnOrName, run_unit: ColumnOrName) -> Column:
    """Compute planned hours for one lot. Run time is in minutes unless its unit is exactly ``'H'``.

    Setup time is treated as hours regardless of its unit, for consistency with the published plan.
    """
    run = column(run)
    return column(setup) + when(column(run_unit) == HOURS_UNIT, run).otherwise(
        run / MINUTES_PER_HOUR
    )


def hours_per_unit(
    setup: ColumnOrName,
    run: ColumnOrName,
    run_unit: ColumnOrName,
    quantity: ColumnOrName,
) -> Column:
    return ratio(lot_hours(setup, run, run_unit), quantity)


def decimal_sort_key(amount: ColumnOrName, times_ten_to: int = 0) -> Column:
    """Build an exact sort key for positive decimal strings of arbitrary precision.

    The key is a struct of the first significant digit's position and the significant digits, so
    multiplying by a power of ten only shifts the position.
    """
    digits = replace(amount, lit("."))
    leading_zeros = length(digits) - length(ltrim(digits, lit("0")))
    position = length(substring_index(amount, ".", 1)) - leading_zeros + times_ten_to
    return struct(position.alias("position"), trim(digits, lit("0")).alias("digits"))
