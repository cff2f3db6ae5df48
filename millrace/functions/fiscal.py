"""Parse and format fiscal periods, whose source strings do not sort chronologically.

Bookings and purchase lines use strings like ``'Period 03 2023'``. The published tables use two lenient
parsers, *short* and *long*, which can disagree on malformed input; the analyses use the strict parser.
The purchase histories use keys like ``'012023'`` (period, then year).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    get,
    lit,
    substring,
    when,
)

from millrace.functions import ColumnOrName, column
from millrace.functions.text import concat_label, extract_regex, fully_matches

# Regex patterns for each fiscal period parser and for validating period keys.
SHORT_MONTH = r"\b[0-9]{2}\b"
SHORT_YEAR = r"[0-9]{2}$"
LONG_PERIOD = r"(?<=\s)[0-9]{2}"
LONG_YEAR = r"(?<=\s)[0-9]{4}"
STRICT_PERIOD = r"Period [0-9]{2} [0-9]{4}"
PERIOD_KEY = r"[0-9]{6}"


def parse_fiscal_short(text: ColumnOrName) -> tuple[Column, Column]:
    """Extract the two-digit year and two-digit month as strings."""
    return extract_regex(text, SHORT_YEAR), extract_regex(text, SHORT_MONTH)


def parse_fiscal_long(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse the year and period as integers. ``'Period 3 2023'`` parses as period 20."""
    return extract_regex(text, LONG_YEAR).try_cast("int"), extract_regex(
        text, LONG_PERIOD
    ).try_cast("int")


def parse_fiscal_strict(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse the year and period as integers. Both are null unless the format is exactly ``'Period PP YYYY'``."""
    valid_text = when(fully_matches(text, STRICT_PERIOD), column(text))
    return substring(valid_text, 11, 4).try_cast("int"), substring(
        valid_text, 8, 2
    ).try_cast("int")


def is_period_key(key: ColumnOrName = "period_key") -> Column:
    return fully_matches(key, PERIOD_KEY)


def parse_period_key(key: ColumnOrName = "period_key") -> tuple[Column, Column]:
    """Parse a valid period key into an integer year and period."""
    return substring(key, 3, 4).try_cast("int"), substring(key, 1, 2).try_cast("int")


def period_sort_key(key: ColumnOrName = "period_key") -> Column:
    """Convert a valid period key to a chronological sort key, e.g. ``'012023'`` to 202301."""
    year, period = parse_period_key(key)
    return year * 100 + period


def sort_key_to_period_key(sort_key: ColumnOrName) -> Column:
    """Convert a sort key back to a period key. Inverse of `period_sort_key`."""
    return format_string(
        "%02d%04d", column(sort_key) % 100, floor(column(sort_key) / 100)
    )


def quarter_number(month: ColumnOrName) -> Column:
    """Map months 1-12 to quarters 1-4. Return null for other values, such as year-end period 13."""
    return get(
        lit([1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]), column(month).try_cast("int") - 1
    )


def month_to_quarter(month: ColumnOrName) -> Column:
    """Return ``'Q1'`` to ``'Q4'`` for months 1-12, otherwise null."""
    return concat(lit("Q"), quarter_number(month).cast("string"))


def month_label(text: ColumnOrName) -> Column:
    """Build a label like ``'03 23'`` using the short parser, or null if the month or year is missing."""
    year, month = parse_fiscal_short(text)
    return concat(month, lit(" "), year)


def quarter_label(short_year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format short parser output like ``'Q1 23'``, or null if the month is null. Period 13 gives ``'nan 23'``."""
    return when(
        column(month).isNotNull(),
        concat_label(month_to_quarter(month), " ", column(short_year)),
    )
