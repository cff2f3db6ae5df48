"""Test column functions on edge cases where they differ from the corresponding Spark built-ins."""

import math
from datetime import datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.functions import fiscal, numeric, temporal, text
from tests.support import frame, settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    def evaluate_expressions(ddl, rows, *expressions):
        input_df = frame(
            spark, ddl, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return [
            row if len(row) > 1 else row[0]
            for row in collect_tuples(input_df.select(*expressions))
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expressions


def test_short_long_and_strict_fiscal_period_parsing(evaluate):
    cases = {
        "Period 03 2023": ("03 23", "Q1 23", 2023, 3, 2023, 3),
        "Period 13 2022": ("13 22", "nan 22", 2022, 13, 2022, 13),
        "Period 3 2023": (None, None, 2023, 20, None, None),
        "Period 11 2023 ": (None, "Q4 nan", 2023, 11, None, None),
        "003.2023": (None,) * 6,
        None: (None,) * 6,
    }
    label_cols = fiscal.month_label("t"), fiscal.quarter_label(
        *fiscal.parse_fiscal_short("t")
    )
    year_month_cols = *fiscal.parse_fiscal_long("t"), *fiscal.parse_fiscal_strict("t")
    assert evaluate("t string", cases, *label_cols, *year_month_cols) == list(
        cases.values()
    )


def test_period_keys_sort_chronologically_and_preserve_leading_zeros(evaluate):
    sort_key = fiscal.period_sort_key("k")
    assert evaluate(
        "k string",
        ["042022", "012023", "000007"],
        sort_key,
        fiscal.sort_key_to_period_key(sort_key),
    ) == [
        (202204, "042022"),
        (202301, "012023"),
        (700, "000007"),
    ]


def test_parse_currency_returns_null_for_malformed_amounts(evaluate):
    valid = {"$1,234.50": 1234.5, " $0.0425 ": 0.0425, "-$5.00": -5.0}
    malformed = ["($5.00)", "€5.00", "", "1e3", "NaN", "5.", "5\n", "٥", None]
    parsed = evaluate("t string", [*valid, *malformed], text.parse_currency("t"))
    assert parsed == [*valid.values(), *[None] * len(malformed)]


def test_parse_step_number_truncates_decimals_and_parse_integer_rejects_them(evaluate):
    cases = {
        "0020": (20, 20),
        "20.99999999999999999": (None, 20),
        "9" * 18: (10**18 - 1, None),
        "0020A": (None, None),
    }
    assert evaluate(
        "t string", cases, text.parse_integer("t"), text.parse_step_number("t")
    ) == list(cases.values())


def test_ratio_distinguishes_infinite_from_undefined(evaluate):
    cases = {
        (3.0, 2.0): 1.5,
        (3.0, 0.0): math.inf,
        (-3.0, -0.0): -math.inf,
        (0.0, 0.0): None,
        (None, 0.0): None,
    }
    assert evaluate("a double, b double", cases, numeric.ratio("a", "b")) == list(
        cases.values()
    )


def test_round_scaled_matches_numpy_exactly(evaluate):
    values = np.arange(-3000, 3001) / 1000
    assert (
        evaluate("x double", values.tolist(), numeric.round_scaled("x"))
        == np.round(values, 2).tolist()
    )


def test_decimal_sort_key_matches_decimal_comparison(evaluate):
    amounts = [
        "0.07",
        "0.70",
        "0.7",
        "00.69999999999999999999",
        "7",
        "7.00",
        "70",
        "100",
        "10.01",
        "1" + "0" * 45,
    ]
    pairs = list(product(amounts, repeat=2))
    is_at_least_10x = numeric.decimal_sort_key("a") >= numeric.decimal_sort_key(
        "b", times_ten_to=1
    )
    assert evaluate("a string, b string", pairs, is_at_least_10x) == [
        Decimal(a) >= 10 * Decimal(b) for a, b in pairs
    ]


def test_elapsed_time_ignores_date_boundaries_and_dst(evaluate):
    cases = {
        (datetime(2023, 1, 1, 23), datetime(2023, 1, 3, 1)): (1, 26.0),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 13, 2, 30)): (1, 24.0),
        (datetime(2023, 11, 4, 12), datetime(2023, 11, 5, 11, 30)): (0, 23.5),
    }
    duration_cols = temporal.elapsed_days("a", "b"), temporal.elapsed_hours("a", "b")
    assert evaluate("a timestamp_ntz, b timestamp_ntz", cases, *duration_cols) == list(
        cases.values()
    )


def test_parse_timestamp_is_timezone_naive_and_returns_null_for_invalid_input(evaluate):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30)
    assert evaluate(
        "t string", ["2023-03-12 02:30", "soon"], temporal.parse_timestamp("t")
    ) == [dst_gap_ts, None]
    parsed_with_format = temporal.parse_timestamp("t", "MM/dd/yyyy, HH:mm")
    raw_values = ["03/12/2023, 02:30", "13/12/2023, 02:30", "3/12/2023, 2:30", ""]
    assert evaluate("t string", raw_values, parsed_with_format) == [
        dst_gap_ts,
        None,
        None,
        None,
    ]


def test_concat_label_never_returns_null(evaluate):
    label = text.concat_label(col("k"), "(", col("n"), ")")
    assert evaluate("k string, n bigint", [("11-104", 20), (None, None)], label) == [
        "11-104(20)",
        "nan(nan)",
    ]
