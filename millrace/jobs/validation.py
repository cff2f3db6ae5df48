"""Input validation: count the values that the jobs cannot parse and quarantine their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from millrace.functions import text
from millrace.functions.fiscal import STRICT_PERIOD, is_period_key
from millrace.operators.columns import union_all
from millrace.plans.audits import DataQualityError
from millrace.sources.extracts import Extracts
from millrace.sources.store import Store

MALFORMED_VALUES = "malformed_values"
SOURCE_ROW_COLUMN = "row"
VALUE_CLASSES = ("null", "unassigned", "valid", "malformed")


@dataclass(frozen=True)
class ColumnCheck:
    """A validation rule for a single column."""

    table: str
    column: str
    is_valid: Callable[[str], Column]
    is_number: bool = False
    unassigned_text: str | None = None
    unassigned_mark: str | None = text.UNASSIGNED

    def classify(self) -> Column:
        """Return the first class in `VALUE_CLASSES` that matches the column value."""
        value = col(self.column)
        is_unassigned = value.eqNullSafe(self.unassigned_mark)
        if self.unassigned_text:
            is_unassigned |= value.contains(self.unassigned_text)
        value_class = when(value.isNull(), "null").when(is_unassigned, "unassigned")
        return value_class.when(self.is_valid(self.column), "valid").otherwise(
            "malformed"
        )

    def fails(self) -> Column:
        return self.classify() == "malformed"


def _matches(pattern: str) -> Callable[[str], Column]:
    return lambda column: text.fully_matches(column, pattern)


CHECKS = (
    ColumnCheck("labor", "order_id", _matches(text.INTEGER_PATTERN), is_number=True),
    ColumnCheck("labor", "operation", _matches(text.INTEGER_PATTERN), is_number=True),
    ColumnCheck("labor", "fiscal_period", _matches(STRICT_PERIOD)),
    ColumnCheck("ovs_orders", "fiscal_period", _matches(STRICT_PERIOD)),
    ColumnCheck(
        "ovs_orders",
        "operation",
        _matches(text.STEP_NUMBER_PATTERN),
        is_number=True,
        unassigned_text=text.UNASSIGNED_OPERATION,
    ),
    ColumnCheck("purchase_history", "period_key", is_period_key),
    ColumnCheck(
        "purchase_history",
        "price_text",
        lambda column: text.normalize_amount(column).isNotNull(),
        is_number=True,
    ),
    ColumnCheck("vendor_history", "period_key", is_period_key),
)


def first_malformed_numeric_column(table: str) -> Column:
    """Return the name of the first malformed numeric column in each row of ``table``, or null if there is none."""
    numeric_checks = (
        check for check in CHECKS if check.table == table and check.is_number
    )
    return coalesce(*(when(check.fails(), check.column) for check in numeric_checks))


def rows_with_malformed_numbers(df: DataFrame, table: str) -> DataFrame:
    """Return the rows that the marts reject, with `first_malformed_numeric_column` added as ``reject_reason``."""
    return df.withColumn("reject_reason", first_malformed_numeric_column(table)).filter(
        col("reject_reason").isNotNull()
    )


def validate_inputs(
    extracts: Extracts, quarantine: Store, strict: bool = False
) -> DataFrame:
    """Count each checked column's values by class, and write the malformed ones to ``quarantine``.

    Raises if a table does not match its schema. With ``strict``, also raises on a malformed number,
    after the quarantine table has been written.
    """
    names = list(dict.fromkeys(check.table for check in CHECKS))
    table_checks = [
        (df, [c for c in CHECKS if c.table == name])
        for name, df in zip(names, extracts.open(*names))
    ]
    malformed_dfs = [
        find_malformed_values(
            df.withColumn(SOURCE_ROW_COLUMN, to_json(struct("*"))), checks
        )
        for df, checks in table_checks
    ]
    quarantine_malformed_values(union_all(malformed_dfs), quarantine, strict)
    return union_all([_count_value_classes(*pair) for pair in table_checks])


def quarantine_malformed_values(
    malformed_df: DataFrame, quarantine: Store, strict: bool
) -> None:
    """Overwrite the quarantine table with the output of `find_malformed_values`.

    With ``strict``, raise `DataQualityError` after the write if any value comes from a numeric column.
    """
    quarantined_df = quarantine.table(MALFORMED_VALUES).replace(malformed_df)
    if strict and (row := quarantined_df.filter("is_number").first()):
        raise DataQualityError(
            f"{row.table_name}.{row.column_name} has malformed numbers, such as {row.value!r}"
        )


def _check_label_columns(check: ColumnCheck) -> list[Column]:
    return [
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
    ]


def _count_value_classes(df: DataFrame, checks: Iterable[ColumnCheck]) -> DataFrame:
    def count_by_class(check: ColumnCheck) -> Column:
        class_counts = (
            count_if(col(check.column) == name).alias(f"{name}_rows")
            for name in VALUE_CLASSES
        )
        return struct(*_check_label_columns(check), *class_counts)

    classified_df = df.select(
        *(check.classify().alias(check.column) for check in checks)
    )
    return classified_df.agg(
        array(*map(count_by_class, checks)).alias("counts")
    ).select(inline("counts"))


def find_malformed_values(df: DataFrame, checks: Iterable[ColumnCheck]) -> DataFrame:
    """Return each ``value`` that fails a check, with its table, its column and the `SOURCE_ROW_COLUMN` from ``df``."""

    def build_violation(check: ColumnCheck) -> Column:
        details = struct(
            *_check_label_columns(check),
            lit(check.is_number).alias("is_number"),
            col(check.column).alias("value"),
        )
        return when(check.fails(), details)

    violations = list(map(build_violation, checks))
    invalid_df = df.filter(coalesce(*violations).isNotNull())
    return invalid_df.select(
        inline(array_compact(array(*violations))), SOURCE_ROW_COLUMN
    )
