"""Schema operators for renaming, selecting and casting columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import DataType, DoubleType, IntegralType


def header(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def trim_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.strip() for name in df.columns))


def select_by_position(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    return df.select(*map(header, df.columns[start:stop]))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions such as regexes only once per row.

    The optimizer inlines a plain projection into every filter that references it, tripling the parsing cost.
    It does not inline a single-row generator, and still pushes other filters down to the scan.
    """
    generator = inline(
        array(struct(*(expr.alias(name) for name, expr in columns.items())))
    )
    return df.select(
        *(header(name) for name in df.columns if name not in columns), generator
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def downcast_numeric(value: Column, source_type: DataType) -> Column:
    """Cast doubles to float and integers to tinyint (null on overflow). Other types are returned unchanged."""
    if isinstance(source_type, DoubleType):
        return value.cast("float")
    if isinstance(source_type, IntegralType):
        return when(value.between(-128, 127), value).try_cast("tinyint")
    return value


def narrow_types(df: DataFrame, flag_col: str = "lossy") -> DataFrame:
    """Downcast the numeric columns of a flat DataFrame and flag rows where any cast is lossy."""
    projections, loss_checks = [], []
    for field in df.schema:
        original = header(field.name)
        downcast = downcast_numeric(original, field.dataType)
        projections.append(downcast.alias(field.name))
        if downcast is not original:
            loss_checks.append(~downcast.cast(field.dataType).eqNullSafe(original))
    return df.select(*projections, reduce(or_, loss_checks, lit(False)).alias(flag_col))
