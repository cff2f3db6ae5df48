"""Ingest the labor text export into a typed table."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, to_json, when

from millrace.functions.temporal import parse_timestamp
from millrace.functions.text import parse_integer
from millrace.jobs.incremental import append_new_rows
from millrace.jobs.validation import first_malformed_numeric_column
from millrace.operators.columns import union_all
from millrace.scratch import save
from millrace.session import run_concurrently
from millrace.sources.delimited import CORRUPT_RECORD_COLUMN, read_export
from millrace.sources.schemas import LABOR, TEXT, TIME
from millrace.sources.store import Table


def parse_bookings(raw_df: DataFrame, timestamp_format: str | None = None) -> DataFrame:
    """Cast an export's string columns to the labor schema and set ``reject_reason`` on invalid rows.

    The reason names the first column that fails to parse. Rejected rows keep their original values as JSON in ``raw``.
    """
    casts: dict[str, Column] = {}
    for field in LABOR.schema:
        if field.dataType == TIME:
            casts[field.name] = parse_timestamp(field.name, timestamp_format)
        elif field.dataType != TEXT:
            casts[field.name] = col(field.name).try_cast(field.dataType)
    reason = coalesce(
        when(col(CORRUPT_RECORD_COLUMN).isNotNull(), CORRUPT_RECORD_COLUMN),
        first_malformed_numeric_column(LABOR.name),
        when(col("row_seq").isNull(), "row_seq"),
        *(
            when(col(name).isNotNull() & value.isNull(), name)
            for name, value in casts.items()
        ),
    )
    raw_json = when(col("reject_reason").isNotNull(), to_json(struct(*raw_df.columns)))
    numeric_ids = {
        "order_number": parse_integer("order_id"),
        "operation_number": parse_integer("operation"),
    }
    return (
        raw_df.withColumn("reject_reason", reason)
        .withColumns({**casts, **numeric_ids, "raw": raw_json})
        .drop(CORRUPT_RECORD_COLUMN)
    )


def ingest_labor_export(
    path: str | PathLike,
    accepted: Table,
    rejected: Table,
    timestamp_format: str | None = None,
    **csv_options: str,
) -> DataFrame:
    """Append an export's valid bookings to ``accepted`` and its invalid ones, with a reason, to ``rejected``.

    Previously ingested rows are skipped, so reloading the same files is idempotent.
    Returns all rows ingested so far, with a null ``reject_reason`` on the accepted rows.
    """
    spark = accepted.location.spark
    bookings = parse_bookings(
        read_export(spark, path, LABOR, **csv_options), timestamp_format
    )
    staged_df = save(
        bookings.withColumn("is_usable", col("reject_reason").isNull()),
        split_by="is_usable",
    )
    valid_df = staged_df.filter("is_usable").drop("is_usable", "reject_reason", "raw")
    invalid_df = staged_df.filter("NOT is_usable").drop("is_usable")
    if rejected.exists():
        invalid_df = invalid_df.join(
            rejected.read().select("raw"), "raw", "left_anti"
        ).select(*bookings.columns)
    run_concurrently(
        spark,
        lambda: append_new_rows(valid_df, accepted),
        lambda: rejected.append(invalid_df),
    )
    return union_all([accepted.read(), rejected.read().drop("raw")])
