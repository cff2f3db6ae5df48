"""Streaming deduplication of bookings, which the planning system sometimes resends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    collect_set,
    count,
    explode,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.temporal import month_start
from millrace.operators.joins import broadcast_if_small
from millrace.sources.schemas import LABOR
from millrace.sources.store import Store
from millrace.streaming.sinks import start_batch_sink

CLEAN_BOOKINGS_TABLE = "clean_bookings"

_CONTENT_COLUMNS = [name for name in LABOR.columns if name != "row_seq"]
_MONTH_PARTITION_EXPR = "year(end_ts) * 100 + month(end_ts)"


def pass_first_arrivals(
    labor: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each booking to the clean table, dropping duplicates however late they arrive.

    Batches are deduplicated against the table itself, which avoids copying every booking into streaming state. It is
    partitioned by the month of ``end_ts``, so duplicates share a partition and a batch reads only its own months.
    Those months and the row hashes are computed once, while the batch is materialized.
    """
    clean_table = store.table(CLEAN_BOOKINGS_TABLE)

    def write_batch(batch: DataFrame, label: str, months: list[str]) -> None:
        existing = (
            clean_table.read(near=_build_month_timestamps(batch.sparkSession, months))
            if clean_table.exists()
            else batch.limit(0)
        )
        clean_table.append(
            _deduplicate_new_bookings(
                batch, _with_content_hash(existing.select(*labor.columns))
            ),
            label,
            _MONTH_PARTITION_EXPR,
        )

    # Use a sentinel because collect_set drops nulls, and bookings with a null timestamp also have a partition.
    month = coalesce(month_start("end_ts").cast("string"), lit("undated"))
    return start_batch_sink(
        _with_content_hash(labor),
        store,
        CLEAN_BOOKINGS_TABLE,
        write_batch,
        interval,
        months=collect_set(month),
    )


def _with_content_hash(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("content_hash", xxhash64(*_CONTENT_COLUMNS))


def _build_month_timestamps(spark: SparkSession, months: list[str]) -> DataFrame:
    """Return one ``end_ts`` row per month in ``months``, with null for undated bookings."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(months).try_cast("array<date>")).alias("end_ts")
    )


def _deduplicate_new_bookings(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first row of each booking in ``batch`` that is not in ``existing``. Both need a ``content_hash``.

    A row with a unique hash is new, which can be determined by shuffling only the hashes. Rows that share
    a hash are grouped by all content columns, so a hash collision cannot cause data loss.
    """
    columns = batch.drop("content_hash").columns
    new_rows = batch.withColumn("is_new", lit(True))
    existing_rows = existing.withColumn("is_new", lit(False))
    combined = new_rows.union(existing_rows)
    hashes = combined.groupBy("content_hash").agg(
        ((count("*") > 1) & bool_or("is_new")).alias("is_shared")
    )
    shared_hashes = broadcast_if_small(
        hashes.filter("is_shared").select("content_hash")
    )
    candidate_groups = combined.join(
        shared_hashes, "content_hash", "left_semi"
    ).groupBy(*_CONTENT_COLUMNS)
    deduplicated = candidate_groups.agg(
        F.min("row_seq").alias("row_seq"), bool_and("is_new").alias("is_new")
    ).filter("is_new")
    unique_rows = new_rows.join(shared_hashes, "content_hash", "left_anti")
    return unique_rows.select(*columns).union(deduplicated.select(*columns))
