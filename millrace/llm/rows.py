"""Helpers for keying, staging, joining and aggregating corpus rows whose ids may be null or duplicated."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from millrace.operators.joins import MAX_BROADCAST_BYTES
from millrace.operators.skew import find_hot_keys, salted_join
from millrace.scratch import save_and_count, scratch_scope

DOCUMENT_KEY = ["id_hash", "text_hash"]

_CELLS_PER_CHUNK = 1 << 18
_BYTES_PER_KEY = 64

# By default, shuffle files remain until garbage collection, so they accumulate over a multi-step job. Arrow batches
# are capped because a batch of 10,000 texts is buffered several times on its way to Python, outside Spark-managed memory.
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns: a non-null 128-bit key shared only by rows with the same id and text."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def stage(df: DataFrame, weight: Column | None = None) -> tuple[DataFrame, int]:
    """Materialize ``df`` in the shared scratch directory and release its upstream shuffle files.

    Returns the staged DataFrame and its row count, or the sum of ``weight`` if given.
    """
    with _stage_settings(df.sparkSession):
        return save_and_count(df, weight)


def stage_and_clean_up(
    build_fn: Callable[[], DataFrame], weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Call `stage` on the result of ``build_fn``, then delete the intermediate tables that ``build_fn`` staged."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, build_fn(), weight)


def attach_search_results(
    docs: DataFrame, result_column: str, search_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with its ``result_column`` array from ``search_fn``.

    The results are broadcast if their measured size allows it, which avoids shuffling the texts. Otherwise a salted
    join is used. Rows with a hot id may be identical in every column, so they are salted by source partition id,
    which is stable across task retries.
    """
    results, result_bytes = stage_and_clean_up(
        search_fn, _BYTES_PER_KEY + octet_length(to_json(result_column))
    )
    keyed_docs = docs.select(*document_key(), struct("*").alias("document"))
    if result_bytes <= MAX_BROADCAST_BYTES:
        keyed_docs = keyed_docs.join(broadcast(results), DOCUMENT_KEY, "left")
    else:
        hot_keys = find_hot_keys(keyed_docs, ["id_hash"])
        keyed_docs = salted_join(
            keyed_docs.withColumn("origin", spark_partition_id()),
            results,
            DOCUMENT_KEY,
            "left",
            hot_keys,
        )
    return keyed_docs.select(
        "document", coalesce(result_column, array()).alias(result_column)
    )


def join_lookup_with_salting(
    facts: DataFrame,
    max_rows: int,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a staged table of at most ``max_rows`` rows to ``lookup``, salting its hot keys."""
    return salted_join(facts, lookup, on, how, find_hot_keys(facts, on, max_rows))


def aggregate_to_array(
    df: DataFrame,
    accumulate_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into an array of the given ``shape``.

    ``accumulate_fn`` adds each batch to a per-partition array in place. Only the final sum is collected.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape)
        for batch in batches:
            accumulate_fn(batch, partial_sums)
        for start in range(0, partial_sums.size, _CELLS_PER_CHUNK):
            nonzero_indices = start + np.flatnonzero(
                partial_sums.ravel()[start : start + _CELLS_PER_CHUNK] != 0
            ).astype(np.int32)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": partial_sums.take(nonzero_indices)}
            )

    sums = (
        df.mapInArrow(aggregate_partition, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    total = np.zeros(shape)
    for batch in sums.toArrow().to_batches():
        total.put(batch["cell"].to_numpy(), batch["value"].to_numpy())
    return total


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it on each use, even in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


@contextmanager
def _stage_settings(spark: SparkSession) -> Iterator[None]:
    previous_settings = {
        name: old
        for name, new in _STAGE_SETTINGS.items()
        if (old := spark.conf.get(name)) != new
    }
    for name in previous_settings:
        spark.conf.set(name, _STAGE_SETTINGS[name])
    try:
        yield
    finally:
        for name, old in previous_settings.items():
            spark.conf.set(name, old)
