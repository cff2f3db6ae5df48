"""Streaming sinks that write each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.columns import union_all
from millrace.scratch import save, scratch_scope
from millrace.sources.store import Store, Table


def start_batch_sink(
    stream: DataFrame,
    store: Store,
    table_name: str,
    write_batch: Callable[..., None],
    interval: str | None = None,
    output_mode: str = "append",
    **metrics: Column,
) -> StreamingQuery:
    """Start a query that materializes each micro-batch and passes it to ``write_batch`` with its label.

    The callback's last write must go to ``table_name`` under that label. On restart, Spark replays the unfinished
    batch with the same label and committed writes are skipped. The checkpoint is kept in the store, next to its
    tables. Without a trigger ``interval``, such as ``"10 minutes"``, the query processes the available data and stops.

    ``metrics`` are aggregates with small results. They are observed while the batch is materialized, which
    avoids an extra scan, and their values are passed to ``write_batch`` as keyword arguments of the same names.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if store.table(table_name).has(label):
            # Spark's state store only advances if the batch is executed.
            batch.write.format("noop").mode("append").save()
        else:
            observation = Observation()
            if metrics:
                batch = batch.observe(
                    observation,
                    *(metric.alias(name) for name, metric in metrics.items()),
                )
            with scratch_scope():
                materialized = save(batch)
                write_batch(
                    materialized,
                    label,
                    **{name: observation.get[name] for name in metrics},
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", (store.location / "_streams" / table_name).path
    ).start()


def start_upsert_sink(
    aggregates: DataFrame,
    store: Store,
    table_name: str,
    key_columns: Sequence[str],
    partition_by: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation into ``table_name``."""

    def write_batch(updates: DataFrame, label: str) -> None:
        store.table(table_name).merge(
            updates, key_columns, label, partition_by=partition_by
        )

    return start_batch_sink(
        aggregates, store, table_name, write_batch, interval, "update"
    )


def union_with_stored_rows(
    batch: DataFrame, table: Table, key_columns: Sequence[str], label: str
) -> DataFrame:
    """Union ``batch``, flagged ``is_new``, with the rows ``table`` held for the same keys before this batch.

    Storing per-key state as rows lets a batch use regular DataFrame operators, which can
    split a hot key. A stateful Python function would process all rows for that key in one task.
    """
    dfs = [batch.withColumn("is_new", lit(True))]
    if table.exists(before=label):
        dfs.append(
            table.read(label, matching=batch.select(*key_columns)).withColumn(
                "is_new", lit(False)
            )
        )
    return union_all(dfs)
