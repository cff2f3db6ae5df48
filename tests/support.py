"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.skew import GROUP_ROWS_SETTING
from millrace.sources import schemas
from millrace.sources.schemas import Layout

# Treat groups of a few dozen rows as skewed, and stop AQE from coalescing their range partitions.
SMALL_GROUP_SPLIT_CONF = {
    GROUP_ROWS_SETTING: "25",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Default values for columns that a test does not specify.
COLUMN_DEFAULTS = {
    "fiscal_period": "Period 01 2023",
    "period_key": "012023",
    "material": "M",
    "order_id": "1",
    "work_center": "A",
    "std_text_key": "K",
    "end_ts": "2023-01-01",
    "operation_qty": 1.0,
    "hours_worked": 1.0,
    "base_qty": 1.0,
    "setup_unit": "H",
    "labor_run_unit": "H",
    "po_amount": 1.0,
    "qty_per": 1.0,
    "customer": "C",
    "order_date": "2023-01-01",
    "quantity": 1.0,
}


def get_data_dir(scale_factor: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(data_root) / scale_factor)


def make_arrow_extract(layout: Layout, columns: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a source extract as an Arrow table, filling ``columns`` from ``rows`` in ``row_seq`` order."""
    defaults = {
        **COLUMN_DEFAULTS,
        "operation": 10 if layout is schemas.ROUTING else "0010",
    }
    records = []
    for row_number, row in enumerate(rows, start=1):
        record = {
            **defaults,
            "row_seq": row_number * 10,
            **dict(zip(columns.split(), row, strict=True)),
        }
        if isinstance(record["end_ts"], str):
            record["end_ts"] = datetime.fromisoformat(record["end_ts"])
        date_strings = {
            name: value
            for name, value in record.items()
            if name.endswith("_date") and isinstance(value, str)
        }
        records.append(
            record
            | {name: date.fromisoformat(value) for name, value in date_strings.items()}
        )
    return pa.Table.from_pylist(records, to_arrow_schema(layout.schema))


def extract(
    spark: SparkSession, layout: Layout, columns: str = "", rows: Iterable[tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_extract(layout, columns, rows), layout.schema
    )


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run in DuckDB over ``folder``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Task(NamedTuple):
    """Metrics for a finished Spark task: input rows read, shuffle rows read and bytes written."""

    stage: int
    rows_read: int
    rows_shuffled: int
    bytes_written: int


class SparkActivity:
    """Task metrics (``tasks``) and physical plan descriptions (``plans``) captured in a `watched` block."""

    def __init__(self):
        self.tasks: list[Task] = []
        self.plans: list[str] = []

    def largest_share(self, least_rows: int) -> float:
        """Return the largest per-task share of a stage's shuffle rows, among stages with ``least_rows`` or more."""
        counts_by_stage = {task.stage: [] for task in self.tasks}
        for task in self.tasks:
            counts_by_stage[task.stage].append(task.rows_shuffled)
        return max(
            max(counts) / sum(counts)
            for counts in counts_by_stage.values()
            if sum(counts) >= least_rows
        )


@contextmanager
def watched(spark: SparkSession, folder: Path) -> Iterator[SparkActivity]:
    """Write a Spark event log to a new ``folder`` during the block, and parse it into the yielded object on exit."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    activity = SparkActivity()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield activity
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(
        json.loads, (folder / "events").read_text(encoding="utf-8").split("\n")[:-1]
    ):
        if event["Event"].endswith("SQLExecutionStart"):
            activity.plans.append(event["physicalPlanDescription"])
        elif metrics := event.get("Task Metrics"):
            read_counts = (
                metrics["Input Metrics"]["Records Read"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
            shuffle_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            bytes_written = (
                shuffle_bytes
                + metrics["Disk Bytes Spilled"]
                + metrics["Output Metrics"]["Bytes Written"]
            )
            activity.tasks.append(Task(event["Stage ID"], *read_counts, bytes_written))


def run_queries(
    spark: SparkSession, queries: dict[str, Callable], folder: str
) -> dict[str, Future]:
    """Run queries concurrently, which on small tables is several times faster than running them sequentially."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda run=query: run(spark, folder).toArrow())
            for name, query in queries.items()
        }


def get_selected_names(request) -> set[str]:
    """Return the ``name`` parameter values of the selected tests in the requesting module."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return {item.callspec.params.get("name") for item in tests}


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list:
    """Order by non-numeric values, then by rounded numbers, so that floating-point error does not reorder rows."""
    numbers = [value for value in row if isinstance(value, (int, float))]
    text = ["" if isinstance(value, (int, float)) else repr(value) for value in row]
    return [
        text,
        [
            f"{value * math.pi + 0.0:.6e}" if abs(value) > 1e-9 else ""
            for value in numbers
        ],
        numbers,
    ]
