"""Batch and streaming readers that validate Parquet extracts against their declared layouts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.operators.columns import select_by_position, union_all
from millrace.operators.periods import period_names
from millrace.session import run_concurrently
from millrace.sources import schemas
from millrace.sources.files import Location
from millrace.sources.schemas import Layout, SchemaError

PARQUET_SUFFIX = ".parquet"
VENDOR_TABLE_SUFFIX = "_VEN"


def resolve_read_schema(
    spark: SparkSession, path: str | PathLike, layout: Layout
) -> StructType:
    """Return the read schema for ``path``. Fails on a missing column, which Spark would silently read as nulls."""
    inferred_schema = spark.read.parquet(str(path)).schema
    try:
        return layout.stored_schema(inferred_schema)
    except SchemaError:
        # Skip type checks for partition columns: Spark infers their types and treats period_key=012023 as a number.
        data_columns = (
            spark.read.option("recursiveFileLookup", True).parquet(str(path)).columns
        )
        return layout.stored_schema(
            inferred_schema, untyped=set(inferred_schema.names) - set(data_columns)
        )


def read_snapshot(
    spark: SparkSession, path: str | PathLike, layout: Layout
) -> DataFrame:
    """Read one Parquet table, partitioned or not, with its declared schema."""
    return layout.conform(
        spark.read.schema(resolve_read_schema(spark, path, layout)).parquet(str(path))
    )


def read_feed(
    spark: SparkSession,
    path: str | PathLike,
    layout: Layout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest file first.

    If the directory is initially empty, incoming files must use the declared column names.
    """
    try:
        read_schema = resolve_read_schema(spark, path, layout)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        read_schema = layout.schema
    reader = spark.readStream.schema(read_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return layout.conform(reader.parquet(str(path)))


def union_period_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], layout: Layout
) -> DataFrame:
    """Union per-period tables by column name, adding ``period_key`` and selecting the columns of ``layout``."""
    empty_df = spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in layout.schema)
    )
    period_dfs = [
        table.withColumn("period_key", lit(period)) for period, table in tables.items()
    ]
    return union_all(period_dfs or [empty_df]).select(*layout.columns)


class RawStore:
    """A directory of input tables, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.root = Location(spark, root)

    def path(self, name: str) -> str:
        return (self.root / f"{name}{PARQUET_SUFFIX}").path

    def names(self) -> list[str]:
        return [
            name.removesuffix(PARQUET_SUFFIX)
            for name in self.root.children()
            if name.endswith(PARQUET_SUFFIX)
        ]

    def read(self, layout: Layout, name: str | None = None) -> DataFrame:
        """Read the table ``name``, which defaults to ``layout.name``."""
        return read_snapshot(self.spark, self.path(name or layout.name), layout)

    def read_periods(
        self, table_layout: Layout, output_layout: Layout, suffix: str = ""
    ) -> DataFrame:
        """Read and union all tables named ``<period_key><suffix>``."""
        periods = period_names(
            name.removesuffix(suffix) for name in self.names() if name.endswith(suffix)
        )
        tables = run_concurrently(
            self.spark,
            *(partial(self.read, table_layout, period + suffix) for period in periods),
        )
        return union_period_tables(
            self.spark, dict(zip(periods, tables)), output_layout
        )


def _lazy_extract_property(layout: Layout) -> cached_property:
    return cached_property(lambda extracts: extracts.store.read(layout))


class Extracts:
    """Job input tables, each lazily loaded and validated on first access.

    Tables are read from ``data_dir`` unless supplied as keyword arguments.
    """

    labor = _lazy_extract_property(schemas.LABOR)
    routing = _lazy_extract_property(schemas.ROUTING)
    burden_rates = _lazy_extract_property(schemas.BURDEN_RATES)
    ovs_orders = _lazy_extract_property(schemas.OVS_ORDERS)
    quarter_calendar = _lazy_extract_property(schemas.QUARTER_CALENDAR)
    purchase_history = _lazy_extract_property(schemas.PURCHASE_HISTORY)
    vendor_history = _lazy_extract_property(schemas.VENDOR_HISTORY)
    frames = _lazy_extract_property(schemas.FRAMES)
    cost_overrides = _lazy_extract_property(schemas.COST_OVERRIDES)
    bom_lines = _lazy_extract_property(schemas.BOM_LINES)
    sales_orders = _lazy_extract_property(schemas.SALES_ORDERS)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | PathLike | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self._folder = data_dir
        for name, table in tables.items():
            if not isinstance(getattr(Extracts, name, None), cached_property):
                raise TypeError(f"There is no extract called {name}")
            setattr(self, name, table)

    @property
    def store(self) -> RawStore:
        if self._folder is None:
            raise FileNotFoundError(
                "The job needs an extract that was not supplied, and has no folder to read it from"
            )
        return RawStore(self.spark, self._folder)

    @cached_property
    def extra_exclusions(self) -> DataFrame:
        """Read the exclusion list. It is maintained manually, so its column is selected by position, not by name."""
        layout = schemas.EXTRA_EXCLUSIONS
        df = select_by_position(
            self.spark.read.parquet(self.store.path(layout.name)), 0, 1
        ).toDF(*layout.columns)
        return df.to(layout.stored_schema(df.schema))

    def open(self, *names: str) -> list[DataFrame]:
        """Load the named tables concurrently. Fails if any of them does not match its layout."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )


def read_extracts(
    spark: SparkSession, data_dir: str | PathLike, *names: str
) -> list[DataFrame]:
    """Read the named extracts from ``data_dir`` and return them in the requested order."""
    return Extracts(spark, data_dir).open(*names)
