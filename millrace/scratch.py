"""Checkpoints and scratch tables for intermediate results that must survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from millrace.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A write task falls back to sorting by partition at this many open files. True, false and null need only three.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 4

_scoped_paths: ContextVar[list[Location]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if it has none.

    The directory must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory. The enclosing `scratch_scope`, if any, deletes it on exit."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/millrace-{label}-{uuid.uuid4().hex}"
    )
    _scoped_paths.get([]).append(Location(spark, path))
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs. Without them, Spark may reject a join to the source as an ambiguous self-join.
    return df.checkpoint().toDF(*df.columns)


def save(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics and supports column pruning,
    which suits iterative algorithms and results that are joined again.

    ``split_by`` names a boolean partition column, which moves to the end of the schema. The write needs
    no shuffle or sort, and filters on the column benefit from partition pruning.
    """
    return _write(df, create_scratch_path(df.sparkSession, "saved"), split_by)


def save_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Like `save`, but partition the table by ``column`` to enable partition pruning."""
    path = create_scratch_path(df.sparkSession, "saved")
    df.repartitionByRange(column, xxhash64(*df.columns)).write.partitionBy(
        column
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_and_count(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `save`, but also count rows during the write. If given, ``weight`` (e.g. a predicate) is summed instead."""
    return _write_and_count(df, create_scratch_path(df.sparkSession, "saved"), weight)


class LayeredScratchTable:
    """A scratch table for iterative algorithms that append one ``layer`` partition at a time."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = create_scratch_path(spark, "layers")
        self._schema = None
        self.size = 0

    def add(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Write ``df`` as the next layer and return the saved DataFrame and its row count."""
        result = _write_and_count(df, f"{self._path}/layer={self.size}")
        self._schema = df.withColumn("layer", lit(0)).schema
        self.size += 1
        return result

    def read(self) -> DataFrame:
        """Read all layers, with their zero-based index in the ``layer`` column."""
        return self._spark.read.schema(self._schema).parquet(self._path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames backed by them become unreadable."""
    locations: list[Location] = []
    token = _scoped_paths.set(locations)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for location in locations:
            file_system, path = location.resolve()
            file_system.delete(path, True)


def _write(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    if split_by is None:
        df.write.parquet(path)
    else:
        with _enable_concurrent_writers(df.sparkSession):
            df.write.partitionBy(split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write several output partitions concurrently.

    Spark only exposes this as a session-level setting. It does not affect results.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _write_and_count(
    df: DataFrame, path: str, weight: Column | None = None
) -> tuple[DataFrame, int]:
    observation = Observation()
    count_expr = count("*") if weight is None else F.sum(weight.cast("bigint"))
    saved = _write(df.observe(observation, count_expr.alias("rows")), path)
    return saved, observation.get["rows"] or 0
