"""Partitioned Parquet result tables with atomic overwrite, append and merge.

Every write goes to a new numbered directory, a *commit*, which becomes visible once it is marked ``_SUCCESS``. Readers
therefore never see a partial write, a failed write leaves the table unchanged, and no files are ever deleted. An
append or merge writes only the affected partitions, plus a manifest of the directories that make up the table.
Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import StructType

from millrace.operators.joins import join_null_safe, distinct_keys
from millrace.scratch import save, create_scratch_path
from millrace.sources.files import Location

SNAPSHOT = "snapshot"
APPEND = "append"
MERGE = "merge"
COMPACTION = "compaction"

# Compact a partition's directories once this many share a level. Tiered compaction keeps write amplification low.
DIRS_PER_COMPACTION = 8

IDS_PER_PARTITION_SETTING = "spark.millrace.idsPerPartition"
MIN_IDS_PER_PARTITION = 10_000
UNPARTITIONED = "0"

# An integer SQL expression over a row's key, or a function that derives one from the table's initial rows.
Partitioning = str | Callable[[DataFrame], str]

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_COMMIT_PATTERN = re.compile(r"version-([0-9]+)-([a-z]+)-?(.*)")
_GENERATION_PREFIX = "generation="
_COMPLETE = "_SUCCESS"
_CONTENTS = "_contents.json"
_PARTITION = "_partition"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def validate_name(name: str) -> str:
    """Return ``name`` if it is a safe path component, otherwise raise ``ValueError``."""
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a usable name: use letters, digits, '_', '.' and '-'"
        )
    return name


def partition_by_id_range(column: str) -> Partitioning:
    """Range-partition on the numeric part of an ID. IDs are sequential, so a delivery touches few partitions.

    Unless the range width is configured, the initial n rows are spread over about sqrt(n) / 16 ranges. Both the
    partition count and the partition size then grow sublinearly with the size of the plant.
    """
    numeric_id_expr = f"try_cast(regexp_substr({column}, '[0-9]{{1,18}}') AS BIGINT)"

    def build_partition_expr(df: DataFrame) -> str:
        if not (width := df.sparkSession.conf.get(IDS_PER_PARTITION_SETTING, None)):
            count, quartiles = df.agg(
                F.count("*"),
                percentile_approx(expr(numeric_id_expr), [0.25, 0.75], 100),
            ).first()
            id_span = 2 * (quartiles[1] - quartiles[0]) if quartiles else 0
            width = max(MIN_IDS_PER_PARTITION, id_span // (1 + math.isqrt(count) // 16))
        return f"{numeric_id_expr} div {int(width)}"

    return build_partition_expr


class Commit(NamedTuple):
    """A single write to a table. The label is an idempotency key for retried batches and deliveries."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        """The directory name. Avoids ``name=value``, which would make partition discovery union all versions."""
        return f"version-{self.number:09d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )


class _Manifest(NamedTuple):
    """Table state as of a commit. Each partition maps its directories to their compaction levels."""

    partition_by: str
    schema: dict
    partitions: dict[str, dict[str, int]]

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        names = self.partitions if partitions is None else partitions
        return [folder for name in names for folder in self.partitions.get(name, ())]

    def partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _PARTITION, expr(f"coalesce(bigint({self.partition_by}), -1)")
        )

    def touched_by(self, df: DataFrame) -> list[str]:
        return [
            str(value)
            for (value,) in self.partitioned(df).select(_PARTITION).distinct().collect()
        ]


class Table:
    """A versioned result table.

    The first append or merge fixes its `Partitioning`. A table written by `replace` has a single partition.
    """

    def __init__(self, location: Location):
        self.location = location
        self._known: dict[Commit, _Manifest] = {}

    def commits(self, after: int = 0) -> list[Commit]:
        """Return the completed commits numbered above ``after``, oldest first."""
        return [
            commit
            for commit in self._started()
            if commit.number > after and self._is_complete(commit)
        ]

    def latest(self, before: str | None = None) -> Commit | None:
        """Return the latest completed commit, optionally the latest preceding the write labelled ``before``."""
        return next(filter(self._is_complete, reversed(self._started(before))), None)

    def exists(self, before: str | None = None) -> bool:
        return self.latest(before) is not None

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            commit.label == label and self._is_complete(commit)
            for commit in self._started()
        )

    def folders(self) -> list[str]:
        """Return the Parquet directories holding the table's data. There is exactly one after `replace`."""
        return [(self.location / folder).path for folder in self._contents().folders()]

    def superseded_folders(self) -> list[str]:
        """Return directories safe to delete: those needed by neither the table nor a retry of its latest write."""
        latest_commit = self.latest()
        oldest_retained = latest_commit and self.latest(latest_commit.label or None)
        if not oldest_retained:
            return []
        retained, superseded = (
            set(self._contents(latest_commit.label or None).folders()),
            [],
        )
        for commit in takewhile(
            lambda commit: commit < oldest_retained, self._started()
        ):
            commit_dirs = set(self._written(commit).values())
            superseded += (
                sorted(commit_dirs - retained)
                if commit_dirs & retained
                else [commit.folder]
            )
        return [(self.location / folder).path for folder in superseded]

    def read(
        self,
        before: str | None = None,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table.

        ``before`` reads the version preceding the write with that label, so that a retried batch starts from
        the same state. ``near`` prunes the scan to the partitions its rows map to. ``matching`` prunes likewise, and
        also applies a null-safe semi join on all of its columns.
        """
        manifest = self._contents(before)
        if matching is not None:
            near = matching = distinct_keys(matching)
        df = self._scan(
            manifest,
            manifest.folders(None if near is None else manifest.touched_by(near)),
        )
        return (
            df
            if matching is None
            else join_null_safe(df, matching, matching.columns, "left_semi")
        )

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._scan(self._contents_after(commit), self._written(commit).values())

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        commit = self._next(SNAPSHOT, label)
        df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(
            (self.location / commit.folder).path
        )
        self._known = {commit: _build_snapshot_manifest(commit, df.schema)}
        return self.read_commit(commit)

    def append(
        self, df: DataFrame, label: str = "", partition_by: Partitioning = UNPARTITIONED
    ) -> None:
        """Append ``df``, unless a write with this label has already been committed."""
        if not (label and self.has(label)):
            self._compact(
                self._write(df, APPEND, label, self._base(df, partition_by)), label
            )

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        label: str = "",
        deleted: DataFrame | None = None,
        partition_by: Partitioning = UNPARTITIONED,
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys, and delete the rows for the keys in ``deleted``.

        Only the affected partitions are read and rewritten. The write is skipped if its label is already committed.
        """
        if label and self.has(label):
            return
        df = save(df)
        manifest = self._base(df, partition_by)
        stale_dirs = []
        if manifest.partitions:
            keys = distinct_keys(
                df.select(*key_columns)
                if deleted is None
                else df.select(*key_columns).union(deleted.select(*key_columns))
            )
            stale_dirs = manifest.folders(manifest.touched_by(keys))
            df = join_null_safe(
                self._scan(manifest, stale_dirs), keys, key_columns, "left_anti"
            ).unionByName(df)
        self._write(df, MERGE, label, manifest, stale_dirs)

    def _compact(self, manifest: _Manifest, label: str) -> None:
        for level in sorted(
            {
                level
                for folders in manifest.partitions.values()
                for level in folders.values()
            }
        ):
            dirs_at_level = (
                [name for name in folders if folders[name] == level]
                for folders in manifest.partitions.values()
            )
            if to_compact := [
                name
                for names in dirs_at_level
                if len(names) >= DIRS_PER_COMPACTION
                for name in names
            ]:
                manifest = self._write(
                    self._scan(manifest, to_compact),
                    COMPACTION,
                    label,
                    manifest,
                    to_compact,
                    level + 1,
                )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        manifest: _Manifest,
        stale_dirs: Sequence[str] = (),
        level: int = 0,
    ) -> _Manifest:
        """Commit ``df`` in place of ``stale_dirs`` and return the updated manifest."""
        commit = self._next(kind, label)
        removed_dirs = set(stale_dirs)
        partitions = {}
        commit_dir = self.location / commit.folder
        writer = (
            manifest.partitioned(df)
            .hint("rebalance", _PARTITION)
            .write.option(_SUCCESS_MARKER_SETTING, "false")
        )
        writer.partitionBy(_PARTITION).parquet(commit_dir.path)
        for partition, folders in manifest.partitions.items():
            if retained := {
                folder: folder_level
                for folder, folder_level in folders.items()
                if folder not in removed_dirs
            }:
                partitions[partition] = retained
        for partition, folder in self._written(commit).items():
            partitions.setdefault(partition, {})[folder] = level
        manifest = manifest._replace(partitions=partitions)
        (commit_dir / _CONTENTS).write_text(json.dumps(manifest._asdict()))
        (commit_dir / _COMPLETE).touch()
        self._known = {commit: manifest}
        return manifest

    def _base(self, df: DataFrame, partition_by: Partitioning) -> _Manifest:
        if self.exists():
            return self._contents()
        return _Manifest(
            partition_by(df) if callable(partition_by) else partition_by,
            df.schema.jsonValue(),
            {},
        )

    def _contents(self, before: str | None = None) -> _Manifest:
        if not (commit := self.latest(before)):
            raise FileNotFoundError(f"No complete table at {self.location.path}")
        return self._contents_after(commit)

    def _contents_after(self, commit: Commit) -> _Manifest:
        commit_dir = self.location / commit.folder
        if commit in self._known:
            return self._known[commit]
        if commit.kind == SNAPSHOT:
            return _build_snapshot_manifest(
                commit, self.location.spark.read.parquet(commit_dir.path).schema
            )
        return _Manifest(**json.loads((commit_dir / _CONTENTS).read_text()))

    def _written(self, commit: Commit) -> dict[str, str]:
        """Map each partition written by a commit to its directory."""
        if commit.kind == SNAPSHOT:
            return {UNPARTITIONED: commit.folder}
        names = (
            name
            for name in (self.location / commit.folder).children()
            if name.startswith(_PARTITION)
        )
        return {name.partition("=")[2]: f"{commit.folder}/{name}" for name in names}

    def _scan(self, manifest: _Manifest, folders: Iterable[str]) -> DataFrame:
        reader = self.location.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*((self.location / folder).path for folder in folders))

    def _started(self, before: str | None = None) -> list[Commit]:
        matches = filter(None, map(_COMMIT_PATTERN.fullmatch, self.location.children()))
        commits = [Commit(int(match[1]), match[2], match[3]) for match in matches]
        return list(takewhile(lambda commit: commit.label != before, commits))

    def _next(self, kind: str, label: str) -> Commit:
        number = max((commit.number for commit in self._started()), default=0) + 1
        return Commit(number, kind, label and validate_name(label))

    def _is_complete(self, commit: Commit) -> bool:
        return (self.location / commit.folder / _COMPLETE).exists()


def _build_snapshot_manifest(commit: Commit, schema: StructType) -> _Manifest:
    return _Manifest(
        UNPARTITIONED, schema.jsonValue(), {UNPARTITIONED: {commit.folder: 0}}
    )


class Store:
    """A directory of named result tables."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.root = Location(spark, root)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "results") -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, create_scratch_path(spark, purpose))

    @property
    def location(self) -> Location:
        """The directory holding the tables: the latest published generation, or the root if there is none."""
        generations = (self.root / name for name in reversed(self._generations()))
        return next(
            (folder for folder in generations if (folder / _COMPLETE).exists()),
            self.root,
        )

    def table(self, name: str) -> Table:
        location = self.location / validate_name(name)
        return self._tables.setdefault(location.path, Table(location))

    def names(self) -> list[str]:
        """Return the names of the store's committed tables."""
        return [
            name
            for name in self.location.children()
            if _NAME_PATTERN.fullmatch(name) and self.table(name).exists()
        ]

    def superseded_folders(self) -> list[str]:
        """Return paths a retention job may delete: old generations, pre-generation tables and old table versions."""
        current_path = self.location.path
        stale_names = [
            name
            for name in self._generations()
            if (self.root / name).path < current_path
        ]
        if current_path != self.root.path:
            stale_names += [
                name
                for name in self.root.children()
                if Table(self.root / name).exists()
            ]
        stale_versions = [
            folder
            for name in self.names()
            for folder in self.table(name).superseded_folders()
        ]
        return [*((self.root / name).path for name in stale_names), *stale_versions]

    @contextmanager
    def fresh(self) -> Iterator[Store]:
        """Yield an empty staging store that atomically replaces this one if the block exits without error."""
        generation = (
            max(
                (
                    int(name.removeprefix(_GENERATION_PREFIX))
                    for name in self._generations()
                ),
                default=0,
            )
            + 1
        )
        staging_dir = self.root / f"{_GENERATION_PREFIX}{generation:06d}"
        yield Store(self.spark, staging_dir.path)
        (staging_dir / _COMPLETE).touch()

    def _generations(self) -> list[str]:
        return [
            name for name in self.root.children() if name.startswith(_GENERATION_PREFIX)
        ]
