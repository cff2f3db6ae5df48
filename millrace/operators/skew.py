"""Hot key detection and salted joins for skewed data.

A single material can account for a third of all rows. Sums and counts are unaffected, since Spark partially
aggregates them before the shuffle. Windows, quantiles and joins are sensitive to skew, so they call
`find_hot_keys` first and route hot groups to a path that splits them across tasks. Both paths return the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from millrace.session import get_shuffle_partitions

GROUP_ROWS_SETTING = "spark.millrace.maxGroupRows"
DEFAULT_GROUP_ROWS = 200_000

# Hot groups are tracked by the hash slot of their key, which bounds the broadcast size however many there are.
_HASH_SLOTS = 1 << 22

# Expected sample size for a group at the row limit; enough to estimate its size to within about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100

# Enough splits to distribute a key evenly across all tasks. More would only replicate its lookup rows further.
_SPLITS_PER_PARTITION = 8

_UNSUPPORTED_SALT_TYPES = re.compile(r"\b(double|float|map|variant)\b(?!:)")

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``, if any, as a table of hash slots (``_slot``) and split counts (``_pieces``).

    A group whose hash slot collides with a hot group's is also treated as hot, which is harmless.
    """

    keys: Sequence[str]
    slots: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.slots is not None

    def route(self, df: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to the rows of hot groups and ``regular`` to the rest, and union the results.

        The rows are separated by broadcast joins, so no row is shuffled for both paths.
        """
        if not self:
            return regular(df)
        return regular(self._join(df, "left_anti")).unionByName(
            hot(self._join(df, "left_semi"))
        )

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add the split count ``_pieces`` to every row of ``df``, defaulting to 1 outside the hot groups."""
        return self._join(df, "left").drop("_slot").fillna({"_pieces": 1})

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.slots), _hash_slot(self.keys) == col("_slot"), how
        )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    limit: int | None = None,
) -> HotKeys:
    """Scan the key columns once to find groups with more than ``limit`` rows (default: `max_group_rows`).

    Sizes are estimated from a sample, so very little data is shuffled. The estimates affect only a group's
    execution path, never its result. If ``df`` is expensive to compute, pass the table it is aggregated from.
    The scan is skipped if ``row_count`` is given and is within the limit.
    """
    limit = limit or max_group_rows(df.sparkSession)
    if row_count is not None and row_count <= limit:
        return HotKeys(keys)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    max_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sampled_groups = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(_hash_slot(keys).alias("_slot"), xxhash64(*keys))
    )
    split_counts_df = sampled_groups.agg(
        least(ceil(count("*") / (limit * fraction)), lit(max_splits)).alias("_pieces")
    )
    hot_slots = (
        split_counts_df.filter(col("_pieces") > 1)
        .groupBy("_slot")
        .agg(F.max("_pieces").alias("_pieces"))
        .toArrow()
    )
    return HotKeys(
        keys, df.sparkSession.createDataFrame(hot_slots) if len(hot_slots) else None
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key of ``fact_df`` across several tasks.

    Only the lookup rows of hot keys are replicated. ``hot`` may be keyed on a subset of ``on``. The salt is a
    hash of the row, so it is deterministic across task retries; the rows of a hot key should therefore differ.
    The hash excludes floating-point columns, since a recomputed sum can change in its last digit,
    as well as maps and variants, which Spark does not hash.
    """
    hot = find_hot_keys(fact_df, on) if hot is None else hot
    salted_df, replicated_df, join_keys = _salt(fact_df, lookup_df, on, hot)
    return salted_df.join(replicated_df, join_keys, how).drop("_salt")


def fan_out_join(
    df: DataFrame, fan_out_df: DataFrame, on: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Run an inner join whose output can far exceed both inputs because ``hot`` keys have many rows in ``fan_out_df``.

    Spark sizes tasks by their input, so a single task would otherwise produce all of a hot key's matches.
    """
    salted_df, replicated_df, join_keys = _salt(fan_out_df, df, on, hot)
    if hot:
        salted_df = salted_df.repartition(
            get_shuffle_partitions(fan_out_df.sparkSession), *join_keys
        ).hint("merge")
    return salted_df.join(replicated_df, join_keys).drop("_salt")


def _hash_slot(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).bitwiseAND(_HASH_SLOTS - 1)


def _salt(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return ``fact_df`` with one salt per row, ``lookup_df`` replicated for each salt, and the join keys."""
    fact_types = dict(fact_df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in on if fact_types[key] != lookup_types[key]]:
        raise TypeError(
            f"The keys {mismatched} must have the same type on both sides, or they hash differently"
        )
    if not hot:
        return fact_df, lookup_df, list(on)
    hash_columns = [
        name
        for name, dtype in fact_types.items()
        if name in on or not _UNSUPPORTED_SALT_TYPES.search(dtype)
    ]
    salt = pmod(xxhash64(*hash_columns), col("_pieces"))
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted_df = hot.with_pieces(fact_df).withColumn("_salt", salt).drop("_pieces")
    replicated_df = (
        hot.with_pieces(lookup_df).withColumn("_salt", all_salts).drop("_pieces")
    )
    return salted_df, replicated_df, [*on, "_salt"]
