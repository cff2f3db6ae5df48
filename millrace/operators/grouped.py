"""Grouped map transformations with user-defined rules. The same rule definition is used at any data size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import get_shuffle_partitions


@dataclass(frozen=True)
class GroupRule:
    """A per-group transformation whose output schema is the DDL string ``columns``.

    ``on_groups`` takes the full DataFrame and the grouping keys, and implements the rule with DataFrame operators.
    These can split a hot group across tasks, so prefer this form to `GroupRule.in_python` where possible.
    """

    on_groups: Callable[[DataFrame, Sequence[str]], DataFrame]
    columns: str

    @classmethod
    def in_python(cls, func: Callable[[pa.Table], pa.Table], columns: str) -> GroupRule:
        """Create a rule that receives each group as an Arrow table. The largest group must fit in worker memory."""

        def apply_to_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            schema = to_arrow_schema(StructType.fromDDL(columns))
            # Python overhead scales with group count, not bytes, so small partitions must not be coalesced.
            groups = df.repartition(
                get_shuffle_partitions(df.sparkSession), *keys
            ).groupBy(*keys)
            return groups.applyInArrow(
                lambda group: func(group).select(schema.names).cast(schema), columns
            )

        return cls(apply_to_groups, columns)


def grouped_map(df: DataFrame, keys: Sequence[str], rule: GroupRule) -> DataFrame:
    """Apply ``rule`` to each group of ``keys`` and conform the combined result to the rule's output schema."""
    output_schema = StructType.fromDDL(rule.columns)
    return rule.on_groups(df, keys).select(*output_schema.names).to(output_schema)
