"""Column expressions for the planning system's strings, fiscal periods, numbers and timestamps.

All use Spark built-in functions, so they benefit from code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert ``value`` to a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value
