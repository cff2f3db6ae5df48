"""Every query of the library by name. A query takes a session and a folder of extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import queries as function_queries
from millrace.jobs import queries as job_queries
from millrace.models import queries as model_queries
from millrace.operators.queries import filtering, grouping, joining, sequencing, shaping
from millrace.plans import queries as plan_queries
from millrace.sources import queries as source_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    job_queries,
    plan_queries,
    model_queries,
    source_queries,
    shaping,
    filtering,
    joining,
    grouping,
    sequencing,
    function_queries,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
