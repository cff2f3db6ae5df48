"""Reference DuckDB SQL that the tests compare the Spark query results against.

The statements are stored in the ``sql`` directory next to each query's code and read the extracts as views.
No job runs them. A statement can reference another as a table with ``@name``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load(name: str) -> str:
    """Load the statement in ``name.sql`` and expand its references."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(statement: str) -> str:
    """Replace each ``@name`` in ``statement`` with the referenced statement as a subquery."""
    return re.sub(r"@(\w+)", lambda match: f"(\n{load(match[1])})", statement)
