from pathlib import Path

import pytest

from millrace.session import build_session
from millrace.sources.store import Store, Table
from tests.awkward import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, to expose results that depend on the session time zone."""
    session = build_session(
        "millrace-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "results")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Store(spark, tmp_path / "quarantine")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def stop_after(monkeypatch):
    """``stop_after(name)`` injects a one-time failure right after the next append or merge to that table commits."""
    tables_to_fail = set()

    def inject_failure(write):
        def write_then_fail(table, *args, **kwargs):
            write(table, *args, **kwargs)
            name = Path(table.location.path).name
            if name in tables_to_fail:
                tables_to_fail.remove(name)
                raise OSError("power cut")

        return write_then_fail

    for method in ("append", "merge"):
        monkeypatch.setattr(Table, method, inject_failure(getattr(Table, method)))
    return tables_to_fail.add
