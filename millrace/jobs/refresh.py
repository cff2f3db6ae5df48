"""Daily refresh job that rebuilds all marts and can resume an interrupted run."""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.jobs.marts import (
    LABOR_HOURS,
    MARTS,
    OUTSIDE_PROCESSING,
    PURCHASING,
    get_required_extracts,
    publish_marts,
    summarize_tables,
)
from millrace.session import run_concurrently
from millrace.sources.extracts import Extracts
from millrace.sources.store import Store, validate_name

log = logging.getLogger(__name__)

RETRIES = 1

# Each stage maps task names to marts. Stages run sequentially; tasks within a stage run concurrently.
STAGES = (
    {"outside_processing": OUTSIDE_PROCESSING},
    {"purchasing": PURCHASING},
    {
        "process_days": ("process_wait_days",),
        "work_center_load": ("work_center_load",),
        "labor_hours": LABOR_HOURS,
    },
)


class TaskFailed(RuntimeError):
    """Raised when a refresh task fails after exhausting its retries."""


class RunRecord:
    """Tracks a run's attempts and completed tasks using marker files in the results store."""

    def __init__(self, results: Store, run_id: str):
        self._folder = results.root / "_runs" / validate_name(run_id)

    def begin_attempt(self) -> int:
        attempt = len((self._folder / "attempts").children()) + 1
        (self._folder / "attempts" / str(attempt)).touch()
        return attempt

    def finish(self, task: str, attempt: int) -> None:
        (self._folder / "finished" / f"{task}.{attempt}").touch()

    def finished(self) -> dict[str, int]:
        """Map each completed task to the attempt that completed it."""
        markers = (
            name.rpartition(".") for name in (self._folder / "finished").children()
        )
        return {task: int(attempt) for task, _, attempt in markers}


def refresh_marts(
    extracts: Extracts,
    results: Store,
    quarantine: Store | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite all nine marts and return each ``mart``, its stored ``row_count`` and the ``attempt`` that wrote it.

    All inputs are checked before anything is written. A failed task is retried once; if it fails
    again, `TaskFailed` is raised and the remaining stages are skipped. Rerunning with the same
    ``run_id`` skips completed tasks.
    """
    extracts.open(*get_required_extracts(MARTS))
    run_id = run_id or uuid.uuid4().hex
    run_record = RunRecord(results, run_id)
    attempt = run_record.begin_attempt()

    def run_task(task: str, marts: tuple[str, ...]) -> None:
        for retries_left in range(RETRIES, -1, -1):
            try:
                publish_marts(
                    extracts,
                    marts,
                    results,
                    quarantine,
                    f"{run_id}.{attempt}",
                    fewest_scans=True,
                )
                break
            except Exception as error:
                if not retries_left:
                    raise TaskFailed(
                        f"Task {task} of run {run_id} failed; later stages were skipped"
                    ) from error
                log.warning("Task %s failed and is retried: %s", task, error)
        run_record.finish(task, attempt)
        log.info("Task %s is finished", task)

    already_finished = run_record.finished()
    log.info(
        "Run %s, attempt %d; finished before: %s",
        run_id,
        attempt,
        list(already_finished) or "nothing",
    )
    for stage in STAGES:
        tasks = (
            partial(run_task, task, marts)
            for task, marts in stage.items()
            if task not in already_finished
        )
        run_concurrently(extracts.spark, *tasks)

    attempt_by_task = run_record.finished()
    attempt_by_mart = {
        mart: attempt_by_task[task]
        for stage in STAGES
        for task, marts in stage.items()
        for mart in marts
    }
    tables = {name: results.table(mart.table).read() for name, mart in MARTS.items()}
    return summarize_tables(
        tables, "mart", lambda mart: [lit(attempt_by_mart[mart]).alias("attempt")]
    )
