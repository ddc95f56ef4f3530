"""Load context, step execution and run logging."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import Generic, Protocol, TypeVar

from haulhouse import schemas
from haulhouse.session import create_small_dataframe
from haulhouse.sources.lakehouse import Lakehouse

SUCCEEDED = "Succeeded"
FAILED = "Failed"
DQ_FAILED = "DQFailed"
SKIPPED = "Skipped"

logger = logging.getLogger(__name__)


def yesterday() -> date:
    """Return yesterday's date in UTC, the default load date for nightly runs."""
    return datetime.now(UTC).date() - timedelta(days=1)


@dataclass(frozen=True)
class LoadContext:
    """Parameters for one load attempt. Every step reads the load date from here, so any date can be rerun.

    A ``full`` load overwrites the tables. ``landed_by`` excludes bronze rows that landed after that date.
    """

    load_date: date = field(default_factory=yesterday)
    full: bool = False
    landed_by: date | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def load_id(self) -> str:
        """An ID that is stable across attempts, so a rerun overwrites the rows it previously quarantined."""
        return f"{'full' if self.full else 'daily'}-{self.load_date}"


class StepResult(Protocol):
    """The interface for a step's return value."""

    @property
    def rows(self) -> int | None:
        """The number of rows processed."""


R = TypeVar("R", bound=StepResult)


@dataclass(frozen=True)
class Step(Generic[R]):
    """A step of a run, with its ``result`` or its ``error``."""

    job_name: str
    table_name: str | None
    status: str
    started: datetime
    ended: datetime
    result: R | None = None
    error: str | None = None

    @property
    def failed(self) -> bool:
        """Whether the step marks its run as failed."""
        return self.status in (FAILED, DQ_FAILED)


def get_run_status(steps: Sequence[Step]) -> str:
    """Return ``Failed`` if any step failed, otherwise ``Succeeded``. Partial success counts as failure."""
    return FAILED if any(step.failed for step in steps) else SUCCEEDED


def raise_first_error(steps: Iterable[Step]) -> None:
    """Raise ``RuntimeError`` for the first failed step, for callers that cannot continue after a failure."""
    for step in steps:
        if step.failed:
            raise RuntimeError(
                f"{step.table_name or step.job_name} failed: {step.error}"
            )


def run_step(
    job_name: str, table_name: str | None, step_fn: Callable[[], R]
) -> Step[R]:
    """Run ``step_fn`` as a step. An exception is captured as a failed step, so the caller can run its other steps."""
    started_at = datetime.now(UTC)
    try:
        result = step_fn()
    except Exception as error:
        logger.warning(
            "%s of %s failed: %s", job_name, table_name or "all tables", error
        )
        logger.debug("the error in full", exc_info=True)
        message = f"{type(error).__name__}: {error}"
        return Step(
            job_name, table_name, FAILED, started_at, datetime.now(UTC), error=message
        )
    return Step(job_name, table_name, SUCCEEDED, started_at, datetime.now(UTC), result)


def log_steps(lake: Lakehouse, load: LoadContext, steps: Sequence[Step]) -> None:
    """Append a run log row per step and an on-call notice per failure. Notices are stored but not sent."""
    log_rows, notice_rows = [], []
    for step in steps:
        row_count = step.result.rows if step.result else None
        execution_fields = (step.status, step.started, step.ended, step.error)
        log_rows.append(
            (
                load.run_id,
                step.job_name,
                step.table_name,
                load.load_date,
                row_count,
                *execution_fields,
            )
        )
        if step.failed:
            subject = f"{lake.environment}: {step.table_name or step.job_name} failed for load date {load.load_date}"
            notice_rows.append(
                (
                    load.run_id,
                    step.table_name,
                    load.load_date,
                    subject,
                    step.error,
                    step.ended,
                )
            )
    lake.run_log.append(create_small_dataframe(lake.spark, log_rows, schemas.RUN_LOG))
    if notice_rows:
        lake.failure_notices.append(
            create_small_dataframe(lake.spark, notice_rows, schemas.FAILURE_NOTICE)
        )
