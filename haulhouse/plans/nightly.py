"""Nightly batch entry point: load bronze and silver, run the quality gate, then build gold and the monthly scorecard."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulhouse import schemas
from haulhouse.layers.quality import VolumeBand
from haulhouse.plans import control
from haulhouse.plans.gate import QualityGateResult, check_stored_load
from haulhouse.plans.ingest import IngestResult, ingest
from haulhouse.plans.publish import PublishResult, build_scorecard, refresh_gold
from haulhouse.plans.runs import (
    DQ_FAILED,
    SKIPPED,
    SUCCEEDED,
    LoadContext,
    Step,
    run_step,
    log_steps,
    get_run_status,
    yesterday,
)
from haulhouse.session import create_small_dataframe
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.landing import Landing


@dataclass(frozen=True)
class RunReport:
    """The steps of a run. ``gold`` and ``scorecard`` are None if an earlier step failed."""

    load: LoadContext
    sources: list[Step[IngestResult]]
    gate: Step[QualityGateResult]
    gold: Step[PublishResult] | None = None
    scorecard: Step[PublishResult] | None = None

    @property
    def status(self) -> str:
        """The overall run status: ``Succeeded`` only if every step succeeded."""
        return get_run_status(
            [
                step
                for step in (*self.sources, self.gate, self.gold, self.scorecard)
                if step
            ]
        )

    def stages(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage with its count of silver rows, quarantined rows, failed checks, facts or scorecard rows."""
        rows = []
        for step in self.sources:
            conform_result = step.result and step.result.conformed
            metrics = (
                (conform_result.table_rows, conform_result.watermark)
                if conform_result
                else (None, None)
            )
            rows.append((step.table_name, step.status, *metrics))
            if conform_result and conform_result.quarantined is not None:
                rows.append(
                    ("quarantine", step.status, conform_result.quarantined, None)
                )
        rows.append(
            (
                "gate",
                self.gate.status,
                self.gate.result and len(self.gate.result.failures),
                None,
            )
        )
        for stage, step in (("gold", self.gold), ("scorecard", self.scorecard)):
            rows.append(
                (
                    stage,
                    step.status if step else SKIPPED,
                    step and step.result and step.result.rows,
                    None,
                )
            )
        return create_small_dataframe(spark, rows, schemas.STAGE_REPORT)


def load_and_validate(
    lake: Lakehouse,
    landing: Landing | None,
    load: LoadContext,
    table_filter: str = control.ALL_SOURCES,
    volume_band: VolumeBand | None = None,
) -> RunReport:
    """Load the sources into silver, validate them and log each step. A failed quality gate fails the run without rollback."""
    control.seed_control_table(lake)
    source_steps = list(ingest(lake, landing, load, table_filter).values())
    if not source_steps:
        raise ValueError(f"no active source matches the table filter {table_filter!r}")

    gate_step = run_step(
        "quality_gate", None, lambda: check_stored_load(lake, load, volume_band)
    )
    if gate_step.result and gate_step.result.failures:
        gate_step = replace(
            gate_step, status=DQ_FAILED, error="; ".join(gate_step.result.failures)
        )
    log_steps(lake, load, [gate_step])
    return RunReport(load, source_steps, gate_step)


def run_nightly(
    lake: Lakehouse,
    landing: Landing | None,
    load_date: date | None = None,
    table_filter: str = control.ALL_SOURCES,
    full_reload: bool = False,
    volume_band: VolumeBand | None = None,
) -> RunReport:
    """Run the pipeline for one date (default: yesterday). Also used to backfill a past date or rerun a single source.

    ``full_reload`` rebuilds everything from all landing files, so it can also bootstrap a new
    environment. If ``landing`` is None, silver is refreshed from existing bronze data.

    The watermark is stored before the quality gate because it tracks silver, which retains a rejected
    load for inspection. Gold and the scorecard are updated only if every source and every check passed.
    """
    load = LoadContext(load_date or yesterday(), full_reload)
    report = load_and_validate(lake, landing, load, table_filter, volume_band)
    if report.status != SUCCEEDED:
        return report

    gold_step = run_step("gold", None, lambda: refresh_gold(lake))
    year_month = f"{load.load_date:%Y-%m}"
    scorecard_step = (
        None
        if gold_step.failed
        else run_step("scorecard", None, lambda: build_scorecard(lake, year_month))
    )
    log_steps(lake, load, [step for step in (gold_step, scorecard_step) if step])
    return replace(report, gold=gold_step, scorecard=scorecard_step)
