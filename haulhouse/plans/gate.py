"""Data quality gate: run every check, record the results, and report whether gold may be refreshed."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from haulhouse import schemas
from haulhouse.functions.times import within_days
from haulhouse.layers import quality
from haulhouse.layers.quality import VolumeBand
from haulhouse.plans.runs import LoadContext
from haulhouse.session import create_small_dataframe
from haulhouse.sources.lakehouse import Lakehouse, get_partitions_for_date


class QualityGateError(RuntimeError):
    """Raised when a load fails at least one dataset-level check."""


@dataclass(frozen=True)
class QualityGateResult:
    """The results of all quality checks, with the volume check first."""

    checks: list[Row]

    @property
    def rows(self) -> int:
        """The number of rows checked."""
        return self.checks[0].observed

    @property
    def failures(self) -> list[str]:
        """The name and observed value of each failed check."""
        return [
            f"{check.check_name} observed {check.observed}"
            for check in self.checks
            if not check.passed
        ]

    def enforce(self) -> None:
        """Raise :class:`QualityGateError` listing the failed checks, if there are any."""
        if self.failures:
            raise QualityGateError("; ".join(self.failures))


def check_rows(
    lake: Lakehouse,
    load: LoadContext,
    loaded_df: DataFrame,
    carriers_df: DataFrame,
    volume_band: VolumeBand | None = None,
) -> QualityGateResult:
    """Check a load's silver rows and quarantined rows (with their rejection reason), and record the results.

    A full load checks all rows; otherwise only those picked up on the load date are checked.
    """
    in_scope_df = (
        loaded_df
        if load.full
        else loaded_df.filter(within_days("pickup_ts", load.load_date, load.load_date))
    )
    volume_band = volume_band or (
        quality.TOTAL_VOLUME if load.full else quality.DAILY_VOLUME
    )
    gate_result = QualityGateResult(
        quality.run_quality_checks(in_scope_df, carriers_df, volume_band).collect()
    )
    audit_fields = (
        load.load_id,
        load.load_date,
        datetime.now(UTC),
        load.run_id,
        gate_result.rows,
    )
    result_rows = [(*check, *audit_fields) for check in gate_result.checks]
    lake.quality_results.append(
        create_small_dataframe(lake.spark, result_rows, schemas.RECORDED_CHECK)
    )
    return gate_result


def check_stored_load(
    lake: Lakehouse, load: LoadContext, volume_band: VolumeBand | None = None
) -> QualityGateResult:
    """Run :func:`check_rows` on the stored tables. Rows quarantined by other loads are always excluded."""
    shipments_df = lake.shipments.read(
        None if load.full else get_partitions_for_date(load.load_date)
    )
    loaded_df = shipments_df.unionByName(
        lake.quarantine.read([load.load_id]), allowMissingColumns=True
    )
    return check_rows(
        lake, load, loaded_df, lake.silver("dim_carriers").read(), volume_band
    )
