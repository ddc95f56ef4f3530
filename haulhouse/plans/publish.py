"""Build the reporting tables: the gold star schema and the scorecard snapshots."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.money import zero_if_null
from haulhouse.functions.times import month_end, within_days
from haulhouse.layers import gold, marts
from haulhouse.session import run_concurrently, create_small_dataframe
from haulhouse.sources.lakehouse import Grain, Lakehouse


@dataclass(frozen=True)
class PublishResult:
    """The number of fact or scorecard rows published."""

    rows: int


def build_gold(lake: Lakehouse) -> PublishResult:
    """Overwrite the four gold tables from stored silver. Each is compacted and sorted in a single write."""
    return _write_star_schema(
        lake, periods=None, dimensions=("carriers", "lanes", "calendar")
    )


def refresh_gold(lake: Lakehouse) -> PublishResult:
    """Produce the same tables as :func:`build_gold` incrementally, rewriting only changed dimensions and pickup periods.

    Nightly cost therefore scales with the size of the load, not the full history. Loads blocked by
    the quality gate are included too, because changes are tracked since the last completed refresh.
    """
    changed_partitions = _find_changed_partitions(lake)
    if changed_partitions is None:
        result = build_gold(lake)
    else:
        dimensions = {table.removeprefix("silver_") for table, _ in changed_partitions}
        result = _write_star_schema(
            lake, _resolve_stale_partitions(lake, changed_partitions), dimensions
        )
    lake.gold_lineage.replace(
        create_small_dataframe(lake.spark, _get_current_lineage(lake), schemas.LINEAGE)
    )
    return result


def find_stale_partitions(lake: Lakehouse) -> set[str] | None:
    """Return the fact partitions that are out of sync with silver, or None if all need rebuilding.

    A partition is stale if its shipments or facts were written after the last refresh, or if it has a
    shipment whose lane has since been added, removed or given a new distance or standard transit time.
    """
    changed_partitions = _find_changed_partitions(lake)
    return (
        None
        if changed_partitions is None
        else _resolve_stale_partitions(lake, changed_partitions)
    )


def _resolve_stale_partitions(
    lake: Lakehouse, changed_partitions: Collection[tuple[str, str]]
) -> set[str] | None:
    changed_tables = {table for table, _ in changed_partitions}
    if "lanes" in changed_tables:
        return None
    periods = {
        partition
        for table, partition in changed_partitions
        if table in ("shipments", "facts")
    }
    if "silver_lanes" in changed_tables:
        old_df = lake.dim_lanes.read()
        new_df = _build_dimension(lake, "dim_lanes", "lane_id")
        changed_lanes_df = _symmetric_difference(
            *[
                df.select("lane_id", "distance_km", "std_transit_hours")
                for df in (old_df, new_df)
            ]
        )
        if not changed_lanes_df.isEmpty():
            periods |= lake.shipments.partitions_holding(changed_lanes_df, "lane_id")
    return _expand_mixed_grain_months(lake, periods)


def _expand_mixed_grain_months(lake: Lakehouse, periods: set[str]) -> set[str]:
    """Expand ``periods`` to cover any affected month partly stored at another grain, since its partitions overlap."""
    all_partitions = periods | lake.shipments.partitions() | lake.facts.partitions()
    month_by_partition = {
        name: name[: len(Grain.MONTH.value)] for name in all_partitions
    }
    mixed_grain_months = {
        month
        for name, month in month_by_partition.items()
        if len(name) != len(lake.grain.value)
    }
    affected_months = mixed_grain_months & {
        month_by_partition[name] for name in periods
    }
    return periods | {
        name for name, month in month_by_partition.items() if month in affected_months
    }


def _write_star_schema(
    lake: Lakehouse, periods: Collection[str] | None, dimensions: Collection[str]
) -> PublishResult:
    """Write the given dimensions and the facts for ``periods`` (all if None). Return the total fact row count."""
    lanes_df = _build_dimension(lake, "dim_lanes", "lane_id")
    dimension_writers = {
        "carriers": lambda: lake.dim_carriers.replace(
            _build_dimension(lake, "dim_carriers", "carrier_id")
        ),
        "lanes": lambda: lake.dim_lanes.replace(lanes_df),
        "calendar": lambda: lake.dim_date.replace(gold.calendar(lake.spark)),
    }
    run_concurrently(
        lake.spark,
        lambda: lake.facts.replace(
            gold.build_shipment_costs(lake.shipments.read(periods), lanes_df), periods
        ),
        *[writer for name, writer in dimension_writers.items() if name in dimensions],
    )
    return PublishResult(lake.facts.row_count())


def _build_dimension(lake: Lakehouse, source: str, key: str) -> DataFrame:
    return gold.get_latest_dimension_rows(lake.silver(source).read(), key)


def _get_current_lineage(lake: Lakehouse) -> set[tuple[str, str, str]]:
    """Return the current (table, partition, fingerprint) tuples for gold and its upstream tables."""
    tables = {
        "shipments": lake.shipments,
        "silver_carriers": lake.silver("dim_carriers"),
        "silver_lanes": lake.silver("dim_lanes"),
        "facts": lake.facts,
        "carriers": lake.dim_carriers,
        "lanes": lake.dim_lanes,
        "calendar": lake.dim_date,
    }
    return {
        (name, *state)
        for name, table in tables.items()
        for state in table.fingerprints().items()
    }


def _find_changed_partitions(lake: Lakehouse) -> set[tuple[str, str]] | None:
    """Return the (table, partition) pairs changed since the last completed refresh, or None if never refreshed."""
    if not lake.gold_lineage.exists():
        return None
    stored_lineage = set(map(tuple, lake.gold_lineage.read().collect()))
    return {
        (table, partition)
        for table, partition, _ in stored_lineage ^ _get_current_lineage(lake)
    }


def _symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows found in exactly one of the two DataFrames. Assumes neither contains duplicates."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def replace_scorecard_month(
    lake: Lakehouse, facts_df: DataFrame, carriers_df: DataFrame, year_month: str
) -> PublishResult:
    """Overwrite one scorecard month (``yyyy-MM``), even if the result is empty. Other months are unchanged."""
    month_start = date.fromisoformat(f"{year_month}-01")
    scorecard_df = marts.scorecard(
        facts_df.filter(within_days("pickup_ts", month_start, month_end(month_start))),
        carriers_df,
    )
    return PublishResult(lake.scorecard.replace(scorecard_df, partitions=[year_month]))


def build_scorecard(lake: Lakehouse, year_month: str) -> PublishResult:
    """Run :func:`replace_scorecard_month` on stored gold, reading only that month's partitions."""
    facts_df = lake.facts.read(
        [name for name in lake.facts.partitions() if name.startswith(year_month)]
    )
    return replace_scorecard_month(lake, facts_df, lake.dim_carriers.read(), year_month)


def check_referential_integrity(lake: Lakehouse) -> DataFrame:
    """Count the rows, unmatched facts and unused dimension members for each table in the stored star schema.

    For the fact table, unmatched rows are delivered shipments dropped because they have no matching lane.
    """

    def check_foreign_key(
        table_name: str, df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        key_counts_df = df.groupBy(join_key).agg(F.count("*").alias("uses"))
        return key_counts_df.join(
            dimension_df.select(join_key, F.lit(True).alias("member")), join_key, "full"
        ).agg(
            F.lit(table_name).alias("table_name"),
            F.count("member").alias("row_count"),
            zero_if_null(F.sum(F.when(F.isnull("member"), F.col("uses")))).alias(
                "unmatched_rows"
            ),
            F.count_if(F.isnull("uses")).alias("unused_members"),
        )

    facts_df = lake.facts.read()
    lanes_df = lake.dim_lanes.read()
    shipment_check_df = check_foreign_key(
        "gold_fact_shipments",
        lake.shipments.read().filter(gold.is_delivered()),
        lanes_df,
        "lane_id",
    )
    fact_row_count = facts_df.agg(F.count("*")).scalar()
    check_dfs = [
        shipment_check_df.withColumns(
            {"row_count": fact_row_count, "unused_members": F.lit(None).cast("long")}
        ),
        check_foreign_key("gold_dim_date", facts_df, lake.dim_date.read(), "date_key"),
        check_foreign_key(
            "gold_dim_carriers", facts_df, lake.dim_carriers.read(), "carrier_id"
        ),
        check_foreign_key("gold_dim_lanes", facts_df, lanes_df, "lane_id"),
    ]
    return reduce(DataFrame.unionByName, check_dfs)
