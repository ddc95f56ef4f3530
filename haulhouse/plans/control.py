"""The control table, which lists each source with its load settings and watermark.

Adding a source means adding a row. The table is configuration, one row per source, so the jobs
read it in full.
"""

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse import schemas
from haulhouse.functions.parsing import parse_moment
from haulhouse.functions.times import utc_date
from haulhouse.session import create_small_dataframe
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.tables import Table

ALL_SOURCES = "*"
FULL, INCREMENTAL = "full", "incremental"
INITIAL_WATERMARK = "2025-01-01T00:00:00"


@dataclass(frozen=True)
class Source:
    """A row of the control table. Lower priority values load first; ``notebook_name`` names the silver transform."""

    table_name: str
    source_folder: str
    source_format: str = "csv"
    load_type: str = FULL
    watermark_column: str | None = None
    watermark_value: str | None = None
    is_active: bool = True
    priority: int = 100
    notebook_name: str = "copy_only"


# Default sources for a new environment. Dimensions load first because shipments are validated against them.
DEFAULT_SOURCES = (
    Source("dim_carriers", "carriers", priority=10, notebook_name="conform_dimension"),
    Source("dim_lanes", "lanes", priority=10, notebook_name="conform_dimension"),
    Source("fuel_purchases", "fuel", priority=20, notebook_name="conform_fuel"),
    Source(
        "shipments",
        "shipments",
        load_type=INCREMENTAL,
        watermark_column="pickup_ts",
        watermark_value=INITIAL_WATERMARK,
        priority=30,
        notebook_name="conform_shipments",
    ),
)


def is_selected(table_filter: Column) -> Column:
    """Check whether a control row is active and matches the filter, which is a table name or ``*``."""
    return F.col("is_active") & table_filter.isin(ALL_SOURCES, F.col("table_name"))


def get_watermark(control_df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the source's latest parseable ``watermark``, defaulting to ``INITIAL_WATERMARK``."""
    latest_watermark = F.max(parse_moment(F.col("watermark_value")))
    source_config_df = control_df.filter(F.col("table_name") == table_name)
    return source_config_df.agg(
        F.coalesce(latest_watermark, parse_moment(F.lit(INITIAL_WATERMARK))).alias(
            "watermark"
        )
    )


def filter_after_watermark(
    df: DataFrame, timestamp_col: str, control_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the rows whose ``timestamp_col`` is strictly later than the source's watermark."""
    return df.filter(
        F.col(timestamp_col) > get_watermark(control_df, table_name).scalar()
    )


def with_watermark(
    control_df: DataFrame, table_name: str, value: str, forward_only: bool = False
) -> DataFrame:
    """Return ``control_df`` with the watermark of an incremental source set to ``value``.

    The watermark reflects what the last load wrote, so a backfill rewinds it unless ``forward_only`` is set.
    """
    should_update = (F.col("table_name") == table_name) & (
        F.col("load_type") == INCREMENTAL
    )
    if forward_only:
        should_update &= F.coalesce(
            parse_moment(F.lit(value)) > parse_moment(F.col("watermark_value")),
            F.lit(True),
        )
    return control_df.withColumn(
        "watermark_value",
        F.when(should_update, value).otherwise(F.col("watermark_value")),
    )


def seed_control_table(lake: Lakehouse) -> None:
    """Seed a new environment with the default sources. An existing control table is left unchanged."""
    if not lake.control.partitions():
        lake.control.replace(
            create_small_dataframe(
                lake.spark, map(astuple, DEFAULT_SOURCES), schemas.CONTROL
            )
        )


def register(lake: Lakehouse, source: Source, columns: str | None = None) -> None:
    """Register a source, replacing any control rows with the same table name.

    ``columns`` is the DDL schema of its files, such as ``"id string, amount double"``. If no schema
    has been declared, column names are read from the files.
    """

    def upsert_row(table: Table, row: tuple) -> None:
        other_sources_df = table.read().filter(F.col("table_name") != source.table_name)
        table.replace(
            other_sources_df.unionByName(
                create_small_dataframe(lake.spark, [row], table.schema)
            )
        )

    if columns:
        upsert_row(
            lake.source_columns,
            (source.table_name, StructType.fromDDL(columns).toDDL()),
        )
    upsert_row(lake.control, astuple(source))


def get_selected_sources(
    lake: Lakehouse, table_filter: str = ALL_SOURCES
) -> list[Source]:
    """Return the distinct active sources that match ``table_filter``, in load order."""
    rows = lake.control.read().filter(is_selected(F.lit(table_filter))).collect()
    return sorted(
        {Source(*row) for row in rows},
        key=lambda source: (source.priority, source.table_name, repr(source)),
    )


def store_watermark(
    lake: Lakehouse, table_name: str, value: str, forward_only: bool = False
) -> None:
    """Apply :func:`with_watermark` and write the result to the control table."""
    lake.control.replace(
        with_watermark(lake.control.read(), table_name, value, forward_only)
    )


def get_watermark_date(lake: Lakehouse, table_name: str) -> date:
    """Return the UTC date of a source's stored watermark."""
    return (
        get_watermark(lake.control.read(), table_name)
        .select(utc_date("watermark"))
        .first()[0]
    )
