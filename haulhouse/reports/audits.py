"""Bronze data audits: conversion failures, duplicate keys, orphaned foreign keys and row count reconciliation."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.dataset import open_dataset
from haulhouse.functions.parsing import conversions
from haulhouse.layers import gold, silver
from haulhouse.operators.joins import skew_aware_join

# Record schema for each bronze table. The first column is the key.
_RECORD_SCHEMAS = {
    "raw_shipments": schemas.SHIPMENT,
    "raw_carriers": schemas.CARRIER,
    "raw_lanes": schemas.LANE,
    "raw_fuel": schemas.FUEL_PURCHASE,
}

# Each entry is (key column, parent table, child tables).
_FOREIGN_KEYS = (
    ("carrier_id", "raw_carriers", ("raw_shipments", "raw_fuel", "raw_pings")),
    ("lane_id", "raw_lanes", ("raw_shipments",)),
    ("shipment_id", "raw_shipments", ("raw_pings",)),
)


def typed_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Return all bronze shipment rows cast to silver types, with transit hours, before filtering or deduplication."""
    return silver.convert_shipments(
        open_dataset(spark, location).table("raw_shipments")
    )


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate keys in the bronze tables. ``versions`` is 1 for exact duplicates and higher for conflicting rows."""
    dataset = open_dataset(spark, location)

    def find_duplicates(table_name: str, columns: list[str]) -> DataFrame:
        versions_df = dataset.table(table_name).groupBy(*columns).count()
        grouped_by_key = versions_df.groupBy(
            F.lit(table_name).alias("table_name"), F.col(columns[0]).alias("key_value")
        )
        return grouped_by_key.agg(
            F.sum("count").alias("row_count"), F.count("*").alias("versions")
        ).filter("row_count > 1")

    return _union_all(
        find_duplicates(table_name, schema.names)
        for table_name, schema in _RECORD_SCHEMAS.items()
    )


def foreign_key_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find orphaned carrier, lane and shipment IDs, including nulls, with the affected row count for each.

    Rows are aggregated by ID before the join, so each ID is looked up only once per table.
    """
    dataset = open_dataset(spark, location)

    def find_orphans(
        key: str, parent_table: str, child_tables: Iterable[str]
    ) -> DataFrame:
        child_keys_df = _union_all(
            dataset.table(name).select(F.lit(name).alias("table_name"), key)
            for name in child_tables
        )
        key_counts_df = child_keys_df.groupBy("table_name", key).agg(
            F.count("*").alias("orphan_rows")
        )
        unmatched_df = skew_aware_join(
            key_counts_df,
            dataset.table(parent_table).select(key).distinct(),
            key,
            "left_anti",
        )
        return unmatched_df.selectExpr(
            "table_name",
            f"'{key}' AS column_name",
            f"{key} AS key_value",
            "orphan_rows",
        )

    return _union_all(find_orphans(*foreign_key) for foreign_key in _FOREIGN_KEYS)


def conversion_failures(spark: SparkSession, location: str) -> DataFrame:
    """Count the converted, missing and unparseable values in each column that requires type conversion."""
    dataset = open_dataset(spark, location)

    def count_conversions(table_name: str) -> DataFrame:
        column_stats = []
        for name, cast_expr in conversions(_RECORD_SCHEMAS[table_name]).items():
            non_blank_count = F.count_if(F.trim(name) != "")
            converted_count = F.count(cast_expr)
            counts = {
                "converted": converted_count,
                "missing": F.count("*") - non_blank_count,
                "unreadable": non_blank_count - converted_count,
            }
            column_stats.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    *[expr.alias(metric) for metric, expr in counts.items()],
                )
            )
        totals_df = dataset.table(table_name).agg(
            F.array(*column_stats).alias("columns")
        )
        return totals_df.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return _union_all(map(count_conversions, _RECORD_SCHEMAS))


def shipment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile bronze shipment rows with their full-load outcomes by landing date. Each row has exactly one outcome."""
    dataset = open_dataset(spark, location)
    lanes_df = (
        dataset.table("raw_lanes")
        .select("lane_id", F.lit(True).alias("known_lane"))
        .distinct()
    )
    outcome = (
        F.when(~silver.is_valid_row(), "quarantined")
        .when(~gold.is_delivered() | F.isnull("status"), "not_delivered")
        .when(F.isnull("known_lane"), "no_lane")
        .otherwise("in_fact")
    )
    deduplicated_df = skew_aware_join(
        silver.build_full_batch(
            dataset.table("raw_shipments"), dataset.table("raw_carriers")
        ),
        lanes_df,
        "lane_id",
    )
    bronze_df = dataset.table("raw_shipments").select("landing_date")
    combined_df = bronze_df.unionByName(
        deduplicated_df.select("landing_date", outcome.alias("fate")),
        allowMissingColumns=True,
    )
    bronze_count = F.count_if(F.isnull("fate"))
    outcome_names = ("quarantined", "not_delivered", "no_lane", "in_fact")
    return combined_df.groupBy("landing_date").agg(
        bronze_count.alias("bronze_rows"),
        (bronze_count - F.count("fate")).alias("superseded"),
        *[F.count_if(F.col("fate") == name).alias(name) for name in outcome_names],
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
