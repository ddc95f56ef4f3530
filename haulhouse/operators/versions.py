"""Deduplication and upserts for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulhouse.operators.joins import skew_aware_join


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the record with the greatest ``version_col`` for each key. Null keys are grouped together.

    Ties are broken by the remaining columns in order, descending with nulls last, so the
    result does not depend on input order, duplicates or task retries.

    Hot keys are safe. Spark plans the ``row_number() = 1`` filter as a partial ``WindowGroupLimit`` before
    the shuffle, so each task emits only its top row per key, however many duplicates it read.
    """
    order_by = [
        f"{name} DESC"
        for name in dict.fromkeys([version_col, *df.columns])
        if name not in keys
    ]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted by ``key``. Null keys never match."""
    return skew_aware_join(
        target_df, updates_df.select(key), key, "left_anti"
    ).unionByName(updates_df)
