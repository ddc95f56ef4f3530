"""Detect runs of consecutive readings above a threshold (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.times import DAY, floor_timestamp


def find_runs_above_threshold(
    readings_df: DataFrame,
    key: str,
    value_col: str,
    limit: float,
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Return one row per run of consecutive readings with ``value_col`` above ``limit``.

    ``readings_df`` has one row per ``key`` and ``ts``. The result has ``start_ts``, ``end_ts``,
    ``readings``, ``peak`` and ``recovered_ts``, the time of the reading that ended the run, if any.

    A run is identified by the reading that ends it. That reading is first searched for within each time
    bucket, so that no task sorts the full history of a key. Runs still open at the end of a bucket
    are then merged across buckets, using at most two summary rows per bucket.
    """
    is_above_limit = F.col(value_col) > limit
    bucketed_df = readings_df.withColumn("block", floor_timestamp("ts", bucket_seconds))
    bucket_window = Window.partitionBy(key, "block").orderBy(F.desc("ts"))
    earliest_normal_ts = F.min(F.when(~is_above_limit, F.col("ts")))
    annotated_df = bucketed_df.withColumns(
        {
            "recovered_ts": earliest_normal_ts.over(
                bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "first_normal": earliest_normal_ts.over(
                bucket_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    partial_runs_df = (
        annotated_df.filter(is_above_limit | (F.col("ts") == F.col("first_normal")))
        .groupBy(key, "block", "first_normal", "recovered_ts")
        .agg(
            F.min(F.when(is_above_limit, F.col("ts"))).alias("start_ts"),
            F.max(F.when(is_above_limit, F.col("ts"))).alias("end_ts"),
            F.count_if(is_above_limit).alias("readings"),
            F.max(value_col).alias("peak"),
        )
    )
    enclosing_bucket = F.when(
        F.col("recovered_ts") > F.col("first_normal"), F.col("block")
    )
    merge_window = Window.partitionBy(key, enclosing_bucket).orderBy(
        F.desc("block"), F.desc_nulls_first("recovered_ts")
    )
    return (
        partial_runs_df.withColumn(
            "recovered_ts", F.min("recovered_ts").over(merge_window)
        )
        .filter("readings > 0")
        .groupBy(key, "recovered_ts")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            F.max("peak").alias("peak"),
        )
    )
