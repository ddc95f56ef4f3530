"""Distributed ranks and deciles that avoid moving a whole table or group into one partition, as a window would."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.operators.joins import skew_aware_join
from haulhouse.session import checkpointed


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by`` in each ``within`` group, and ``group_size``.

    Rows are range-partitioned and numbered within each partition. The window runs only over row counts,
    at most one per shuffle partition and group. ``order_by`` must leave no ties.
    The checkpoint pins the sampled partition boundaries, which a retry would otherwise resample.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    numbered_df = checkpointed(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = numbered_df.groupBy(*within, "_slice").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    group_window = Window.partitionBy(*within)
    preceding_rows = F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")
    offsets_df = partition_stats_df.select(
        *within,
        "_slice",
        (preceding_rows - F.col("first")).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size")
    )
    joined_df = skew_aware_join(
        numbered_df, offsets_df, [*within, "_slice"], "inner", null_safe=True
    )
    return joined_df.withColumn(
        "position", F.col("_serial") + F.col("_shift") + 1
    ).drop("_slice", "_serial", "_shift")


def ntile_from_position(num_tiles: int) -> Column:
    """Compute SQL ``NTILE`` from ``position`` and ``group_size``. Sizes differ by at most one, larger tiles first."""
    preceding_rows = F.col("position") - 1
    base_size = F.floor(F.col("group_size") / num_tiles)
    num_large_tiles = F.col("group_size") % num_tiles
    in_large_tile = preceding_rows < num_large_tiles * (base_size + 1)
    tile_index = F.when(in_large_tile, preceding_rows / (base_size + 1)).otherwise(
        F.try_divide(preceding_rows - num_large_tiles, base_size)
    )
    return F.floor(tile_index) + 1


def with_rank(numbered_df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add SQL ``RANK`` to rows that have a ``position``. Equal values, including nulls, share their lowest position."""
    ranks_df = numbered_df.groupBy(value_col).agg(F.min("position").alias(output_col))
    return skew_aware_join(numbered_df, ranks_df, value_col, "inner", null_safe=True)


def with_rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a rank by descending ``count_col``. Ties share the same rank.

    The window runs only over the histogram of counts. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, so the histogram stays small even for a trillion events.
    """
    counts_df = checkpointed(df)
    histogram_df = counts_df.groupBy(count_col).agg(F.count("*").alias("ties"))
    preceding_rows = F.sum("ties").over(Window.orderBy(F.desc(count_col))) - F.col(
        "ties"
    )
    return skew_aware_join(
        counts_df,
        histogram_df.select(count_col, (preceding_rows + 1).alias(output_col)),
        count_col,
        "inner",
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task keeps only its local top rows before the final merge."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
