"""DataFrame helpers shared by the corpus operators: row keys, sampling, splitting large groups and checkpointing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import skew_aware_join
from haulhouse.session import create_temp_dir
from haulhouse.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a Parquet table under ``spark.checkpoint.dir``, and read that.

    The table outlives any executor, so the shuffle files that led to it are released at once. A job
    of many steps then needs the disk of its largest step, not that of all steps together.
    """
    spark = df.sparkSession
    checkpoint_dir = Folder(spark, create_temp_dir(spark, "corpus")) / "rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(checkpoint_dir.path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(checkpoint_dir.literal)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def digest(*columns: Column | str) -> Column:
    """Return a 16-byte hash of ``columns``. Unlike a 64-bit hash, it is collision-safe for trillions of rows."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def document_key() -> Column:
    """Return a digest of ``doc_id`` and ``text`` that identifies a document even if ids are null or duplicated."""
    return digest(
        "doc_id",
        F.xxhash64("text").alias("first"),
        F.xxhash64(F.lit(1), "text").alias("second"),
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``columns``, so retries and reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def join_documents(
    docs: DataFrame, results_df: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join ``docs`` to ``results_df``, which has one row per ``key`` (see :func:`document_key`).

    Result columns replace document columns of the same name; no other names can collide. With ``once``,
    rows are deduplicated by key, keeping the minimum row, with partial aggregation before the shuffle.
    """
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    if once:
        tiebreaker = F.to_json(F.col("document").dropFields("text"))
        joined_df = (
            keyed_df.groupBy("key")
            .agg(F.min_by("document", tiebreaker).alias("document"))
            .join(results_df, "key", how)
        )
    else:
        joined_df = skew_aware_join(keyed_df, results_df, "key", how)
    result_cols = [name for name in results_df.columns if name != "key"]
    doc_cols = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return joined_df.select(*doc_cols, *result_cols)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, selected and ordered by a hash of their content.

    A prefilter reduces the input to slightly more than ``limit`` rows, so the cost does not grow with the task count.
    """
    sample_key = deterministic_uniform(F.lit("sample"), *df.columns)
    fraction = 1.25 * limit / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(limit)
    )


def most_frequent(df: DataFrame, frequency_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest positive ``frequency_col``. Scans ``df`` twice.

    The cutoff comes from a log-scale histogram with 64 bins per doubling, which avoids a single-task top-k merge.
    """
    log_bin = F.floor(F.log2(frequency_col) * 64)
    cumulative_count = 0
    for cutoff_bin, count in sorted(
        df.groupBy(log_bin).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) > limit:
            return df.filter(log_bin > cutoff_bin)
    return df


def with_blocks(
    df: DataFrame, group_cols: Sequence[str], salt: Column, block_rows: int
) -> DataFrame:
    """Split each group into ``blocks`` buckets of up to roughly ``block_rows`` rows, assigning ``block`` by ``salt``."""
    block_counts_df = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    joined_df = skew_aware_join(
        df, checkpoint_to_parquet(block_counts_df.filter("blocks > 1")), group_cols
    ).fillna({"blocks": 1})
    return joined_df.withColumn("block", F.pmod(salt, "blocks").cast("int"))


def with_tiles(
    df: DataFrame, group_cols: Sequence[str], salt: Column, block_rows: int
) -> DataFrame:
    """Replicate rows so that each pair within a group is compared in exactly one ``tile`` of bounded size.

    See :func:`tile_columns` for the added columns. Single-block groups are not replicated.
    """
    paired_df = with_blocks(df, group_cols, salt, block_rows).withColumn(
        "other", F.expr("explode(sequence(0, blocks - 1))")
    )
    return paired_df.select(
        *df.columns, *tile_columns(F.col("block"), F.col("other"), F.col("blocks"))
    )


def tile_columns(
    block: Column, other_block: Column, num_blocks: Column
) -> list[Column]:
    """Return the ``tile`` and ``side`` columns for a row of ``block`` paired with ``other_block``.

    A tile compares either one block with itself (``side`` is 0) or two blocks with each other
    (``side`` is -1 or 1).
    """
    tile = F.least(block, other_block).cast("long") * num_blocks + F.greatest(
        block, other_block
    )
    return [
        tile.alias("tile"),
        F.sign(block - other_block).cast("tinyint").alias("side"),
    ]
