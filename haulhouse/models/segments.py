"""Cluster carriers by margin, on-time delivery and cost, so that rates can be compared within peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.models.scoring import ModelResult
from haulhouse.semantic.query import evaluate
from haulhouse.session import checkpointed

FEATURE_COLUMNS = ("margin_pct", "otd_pct", "cost_per_km")
DEFAULT_NUM_SEGMENTS = 4
MAX_INIT_ATTEMPTS = 20


def carrier_segments(
    spark: SparkSession, location: str, segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Assign a segment number to every carrier that has all three features."""
    features_df = evaluate(
        open_dataset(spark, location).star, FEATURE_COLUMNS, by=["carrier_id"]
    ).dropna()
    return segment_carriers(features_df, segments).reported("carrier segments")


def segment_carriers(
    features_df: DataFrame, segments: int = DEFAULT_NUM_SEGMENTS
) -> ModelResult:
    """Run k-means on the standardised features. ``unexplained_share`` is the ratio of within-cluster to total variance.

    Carriers are weighted equally. If a cluster ends up empty, the fit is retried with a new seed.
    """
    carriers_df = checkpointed(features_df)
    # Max-abs scaling leaves z-scores unchanged, but prevents overflow when corrupt amounts are squared.
    max_abs_values = carriers_df.agg(
        *[F.max(F.abs(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled_cols = [
        F.col(name) / (max_abs or 1.0)
        for name, max_abs in zip(FEATURE_COLUMNS, max_abs_values)
    ]
    stat_exprs = [
        F.struct(F.avg(column), F.stddev_pop(column), F.min(column) < F.max(column))
        for column in scaled_cols
    ]
    num_carriers, *stats = carriers_df.agg(F.count("*"), *stat_exprs).first()
    z_scores = [
        (column - mean) / stddev
        for column, (mean, stddev, varies) in zip(scaled_cols, stats)
        if varies
    ]
    num_clusters = (
        len(carriers_df.select(*z_scores).distinct().take(segments)) if z_scores else 1
    )
    if num_clusters < 2:
        return ModelResult(
            carriers_df.select(
                "carrier_id", F.lit(1).alias("segment"), *FEATURE_COLUMNS
            ),
            {"unexplained_share": None},
        )

    vectors_df = carriers_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    for seed in range(MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-3
        ).fit(vectors_df)
        if (
            sum(cluster_size > 0 for cluster_size in model.summary.clusterSizes)
            == num_clusters
        ):
            break
    else:
        raise RuntimeError(
            f"{MAX_INIT_ATTEMPTS} starts all left one of {num_clusters} segments empty; ask for fewer"
        )
    segments_df = model.transform(vectors_df).select(
        "carrier_id", (F.col("prediction") + 1).alias("segment"), *FEATURE_COLUMNS
    )
    return ModelResult(
        segments_df,
        {
            "unexplained_share": model.summary.trainingCost
            / (num_carriers * len(z_scores))
        },
    )
