"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. ``sf_dir`` is
the input table directory, from which the stages also read ``labels`` and ``benchmark``. See each
operator's docstring for how it handles null or empty text, null or duplicate ids, and extra columns.
Extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.llm.decontamination import drop_contaminated
from haulhouse.llm.frames import checkpoint_to_parquet
from haulhouse.llm.mixing import mix_sources
from haulhouse.llm.personal_data import redact_personal_data
from haulhouse.llm.quality import filter_by_quality_score
from haulhouse.llm.queries import (
    MIN_QUALITY,
    MIX_OPTIONS,
    SIMHASH_OPTIONS,
    build_quality_model,
    read_table,
)
from haulhouse.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    return filter_by_quality_score(
        docs, build_quality_model(spark, docs, sf_dir), MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **SIMHASH_OPTIONS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Texts with no words are dropped."""
    return mix_sources(docs, **MIX_OPTIONS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each result to Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
