"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``. Each query
returns one summary row per document or vector, for auditing and for comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.llm import personal_data, secrets
from haulhouse.llm.decontamination import find_leaks
from haulhouse.llm.frames import text_or_empty
from haulhouse.llm.language import identify_languages, train_language_identifier
from haulhouse.llm.licenses import find_licenses
from haulhouse.llm.mixing import plan_mix
from haulhouse.llm.neighbours import NNDescentConfig, find_near_duplicate_vectors
from haulhouse.llm.quality import QualityModel, score_quality, train_quality_model
from haulhouse.llm.repeats import remove_duplicate_substrings
from haulhouse.llm.simhash import group_near_duplicates
from haulhouse.sources.files import Folder

MIN_QUALITY = 0.3
REPEAT_BYTES = 400
REPEAT_WORDS = 51
MIN_COSINE = 0.98
SIMHASH_OPTIONS = {"shingle_words": 4, "max_distance": 4}
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(
        (Folder(spark, str(data_dir)) / f"{name}.parquet").literal
    )


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out 20% of the ids for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return train_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets in each document: counts and a digest of the regex matches, plus all spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secrets.find_secrets(
        docs, secrets.train_secret_model(secrets.generate_training_samples(docs))
    )
    return _summarise_spans(scanned, "secrets", secrets.BASE_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, build_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "quality.score",
        (F.col("quality.score") >= MIN_QUALITY).cast("int").alias("predicted"),
        "quality.passages",
        "quality.focus",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate passage statistics for each document, and a digest of the deduplicated text.

    ``n_repeated_words`` counts the words in duplicate passages of over 50 words, including those too short to be removed.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_repeated_words = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"),
        REPEAT_BYTES,
        report_words=REPEAT_WORDS,
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges and connected component among vectors with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"),
        ["label"],
        NNDescentConfig(MIN_COSINE),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, the spans of their notices and any differences from the standard text."""
    licenses = F.col("licenses")
    differences = F.expr(
        "transform(flatten(licenses.differences), change -> change.expected || '=>' || change.found)"
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(licenses).cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct(licenses["license"])), ",").alias(
            "licenses"
        ),
        _serialize_spans(licenses, "license").alias("spans"),
        F.array_max(licenses["saved_bytes"]).alias("saved_bytes"),
        F.array_min(licenses["similarity"]).alias("similarity"),
        F.array_join(differences, "; ").alias("differences"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and evidence for the strongest match."""
    scanned = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    top_leak = F.get("leaks", 0)
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        _serialize_spans(F.col("leaks"), "item_id").alias("spans"),
        *(
            top_leak[name].alias(name)
            for name in ("kind", "share", "answer_found", "cosine")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of the ids out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.cross_entropy",
        "language.rejected",
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a digest of the kinds detected by format alone, plus all spans."""
    scanned = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarise_spans(scanned, "personal_data", personal_data.BASE_KINDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` deterministic folds. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _serialize_spans(spans: Column, label_field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label_field], span.start, span.end),
        ),
        ",",
    )


def _summarise_spans(
    scanned: DataFrame, spans_col: str, base_kinds: tuple[str, ...]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_serialize_spans(filter_by_kind(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _serialize_spans(F.col(spans_col), "kind").alias("spans"),
    )
