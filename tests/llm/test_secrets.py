"""Test secret detection against a Python regex reference. All credentials are synthetic test data."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from haulhouse.crosscheck import SqlCatalog
from haulhouse.llm.queries import secret_scan
from haulhouse.llm.secrets import (
    find_secrets,
    generate_training_samples,
    train_secret_model,
)
from tests.llm.corpus import create_documents_df, generate_text, write_corpus
from tests.support import (
    assert_same_rows,
    collect_dict,
    get_data_dir,
    create_df,
    records,
    query_duckdb,
)

PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_secrets_by_regex(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "AKIA",
        "Z9Y8X7W",
        "0123abcd",
        "é",
        "\U0001f69a",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    texts += ["token: secret: abcdefghijklmnop", "0123456789abcdef " * 3000, "", None]
    rows = records(
        secret_scan(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_secrets_by_regex(texts[row["doc_id"]] or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
    assert all(sum(row[f"n_{kind}"] for row in rows) for kind, *_ in PATTERNS)


def test_counts_match_sql_without_python_udfs_or_shuffles(spark):
    scan_df = secret_scan(spark, get_data_dir("sf0.01"))
    expected = query_duckdb(
        SqlCatalog().statement("secret_counts"), get_data_dir("sf0.01")
    )
    assert_same_rows(scan_df.select(expected.column_names), expected)
    assert not re.search(
        "Python|Arrow|Exchange", scan_df._jdf.queryExecution().executedPlan().toString()
    )


def test_model_detects_random_tokens_and_ignores_identifiers(spark):
    model = train_secret_model(
        generate_training_samples(
            create_documents_df(
                spark, [generate_text(300, seed) for seed in range(100)]
            )
        )
    )
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabet, k=24)) for alphabet in alphabets * 20]
    non_secrets = [
        "getUserAccountSettings",
        "MAX_REQUEST_COUNT_LIMIT",
        "src/java/util/stream",
        "-" * 40,
        "1234567890" * 2,
    ]
    spans_by_text = collect_dict(
        find_secrets(
            create_documents_df(spark, [f"é {token}." for token in keys + non_secrets]),
            model,
        ),
        "text",
        "secrets",
    )
    assert all(
        {"kind": "random", "start": 2, "end": 26} in spans_by_text[f"é {key}."]
        for key in keys
    )
    assert not [
        span
        for token in non_secrets
        for span in spans_by_text[f"é {token}."]
        if span["kind"] == "random"
    ]


def test_evidence_equals_log_likelihood_ratio(spark):
    rows = [("ab", True), ("ab", True), ("ac", False), (None, True), ("ab", None)]
    model = train_secret_model(
        create_df(spark, "token string, is_secret boolean", rows), smoothing=1
    )
    evidence = spark.range(1).select(model.evidence(F.lit("abab"))).first()[0]
    assert evidence == pytest.approx(2 * math.log((3 / 68) / (1 / 67)), rel=0.01)
