"""Test all queries and the pipeline on nulls, empty and long texts, duplicates, column name conflicts and empty tables."""

import pytest

import corpus_pipeline
from haulhouse.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMAS, generate_text, write_corpus
from tests.support import sort_nulls_first, records, collect_tuples

# The credential and email address are synthetic test data.
LONG_TEXT = f"{generate_text(200_000, 3)}. Released under the MIT License. token=abcdefghijkl jo@example.org {generate_text(20, 'item')}"

DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, LONG_TEXT, "aa", "web", len(LONG_TEXT)),
    *[(4, generate_text(100, 4), "aa", None, 1)] * 2,
    (4, generate_text(100, 5), None, "web", 1),
    (None, generate_text(100, 6), "aa", "web", 1),
    (None, None, None, None, None),
]

# Query -> (column to check, expected value for null or empty text, expected value for LONG_TEXT).
EXPECTED = {
    queries.secret_scan: ("n_assign", 0, 1),
    queries.quality_scores: ("passages", 1, -(-len(LONG_TEXT) // 512)),
    queries.repeated_passages: ("n_bytes", 0, len(LONG_TEXT)),
    queries.license_scan: ("licenses", "", "MIT"),
    queries.benchmark_leaks: ("contaminated", False, True),
    queries.source_mix: ("size", 0, len(LONG_TEXT.split())),
    queries.document_languages: ("lang_pred", "und", "aa"),
    queries.personal_data_scan: ("n_email", 0, 1),
    queries.simhash_groups: ("component_id", 1, 3),
}


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        clashing=True,
        documents=DOCUMENTS,
        labels=[(1, 1), (2, 1), (3, 1), (4, 1), (4, 1), (4, None), (None, 0), (99, 0)],
        benchmark=[(1, generate_text(20, "item"))] * 2 + [(None, None), (2, "")],
        embeddings=[(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, None, None)],
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_returns_one_result_per_edge_case_row(spark, odd, query):
    column, expected_empty, expected_long = EXPECTED[query]
    rows = sort_nulls_first(
        (row["doc_id"], row[column]) for row in records(query(spark, odd))
    )
    assert [row[0] for row in rows] == [None, None, 1, 2, 3, 4, 4, 4]
    assert [row[1] for row in rows[2:5]] == [
        expected_empty,
        expected_empty,
        expected_long,
    ]


def test_embedding_duplicates_handles_conflicting_columns(spark, odd):
    actual = collect_tuples(
        queries.embedding_duplicates(spark, odd), "vec_id", "n_links", "component_id"
    )
    assert actual == [(None, 0, None), (1, 1, 1), (2, 1, 1)]


def test_pipeline_preserves_extra_columns_on_edge_case_input(spark, odd):
    rows = records(corpus_pipeline.run(spark, odd))
    assert {row["text"] for row in rows} == {
        generate_text(100, seed) for seed in (4, 5, 6)
    }
    assert all(
        row[name] == "theirs"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "copy"
    )


@pytest.mark.parametrize(
    "query", [*EXPECTED, queries.embedding_duplicates, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    result_df = query(
        spark, write_corpus(tmp_path, benchmark=[(1, generate_text(20, "item"))])
    )
    assert (
        result_df.columns[0] in (SCHEMAS["documents"].names[0], "vec_id")
        and result_df.collect() == []
    )


def test_rejects_no_documents_without_labels_or_benchmark(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, generate_text(50, 1))])
    assert collect_tuples(
        queries.quality_scores(spark, data_dir), "score", "predicted"
    ) == [(0.5, 1)]
    assert collect_tuples(queries.benchmark_leaks(spark, data_dir), "contaminated") == [
        (False,)
    ]
    assert collect_tuples(queries.document_languages(spark, data_dir), "lang_pred") == [
        ("und",)
    ]
