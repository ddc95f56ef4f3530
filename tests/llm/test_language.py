"""Test the language models against a reference Kneser-Ney implementation, and the identifier on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulhouse.llm.frames import deterministic_uniform
from haulhouse.llm.language import identify_languages, train_language_identifier
from haulhouse.llm.queries import document_languages, read_table
from tests.llm.corpus import create_documents_df, generate_text, load_sample_table
from tests.support import collect_dict, get_data_dir, create_df, records


def get_char_ngrams(text: str) -> list[str]:
    padded = f"   {text} "
    return [padded[i : i + 4] for i in range(len(text) + 1)]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            ngram for train_text in train_texts for ngram in get_char_ngrams(train_text)
        )
    }
    for order in 3, 2, 1:
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return estimate_probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * estimate_probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean(
        [math.log2(estimate_probability(ngram)) for ngram in get_char_ngrams(text)]
    )


def test_cross_entropies_match_interpolated_kneser_ney(spark):
    texts_by_lang = {
        "aa": [generate_text(40, seed) for seed in range(12)],
        "ko": ["한국어 문장 한국 사람", "문장 하나"],
    }
    rows = [(lang, text) for lang, texts in texts_by_lang.items() for text in texts] + [
        (None, "zzz"),
        ("aa", None),
    ]
    identifier = train_language_identifier(
        create_df(spark, "lang string, text string", rows)
    )
    raw_to_normalised = {
        generate_text(20, "new"): generate_text(20, "new"),
        "한국 xyz": "한국 xyz",
        " BADE, 12 kale!": "bade kale",
    }
    expected = [
        [
            reference_cross_entropy(train_texts, text)
            for train_texts in texts_by_lang.values()
        ]
        for text in raw_to_normalised.values()
    ]
    assert identifier.cross_entropies(list(raw_to_normalised))[0] == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_calibration_matches_cross_validation_on_distinct_texts(spark):
    rows = [("aa", generate_text(3, seed)) for seed in range(40)] + [
        ("bb", generate_text(3, seed)[::-1]) for seed in range(40, 65)
    ]
    rows += [rows[0]] * 9 + [("bb", rows[1][1]), ("ab", "한국어 문장")]
    labelled = create_df(spark, "lang string, text string", rows)
    folds = collect_dict(
        labelled.withColumn(
            "fold", F.floor(deterministic_uniform(F.lit("calibration"), "text") * 5)
        ),
        "text",
        "fold",
    )
    cv_results = []
    for lang, text in set(rows):
        train_rows = [row for row in rows if folds[row[1]] != folds[text]]
        entropies = {
            name: reference_cross_entropy(
                [train_text for label, train_text in train_rows if label == name], text
            )
            for name in dict(train_rows)
        }
        if lang in entropies:
            cv_results.append((lang, entropies, len(text) + 1))

    def log_loss(temperature: float) -> float:
        loss = 0.0
        label_smoothing = 1 / (len(cv_results) + 2)
        for lang, entropies, length in cv_results:
            logits = (
                -np.array(list(entropies.values())) * math.sqrt(length) / temperature
            )
            targets = [
                (name == lang) * (1 - label_smoothing)
                + label_smoothing / len(entropies)
                for name in entropies
            ]
            loss -= np.dot(targets, logits - np.logaddexp.reduce(logits))
        return loss

    def get_sorted_entropies(target_lang: str) -> list[float]:
        return sorted(
            entropies[lang] for lang, entropies, _ in cv_results if lang == target_lang
        )

    identifier = train_language_identifier(labelled, false_rejections=0.2)
    expected_thresholds = {
        "aa": get_sorted_entropies("aa")[32],
        "ab": math.inf,
        "bb": get_sorted_entropies("bb")[21],
    }
    assert {
        model.lang: model.max_entropy for model in identifier.models
    } == pytest.approx(expected_thresholds, rel=1e-5)
    assert identifier.temperature == pytest.approx(
        min(np.geomspace(0.1, 100, 61), key=log_loss)
    )


def test_low_resource_language_rejects_out_of_distribution_text(spark):
    rows = [("aa", generate_text(8, seed)) for seed in range(2000)]
    rows += [
        (
            "el",
            "".join(chr(ord(char) + 848) if char.isalpha() else char for char in text),
        )
        for _, text in rows[:120]
    ]
    identifier = train_language_identifier(
        create_df(spark, "lang string, text string", rows)
    )
    predictions = collect_dict(
        identify_languages(
            create_documents_df(spark, [rows[-1][1], "ββδδζζ θθλλ"]), identifier
        ),
        "doc_id",
        "language",
    )
    assert [
        (predictions[doc_id]["lang"], predictions[doc_id]["rejected"])
        for doc_id in (0, 1)
    ] == [("el", False), ("el", True)]


@pytest.mark.parametrize("max_grams", [1, 5000])
def test_ngram_memory_limit_does_not_change_predictions(spark, max_grams):
    train_docs = read_table(spark, get_data_dir("sf0.01"), "documents")
    texts = [row["text"] for row in load_sample_table("documents")[:100]]
    docs = create_documents_df(
        spark, [*texts, texts[0], None, "", "12 + 3", "한국 xyz"]
    ).selectExpr("*", "doc_id AS key")
    expected, actual = (
        collect_dict(
            identify_languages(
                docs, train_language_identifier(train_docs, 0.75, limit, 0.2)
            ),
            "key",
            "language",
        )
        for limit in (1_000_000, max_grams)
    )
    assert actual.keys() == expected.keys()
    for field in "cross_entropy", "score", "lang", "rejected":
        assert [actual[key][field] for key in expected] == pytest.approx(
            [expected[key][field] for key in expected]
        )


def test_identifies_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_table("documents")}
    rows = records(document_languages(spark, get_data_dir("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)


def test_pruned_models_reject_unseen_languages_with_bounded_false_rejections(spark):
    docs = read_table(spark, get_data_dir("sf0.01"), "documents")
    identifier = train_language_identifier(docs, max_grams=5000, false_rejections=0.2)
    assert sum(len(model.shares.hashes) for model in identifier.models) < 5500
    assert (
        identify_languages(docs, identifier).filter("language.rejected").count()
        < 0.3 * docs.count()
    )

    texts = [
        "Zażółć gęślą jaźń, wszystko będzie dobrze",
        "Это совсем другой язык",
        None,
        "",
        "12 + 3 ́",
    ]
    predictions = collect_dict(
        identify_languages(create_documents_df(spark, texts), identifier),
        "doc_id",
        "language",
    )
    assert all(prediction["rejected"] for prediction in predictions.values())
    assert [predictions[doc_id]["lang"] == "und" for doc_id in range(5)] == [
        False,
        False,
        True,
        True,
        True,
    ]
