"""Test the quality classifier's gradient, attention and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from haulhouse.llm.quality import (
    NUM_FEATURES,
    QualityModel,
    Weights,
    fit,
    score_quality,
    train_quality_model,
)
from haulhouse.llm.queries import quality_scores
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_table,
    write_corpus,
)
from tests.support import collect_dict, get_data_dir, create_df, records, collect_tuples


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = QualityModel(
        Weights(
            *(
                rng.normal(0, 0.3, layer.shape)
                for layer in fit([], np.empty(0), 0).weights
            )
        )
    )
    features = rng.random((9, NUM_FEATURES)) / 4
    bag_offsets = np.array([0, 1, 5])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        scores = model.pool(model.encode(features), bag_offsets).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for layer, gradient in zip(
        model.weights, model.gradient(features, bag_offsets, labels)
    ):
        step = rng.normal(0, 1e-8, layer.shape)
        loss_before = compute_loss()
        layer += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * step), rel=1e-3, abs=1e-15
        )


def test_attention_identifies_single_corrupted_passage(spark):
    def make_document(
        seed: int, corrupted_index: int | None, num_passages: int = 8
    ) -> str:
        passages = [generate_text(120, (seed, i))[:512] for i in range(num_passages)]
        if corrupted_index is not None:
            passages[corrupted_index] = (
                passages[corrupted_index].upper().replace(" ", "$ ")[:512]
            )  # Deliberately corrupted test data
        return "".join(passages)

    train_df = create_documents_df(
        spark,
        [
            make_document(seed, seed % 8 if seed % 3 == 0 else None)
            for seed in range(150)
        ],
    )
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(seed, int(seed % 3 > 0)) for seed in range(150)],
    )
    test_df = create_documents_df(
        spark,
        [
            make_document(200, None),
            make_document(201, 5),
            make_document(202, 11, num_passages=12),
        ],
    )
    predictions = collect_dict(
        score_quality(test_df, train_quality_model(train_df, labels_df)),
        "doc_id",
        "quality",
    )
    assert (
        predictions[0]["score"] > 0.9
        and predictions[1]["score"] < 0.1
        and predictions[2]["score"] < 0.3
    )
    assert [
        (predictions[doc_id]["passages"], predictions[doc_id]["focus"])
        for doc_id in (1, 2)
    ] == [(8, 5), (12, 11)]


def test_training_uses_every_passage_of_long_documents(spark):
    def make_document(seed: int, is_corrupted: bool) -> str:
        passages = [generate_text(120, (seed, i))[:512] for i in range(64)]
        if is_corrupted:
            passages[1] = (
                passages[1].upper().replace(" ", "$ ")[:512]
            )  # Synthetic, deliberately corrupted test data
        return "".join(passages)

    train_df = create_documents_df(
        spark, [make_document(i // 2, i % 2 == 0) for i in range(60)]
    )
    labels_df = create_df(
        spark, "doc_id long, label int", [(i, i % 2) for i in range(60)]
    )
    test_df = create_documents_df(
        spark, [make_document(200, False), make_document(201, True)]
    )
    predictions = collect_dict(
        score_quality(test_df, train_quality_model(train_df, labels_df)),
        "doc_id",
        "quality",
    )
    assert (
        predictions[0]["score"] > 0.9
        and predictions[1]["score"] < 0.1
        and predictions[1]["focus"] == 1
    ), predictions


def test_chunk_size_does_not_affect_fitted_weights(monkeypatch):
    rng = np.random.default_rng(2)
    bags = [rng.random((size, NUM_FEATURES)) / 4 for size in (1, 7, 40, 3)]
    labels = np.array([1.0, 0.0, 1.0, 0.0])
    single_chunk_model = fit(bags, labels, 20)
    monkeypatch.setattr("haulhouse.llm.quality._PORTION_PASSAGES", 16)
    for layer, expected in zip(
        fit(bags, labels, 20).weights, single_chunk_model.weights
    ):
        assert layer == pytest.approx(expected, abs=1e-5)


def test_predicts_held_out_labels_without_training_on_them(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = {row["doc_id"]: row["quality"] for row in load_sample_table("labels")}
    scores_df = quality_scores(spark, get_data_dir("sf0.01"))
    rows = records(scores_df)
    assert all(
        row["held_out"] == is_held_out(row["doc_id"])
        and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out_results = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([label == predicted for label, predicted in held_out_results]) >= 0.93
    )
    assert (
        np.mean([predicted for label, predicted in held_out_results if label == 0])
        <= 0.35
    )

    documents = [(row["doc_id"], row["text"]) for row in load_sample_table("documents")]
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    assert collect_tuples(
        quality_scores(
            spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)
        )
    ) == collect_tuples(scores_df)
