"""Tests that the classifier learns passage attention from document labels. Low-quality text is synthetic."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from quotemart.llm import attention, quality_classifier, queries
from quotemart.llm.passages import NUM_FEATURES, PASSAGE_WORDS, extract_passage_features
from quotemart.llm.quality_classifier import train_quality_classifier, score_quality
from quotemart.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, matrix.shape)
        for name, matrix in attention.init_weights(5, 0.5).items()
    }
    instances = rng.random((9, 5))
    sizes = [1, 5, 3]
    labels = np.array([1, 0, 1])

    def compute_loss(overrides: attention.Weights) -> float:
        probabilities = attention.forward(
            weights | overrides, instances, sizes
        ).probabilities.ravel()
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, sizes, labels
    ).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "word " * 129], ids=lambda text: str(len(text))
)
def test_passage_features_have_expected_shape_and_range(text):
    features = extract_passage_features(text.encode())
    assert features.shape == (3 if text.startswith("word") else 1, NUM_FEATURES)
    assert ((features >= 0) & (features <= 1)).all()


def test_held_out_accuracy(spark, large_sample_dir):
    labels = read_corpus(spark, large_sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        held_out.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.05 and true_positive_rate >= 0.99


def test_rejects_long_document_and_identifies_its_single_bad_passage(spark):
    rng = random.Random(2)

    def make_text(num_passages: int, bad_index: int | None) -> str:
        bad_passage = " ".join(["$$$"] * PASSAGE_WORDS)
        return " ".join(
            bad_passage if i == bad_index else generate_text(rng, PASSAGE_WORDS)
            for i in range(num_passages)
        )

    train_df = documents(
        spark,
        [
            make_text(8, None if doc_id % 2 else rng.randrange(8))
            for doc_id in range(120)
        ],
    )
    weights = train_quality_classifier(
        train_df,
        table(spark, "labels", [(doc_id, doc_id % 2) for doc_id in range(120)]),
    )
    scored_df = score_quality(
        documents(spark, [make_text(40, None), make_text(40, 38)]), weights
    )
    clean_row, noisy_row = collect_sorted_rows(
        scored_df, "doc_id", "predicted", "n_passages", "key_passage"
    )
    assert (clean_row[:3], noisy_row) == ((0, 1, 40), (1, 0, 40, 38))


def test_training_sample_respects_limits_and_skips_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, ["word " * 20] * 30 + ["word " * 500, None])
    )
    label_rows = [
        *((doc_id, 1) for doc_id in range(32)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
    ]
    with patch.object(quality_classifier, "fit") as mock_fit:
        train_quality_classifier(
            docs.union(docs), table(spark, "labels", label_rows), sample_documents=10
        )
        train_quality_classifier(
            docs.union(docs), table(spark, "labels", label_rows), sample_bytes=550
        )
    assert [len(call.args[0]) for call in mock_fit.call_args_list] == [10, 6]


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    weights = train_quality_classifier(docs, table(spark, "labels", []))
    assert collect_sorted_rows(score_quality(docs, weights), "score", "predicted") == [
        (0.5, 1)
    ] * len(EDGE_CASE_TEXTS)
    assert score_quality(docs.limit(0), weights).isEmpty()
