import random

import numpy as np
import pytest

from feedtrace.llm.logistic import fit_logistic
from feedtrace.llm.quality import filter_by_quality, score_quality, train_quality_model
from feedtrace.llm.queries import query_quality_scores
from feedtrace.llm.tables import read_corpus_table
from feedtrace.llm.weak_labels import fit_label_model
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    collect_tuples,
)

ENGLISH_TEXT = """The committee met on Tuesday, 4 March, and agreed (after some debate) to postpone the vote.
"We aren't ready," said its chair. A second meeting is planned for April; the agenda has not been published."""


def compute_accuracy(scores_df, data_dir):
    predictions = {row.doc_id: row.kept for row in scores_df.collect()}
    return np.mean(
        [
            predictions[doc_id] == label
            for doc_id, label in read_rows(data_dir, "labels", "doc_id", "quality")
        ]
    )


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return train_quality_model(
        read_corpus_table(spark, tiny_dir, "documents"), training_rows=150
    )


def test_expectation_maximisation_recovers_latent_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert label_model.prose_share == pytest.approx(0.7, abs=0.015)


def test_regression_recovers_weights_from_soft_labels_and_warns_if_not_converged():
    features = np.random.default_rng(1).normal(size=(400, 3))
    targets = 1 / (1 + np.exp(-features @ [2, -1, 0] - 0.5))
    fit_args = (
        *np.indices(features.shape).reshape(2, -1),
        features.ravel(),
        targets,
        3,
    )
    weights, intercept = fit_logistic(*fit_args, max_iterations=100)
    assert [*weights, intercept] == pytest.approx([2, -1, 0, 0.5], abs=0.01)
    with pytest.warns(UserWarning, match="not converged"):
        fit_logistic(*fit_args, max_iterations=1)


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    assert compute_accuracy(query_quality_scores(spark, sample_dir), sample_dir) >= 0.98


def test_model_generalises_to_other_documents(spark, model, sample_dir):
    assert (
        compute_accuracy(
            score_quality(read_corpus_table(spark, sample_dir, "documents"), model),
            sample_dir,
        )
        >= 0.97
    )


def test_filter_preserves_all_columns_and_scores_full_text(spark, model):
    rng = random.Random(5)
    high_quality = [
        (1, ENGLISH_TEXT),
        (1, ENGLISH_TEXT),
        (None, prose(rng, 50)),
        (2, prose(rng, 400_000)),
    ]
    low_quality = [
        (3, None),
        (4, " \n"),
        (5, "buy " * 300),
        (6, prose(rng, 3000) + " WIN!! NOW!!" * 50_000),
    ]
    filtered_df = filter_by_quality(
        make_documents_df(spark, high_quality + low_quality), model
    )
    assert collect_tuples(filtered_df) == sorted(
        ((*row, *CONFLICTING_COLUMN_NAMES) for row in high_quality), key=repr
    )
    edge_case_scores = score_quality(
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)), 8), model
    ).collect()
    assert len(edge_case_scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in edge_case_scores
    )


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    rng = random.Random(6)
    docs_df = make_documents_df(
        spark, [(doc_id, prose(rng, rng.randint(1, 300))) for doc_id in range(200)]
    )
    assert filter_by_quality(docs_df, train_quality_model(docs_df)).count() == 200


def test_empty_training_data_produces_neutral_model(spark):
    neutral_model = train_quality_model(make_documents_df(spark, []))
    assert score_quality(make_documents_df(spark, []), neutral_model).count() == 0
    scores_df = score_quality(
        make_documents_df(spark, [(1, "Words."), (2, None)]), neutral_model
    )
    assert collect_tuples(scores_df) == [(1, 0.5, True), (2, 0, False)]
