"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import itertools

import numpy as np
import pytest

from tablewarden.llm import quality, queries, toxicity
from tablewarden.llm.linear import SparseRows, sigmoid
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize("height, density", [(0, 0), (5, 0), (40, 0.15), (40, 1)])
def test_sparse_products_match_dense_including_empty_rows(height, density):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 9, (height, 7)) * (rng.random((height, 7)) < density)
    rows, features = np.nonzero(dense)
    sparse = SparseRows(height, rows, features.astype(np.int32), dense[rows, features])
    weights = rng.normal(size=7)
    factors = rng.normal(size=height)
    assert sparse.times(weights) == pytest.approx(dense @ weights)
    assert sparse.transposed_times(factors, 7) == pytest.approx(factors @ dense)


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([[0.8, 0.3, 0.6, 0.5, 0.7], [0.99, 0.95, 0.92, 0.97, 0.995]])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies[is_good.astype(int)]
    votes = np.where(is_correct == is_good[:, None], quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.2] = quality.ABSTAIN
    model = quality.LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_quality_predictions_match_held_out_labels(spark, small_dir):
    keep_by_id = dict(
        queries.quality_scores(spark, small_dir).select("doc_id", "keep").collect()
    )
    labels = read_column_by_id(small_dir, "labels", "quality")
    assert np.mean([keep_by_id[doc_id] for doc_id in labels if labels[doc_id]]) >= 0.99
    assert (
        np.mean([keep_by_id[doc_id] for doc_id in labels if not labels[doc_id]]) <= 0.05
    )


def test_quality_filter_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, {doc_id: generate_text(doc_id, 1 + doc_id) for doc_id in range(150)}
    )
    assert quality.train(docs, sample_size=100).drop_junk(docs).count() == 150


def test_quality_scores_for_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    scores = quality.train(docs).score(docs).collect()
    assert sorted(row.doc_id for row in scores) == sorted(EDGE_CASE_TEXTS)
    assert {row.doc_id for row in scores if row.score == 0} == {0, 1, 2}
    assert dict(scores)[11] < 0.5 < dict(scores)[2**40] <= 1


@pytest.mark.parametrize("prior", [0.1, 0.9])
def test_non_negative_pu_risk_gradient_matches_finite_difference(prior):
    def make_sparse_rows(*values: float) -> SparseRows:
        indices = np.arange(len(values))
        return SparseRows(len(values), indices, indices * 0, np.array(values))

    positives = make_sparse_rows(2, 3)
    unlabelled = make_sparse_rows(2, -1, -2, 0)

    def objective(weight: float) -> float:
        positive_mean, unlabelled_mean = (
            sigmoid(weight * rows.values).mean() for rows in (positives, unlabelled)
        )
        negative_class_risk = unlabelled_mean - prior * positive_mean
        assert (negative_class_risk < 0) == (prior == 0.9)
        return (
            -negative_class_risk
            if negative_class_risk < 0
            else prior * (1 - positive_mean) + negative_class_risk
        )

    [gradient] = toxicity.risk_gradient(np.ones(1), positives, unlabelled, prior)
    assert gradient == pytest.approx(
        (objective(1.0001) - objective(0.9999)) / 0.0002, rel=1e-4
    )


def test_detects_toxic_documents_in_unlabelled_data(spark):
    # "grr", "hiss" and "snarl" are placeholders for insults.
    insults = {
        doc_id: ["Grr!", "hiss", "snarl,"][doc_id % 3] for doc_id in range(0, 400, 5)
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 60)} {insults.get(doc_id, '')}"
        for doc_id in range(400)
    }
    positives = documents(
        spark, {doc_id: texts[doc_id] for doc_id in insults if doc_id < 200}
    )
    model = toxicity.train(positives, documents(spark, texts), prior=0.2)
    scores = model.score(documents(spark, texts)).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == insults.keys()

    edge_case_scores = model.score(make_edge_case_documents(spark)).collect()
    assert sorted(row.doc_id for row in edge_case_scores) == sorted(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.3 for row in edge_case_scores)
    assert model.score(documents(spark, {})).collect() == []


def test_detects_rare_insult_among_thousands_of_more_frequent_ones(spark):
    # "grr" and these synthetic letter combinations are placeholders for insults.
    frequent_insults = " ".join(map("".join, itertools.product("bcdfgjkqx", repeat=4)))
    insults = dict.fromkeys(range(30), frequent_insults) | dict.fromkeys(
        range(30, 50), "grr"
    )
    texts = {
        doc_id: f"{generate_text(doc_id, 60)} {insults.get(doc_id, '')}"
        for doc_id in range(500)
    }
    docs = documents(spark, texts).coalesce(1)
    model = toxicity.train(docs.filter("doc_id < 50"), docs, prior=0.1)
    held_out_docs = documents(
        spark, {1: f"{generate_text(900, 60)} grr", 2: generate_text(900, 60)}
    ).coalesce(1)
    scores = dict(model.score(held_out_docs).collect())
    assert scores[2] < 0.3 <= scores[1]
    assert len(model.cues) > 9**4


def test_toxicity_model_is_independent_of_arrow_batch_size(spark, settings):
    # "grr" is a placeholder for an insult.
    texts = {
        doc_id: generate_text(doc_id, 30) + " grr" * (doc_id % 5 == 0)
        for doc_id in range(200)
    }
    docs = documents(spark, texts).coalesce(1)
    baseline_model = toxicity.train(docs.filter("doc_id % 5 = 0"), docs, prior=0.2)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    batched_model = toxicity.train(docs.filter("doc_id % 5 = 0"), docs, prior=0.2)
    assert (
        len(baseline_model.cues)
        and batched_model.cues.tolist() == baseline_model.cues.tolist()
    )
    assert batched_model.weights == pytest.approx(baseline_model.weights)


def test_toxicity_score_defaults_to_prior_without_positive_examples(spark):
    model = toxicity.train(
        documents(spark, {}), make_edge_case_documents(spark), prior=0.25
    )
    scores = dict(model.score(documents(spark, {1: "word", 2: None})).collect())
    assert scores == pytest.approx({1: 0.25, 2: 0})


def test_toxicity_predictions_match_held_out_labels(spark, small_dir):
    labels = read_column_by_id(small_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, small_dir).filter("held_out").collect()
    clean, toxic = (
        [r.predicted for r in rows if labels.get(r.doc_id) == label] for label in (0, 1)
    )
    assert np.mean(clean) <= 0.02 and np.mean(toxic) >= 0.6
