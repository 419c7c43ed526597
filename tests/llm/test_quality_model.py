"""Test the factorisation machine against explicit pairwise sums and on held-out documents."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from starlex.llm.quality_model import (
    Features,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from starlex.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_dataframe, read_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_small_model():
    rng = np.random.default_rng(1)
    features = Features(
        np.array([0, 3, 4, 1, 2, 3, 5]), rng.random(7), np.array([0, 3, 4, 7])
    )
    return QualityModel(rng.normal(size=(4, 6))), features


def test_logits_match_explicit_pairwise_interactions():
    model, (indices, values, offsets) = make_small_model()
    weights = model.parameters[0, indices]
    factors = model.parameters[1:, indices].T
    expected = [
        weights[start:end] @ values[start:end]
        + sum(
            factors[i] @ factors[j] * values[i] * values[j]
            for i, j in combinations(range(start, end), 2)
        )
        for start, end in pairwise(offsets)
    ]
    assert model.logits(Features(indices, values, offsets)) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    model, features = make_small_model()
    labels = np.array([1, 0, 1])

    def log_loss(parameters):
        logits = QualityModel(parameters).logits(features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    perturbations = 1e-6 * np.eye(24).reshape(24, 4, 6)
    numerical_gradient = [
        (log_loss(model.parameters + d) - log_loss(model.parameters - d)) / 2e-6
        for d in perturbations
    ]
    assert model.gradient(features, labels)[1].ravel() == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_learns_word_metadata_interaction(spark):
    rows = [
        (n, ["red", "tan"][n % 2], None, ["shop", "blog"][n // 2 % 2])
        for n in range(200)
    ]
    labels = {n: (n ^ n >> 1) & 1 for n in range(200)}
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs,
        create_dataframe(spark, LABEL_SCHEMA, labels.items()),
        ["source"],
        max_rows=80,
    )
    assert {
        row.doc_id: round(row.score) for row in score_quality(docs, model).collect()
    } == labels


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    rows_by_id = collect_by_doc_id(quality_scores(spark, sample_dir))
    assert len(rows_by_id) == len(read_rows(sample_dir, "documents"))
    for quality in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in read_rows(sample_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    rows_by_id[doc_id][0].predicted == quality
                    for doc_id in doc_ids
                    if rows_by_id[doc_id][0].held_out
                ]
            )
            > 0.85
        )


def test_edge_case_rows_get_valid_probabilities(spark):
    docs = create_edge_case_documents(spark)
    labels_df = create_dataframe(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (2, 0), (4, 1), (5, 1), (5, 1), (6, None), (None, 1), (3, 7)],
    )
    rows_by_id = collect_by_doc_id(
        score_quality(docs, fit_quality_model(docs, labels_df, ["n_chars"], steps=30))
    )
    assert sum(map(len, rows_by_id.values())) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row["a.b"] == "extra"
        for doc_rows in rows_by_id.values()
        for row in doc_rows
    )
    assert (
        rows_by_id[1][0].score < 0.5 < rows_by_id[5][0].score == rows_by_id[5][1].score
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, create_dataframe(spark, LABEL_SCHEMA, []))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(documents(spark, [(1, generate_text(1))]), model).first().score
        == 0.5
    )
