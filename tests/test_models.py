"""Test model accuracy on held-out rows and recovery of known structure in synthetic data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from starlex.defaults import CATEGORIES
from starlex.models.recommender import recommend
from starlex.plans.learned import queries
from starlex.sources.schemas import REVIEWS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_dataframe,
    made_up_word,
    read_rows,
    with_words,
    write_tables,
)

TOPIC_RATINGS = {"fruit": 1.0, "metal": 3.0, "river": 5.0}


def generate_topic_reviews():
    """Generate synthetic reviews, each using the vocabulary and rating of a single topic."""
    rng = random.Random(10)

    def generate_text(topic):
        return " ".join(topic + made_up_word(rng.randrange(15)) for _ in range(20))

    topics = rng.choices(list(TOPIC_RATINGS), k=900)
    return [
        (i, "A", TOPIC_RATINGS[topic], generate_text(topic))
        for i, topic in enumerate(topics)
    ]


def test_polarity_model_meets_auc_threshold_on_held_out_reviews(spark, sample_dir):
    predictions = queries.review_polarity_model(spark, sample_dir).toPandas()
    expected = {
        row["review_id"]: int(row["overall"] > 3)
        for row in read_rows(sample_dir, "reviews")
        if row["overall"] in (1, 2, 4, 5) and row["review_id"] % 5 == 0
    }
    assert dict(zip(predictions.review_id, predictions.label)) == expected
    assert predictions.probability.between(0, 1).all()
    positive_scores, negative_scores = (
        predictions.probability[predictions.label == label].to_numpy()
        for label in (1, 0)
    )
    assert np.mean(positive_scores[:, None] > negative_scores) >= 0.85


def test_category_model_meets_accuracy_threshold_on_held_out_products(
    spark, sample_dir
):
    rows = queries.missing_category_model(spark, sample_dir).collect()
    assert {row.predicted for row in rows} == {*CATEGORIES, "other"}
    assert any(row.label is None for row in rows)
    assert np.mean([row.label == row.predicted for row in rows if row.label]) >= 0.85


def test_category_model_scores_only_eligible_products(big_spark, tmp_path):
    music, film = CATEGORIES[:2]
    products = [
        (1, "TRAINS", None, [music]),
        (5, "TRAINS", None, [music, "Jazz"]),
        (2, "ELSE", None, [""]),
        (10, "HELD", None, [film]),
        (15, "BOTH", None, [music]),
        (16, "BOTH", None, [film]),
        (3, "BLANK", None, [None]),
        (20, "UNREVIEWED", None, [film]),
    ]
    texts = dict(
        TRAINS="tune", ELSE="pan", HELD="Tune", BOTH="", BLANK="pan", NEW="pan"
    )
    reviews = [(i, asin, None, text) for i, (asin, text) in enumerate(texts.items())]
    data_dir = write_tables(tmp_path, reviews=reviews, products=products)
    assert sorted(queries.missing_category_model(big_spark, data_dir).collect()) == [
        ("BLANK", None, "other"),
        ("HELD", film, music),
        ("NEW", None, "other"),
    ]


def test_rating_model_outperforms_training_mean_baseline(spark, sample_dir):
    reviews = pd.DataFrame(read_rows(sample_dir, "reviews")).dropna(
        subset=["asin", "reviewer_id"]
    )
    reviews = reviews[reviews.overall.between(1, 5)]
    is_held_out = reviews.review_id % 5 == 0
    predictions = queries.rating_prediction_model(spark, sample_dir).toPandas()
    assert sorted(predictions.review_id) == sorted(reviews.review_id[is_held_out])
    assert predictions.predicted.between(1, 5).all()
    baseline_error = np.linalg.norm(
        predictions.overall - reviews.overall[~is_held_out].mean()
    )
    assert (
        np.linalg.norm(predictions.overall - predictions.predicted)
        <= 0.95 * baseline_error
    )


@pytest.mark.parametrize(
    "query", [queries.review_polarity_model, queries.rating_prediction_model]
)
def test_held_out_ratings_do_not_leak_into_predictions(
    spark, big_spark, awkward_dir, tmp_path, query
):
    tables = generate_edge_case_tables()
    tables["reviews"] = [
        (
            review_id,
            asin,
            6 - rating if review_id % 5 == 0 and rating else rating,
            *rest,
        )
        for review_id, asin, rating, *rest in tables["reviews"]
    ]
    original = {row[0]: row[-1] for row in query(spark, awkward_dir).collect()}
    flipped = query(big_spark, write_tables(tmp_path, **tables)).collect()
    assert {row[0]: row[-1] for row in flipped} == pytest.approx(original, rel=1e-9)


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    seen, held_out = defaultdict(set), set()
    for row in read_rows(sample_dir, "reviews"):
        if row["asin"] is not None and row["reviewer_id"] is not None:
            if row["review_id"] % 5:
                seen[row["reviewer_id"]].add(row["asin"])
            else:
                held_out.add((row["reviewer_id"], row["asin"]))
    reviewer_counts = Counter(asin for asins in seen.values() for asin in asins)
    popular_asins = sorted(
        reviewer_counts, key=lambda asin: (-reviewer_counts[asin], asin)
    )
    active_reviewers = sorted(
        reviewer for reviewer, asins in seen.items() if len(asins) >= 5
    )
    baseline = {
        (r, a)
        for r in active_reviewers
        for a in [a for a in popular_asins if a not in seen[r]][:10]
    }

    rows = queries.product_recommendations(spark, sample_dir).collect()
    recommended = {(row.reviewer_id, row.asin) for row in rows}
    assert sorted(row[:2] for row in rows) == [
        (r, pos) for r in active_reviewers for pos in range(1, 11)
    ]
    assert len(recommended) == len(rows)
    assert all(
        asin in reviewer_counts and asin not in seen[reviewer]
        for reviewer, asin in recommended
    )
    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_recommendations_fall_back_to_available_popular_products(big_spark):
    heavy_reviewer_pairs = [(1, f"P{i:03}") for i in range(200)]
    pairs = [*heavy_reviewer_pairs, (2, "X"), (2, "Y"), (3, "Z"), (4, "Z"), (5, "P150")]
    reviews_df = create_dataframe(big_spark, "reviewer_id bigint, asin string", pairs)
    recommendations = defaultdict(list)
    for row in sorted(recommend(reviews_df, k=4, min_products=2).collect()):
        recommendations[row.reviewer_id].append(row.asin)
    assert recommendations == {1: ["Z", "X", "Y"], 2: ["P150", "Z", "P000", "P001"]}


def test_recommend_avoids_product_pair_explosion_for_heavy_reviewers(spark):
    # Two groups of 30 reviewers, each reviewing 8,000 of their group's products: billions of pairs.
    reviews_df = spark.range(600_000).selectExpr(
        "id % 60 AS reviewer_id", "concat(id % 2, '-', id div 60) AS asin"
    )
    rows = recommend(reviews_df.where("xxhash64(*) % 5 != 0")).collect()
    assert len(rows) == 600 and all(
        row.asin[0] == str(row.reviewer_id % 2) for row in rows
    )


def test_products_are_assigned_to_nearest_centroid(spark, sample_dir):
    reviews = with_words(sample_dir)
    word_totals = Counter()
    term_freqs = defaultdict(Counter)
    for row in reviews:
        word_totals.update(row["words"])
        term_freqs[row["asin"]].update(row["words"])
    vocabulary = sorted(word_totals, key=lambda word: (-word_totals[word], word))[:500]
    review_counts = Counter(row["asin"] for row in reviews if row["asin"] is not None)

    assignments = queries.product_word_clusters(spark, sample_dir).toPandas()
    assert sorted(assignments.asin) == sorted(
        asin for asin, count in review_counts.items() if count >= 100
    )
    assert set(assignments.cluster) == set(range(8))
    vectors = np.array(
        [[term_freqs[asin][word] for word in vocabulary] for asin in assignments.asin],
        float,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array(
        [vectors[assignments.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(assignments.cluster)
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("rare_profiles", [2, 9])
def test_proportional_word_counts_share_a_cluster(spark, tmp_path, rare_profiles):
    texts = [" ".join(["a b b c c c"] * (1 + i % 7)) for i in range(40)]
    texts += [f"a b b c c c {made_up_word(i)}" for i in range(rare_profiles)]
    reviews = [
        (100 * p + i, f"P{p:02}", 5.0, t)
        for p, t in enumerate(texts)
        for i in range(100)
    ]
    assignments_df = queries.product_word_clusters(
        spark, write_tables(tmp_path, reviews=reviews)
    )
    clusters = [row.cluster for row in sorted(assignments_df.collect())]
    assert len(set(clusters[:40])) == 1
    assert set(clusters) == set(range(min(8, 1 + rare_profiles)))
