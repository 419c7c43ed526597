"""Test set overlap, connected components, linear solving and similarity against brute force."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from starlex.analyses.spelling import variant_groups
from starlex.operators import overlap, similarity
from starlex.operators.components import connected_components
from starlex.operators.linear import ConvergenceError, solve_symmetric
from starlex.plans.approximate.queries import approx_similar_products
from starlex.plans.corpus.queries import word_graph_rank
from starlex.plans.learned.queries import bias_adjusted_ratings
from tests.support import assert_same_rows, create_dataframe, read_rows, with_words


def generate_skewed_sets():
    """Generate sets in which members 0 to 7 are frequent and all others are rare."""
    rng = random.Random(5)
    return {
        item: {member for member in range(8) if rng.random() < 0.8 / (1 + member)}
        | {rng.randrange(8, 400) for _ in range(rng.randint(1, 6))}
        for item in range(250)
    }


def create_membership_df(spark, sets):
    rows = [(item, member) for item, members in sets.items() for member in members]
    return create_dataframe(spark, "item int, member int", rows)


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b))


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_exact_cosines(vectors, threshold):
    norms = {item: math.hypot(*weights.values()) for item, weights in vectors.items()}
    cosines = {}
    for a, b in combinations(sorted(item for item in vectors if norms[item]), 2):
        dot = sum(
            weight * vectors[b].get(term, 0) for term, weight in vectors[a].items()
        )
        cosines[a, b] = dot / norms[a] / norms[b]
    return {pair: cosine for pair, cosine in cosines.items() if cosine >= threshold}


def assert_all_pairs(rows, expected):
    actual = {(a, b): cosine for a, b, cosine in rows}
    assert expected and len(rows) == len(actual) == len(expected)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


@pytest.mark.parametrize("busy_above", [2, 15, 1000])
def test_pruning_frequent_members_preserves_top_k_neighbours(big_spark, busy_above):
    sets = generate_skewed_sets()
    expected = []
    for item, members in sets.items():
        neighbours = [
            other for other in sets if other != item and members & sets[other]
        ]
        neighbours.sort(key=lambda other: (-jaccard(members, sets[other]), other))
        expected += [
            (item, i + 1, o, len(members & sets[o]))
            for i, o in enumerate(neighbours[:3])
        ]
    top_k_df = overlap.top_k_by_jaccard(
        create_membership_df(big_spark, sets), 3, busy_above
    )
    assert_same_rows(
        top_k_df.select("item", "pos", "other", "shared").collect(), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(2, 5), Fraction(1, 2)])
def test_spanning_links_preserve_connected_components(spark, threshold):
    sets = generate_skewed_sets()
    all_edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if jaccard(sets[a], sets[b]) >= threshold
    ]
    spanning_edges = overlap.spanning_links(
        create_membership_df(spark, sets), threshold, busy_above=5
    ).collect()
    assert find_connected_components(spanning_edges) == find_connected_components(
        all_edges
    )


def test_edge_count_is_linear_when_all_sets_share_a_member(spark):
    sets = {item: {-1, item} for item in range(3000)}
    edges_df = overlap.spanning_links(
        create_membership_df(spark, sets), Fraction(1, 20)
    )
    assert edges_df.count() == len(sets) - 1


def test_candidate_pair_count_grows_subquadratically(spark):
    def count_candidates(num_items):
        # Member m appears in each set with probability 1 / (m + 2).
        membership = np.random.default_rng(3).random((num_items, num_items)) < 1 / (
            np.arange(num_items) + 2
        )
        membership_df = create_dataframe(
            spark, "item int, member int", zip(*np.nonzero(membership))
        )
        return overlap.neighbour_candidates(membership_df, 10).count()

    assert count_candidates(4000) < 2.6 * count_candidates(2000)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    nodes = random.Random(6).sample(range(10_000), 700)
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], n) for n in nodes[401:699]),
        (nodes[699],) * 2,
    ]
    components_df = connected_components(create_dataframe(spark, "a int, b int", edges))
    assert_same_rows(components_df.collect(), find_connected_components(edges).items())


def test_query_planning_scales_to_many_contraction_iterations(spark):
    chain_df = spark.range(100_000).selectExpr("id", "id + 1")
    assert connected_components(chain_df).groupBy("component").count().collect() == [
        (0, 100_001)
    ]


def make_linear_system(spark):
    """Build a diagonally dominant system in which variable 0 is coupled with all others."""
    rng = np.random.default_rng(7)
    couplings = np.triu(rng.normal(size=(60, 60)) * (rng.random((60, 60)) < 0.05), 1)
    couplings[0, 1:] = 1
    couplings += couplings.T
    diagonal = 3 * np.abs(couplings).sum(axis=1)
    target = rng.normal(size=60)
    entries = [(i, j, couplings[i, j]) for i, j in zip(*np.nonzero(couplings))]
    return (
        create_dataframe(
            spark,
            "node int, diagonal double, target double",
            zip(range(60), diagonal, target),
        ),
        create_dataframe(spark, "node int, other int, coefficient double", entries),
        np.linalg.solve(couplings + np.diag(diagonal), target),
    )


def test_solver_matches_dense_solution_without_broadcasts(big_spark):
    equations_df, couplings_df, expected = make_linear_system(big_spark)
    rows = solve_symmetric(equations_df, couplings_df).orderBy("node").collect()
    assert [row.solution for row in rows] == pytest.approx(expected, abs=1e-8)


def test_solver_raises_when_not_converged(spark):
    equations_df, couplings_df, _ = make_linear_system(spark)
    with pytest.raises(ConvergenceError):
        solve_symmetric(equations_df, couplings_df, max_passes=2)


def test_word_graph_rank_matches_pagerank_fixed_point(spark, sample_dir):
    edge_counts = Counter()
    for line in with_words(sample_dir, "book_lines", "line_text"):
        for a, b in pairwise(line["words"]):
            if a != b:
                edge_counts.update([(a, b), (b, a)])
    words, edges = np.unique(list(edge_counts), return_inverse=True)
    weights = np.array(list(edge_counts.values()))
    strength = np.bincount(edges[:, 0], weights)
    scores = np.ones(len(words))
    for _ in range(250):
        scores = 0.15 + 0.85 * np.bincount(
            edges[:, 0], weights * (scores / strength)[edges[:, 1]]
        )

    rows = sorted(word_graph_rank(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == list(zip(words, strength))
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-7)


def test_adjusted_ratings_match_ridge_regression(spark, awkward_dir):
    rows = [
        (row["asin"], row["reviewer_id"], row["overall"])
        for row in read_rows(awkward_dir, "reviews")
    ]
    asins, reviewer_ids, ratings = zip(
        *(row for row in rows if None not in row and 1 <= row[2] <= 5)
    )
    products, product_idx = np.unique(asins, return_inverse=True)
    reviewers, reviewer_idx = np.unique(reviewer_ids, return_inverse=True)
    design = np.hstack(
        [np.eye(len(products))[product_idx], np.eye(len(reviewers))[reviewer_idx]]
    )
    mean = np.mean(ratings)
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (np.array(ratings) - mean))
    rating_counts = np.bincount(product_idx)

    actual = sorted(bias_adjusted_ratings(spark, awkward_dir).collect())
    assert [row[:2] for row in actual] == list(zip(products, rating_counts))
    assert [row.avg for row in actual] == pytest.approx(
        np.bincount(product_idx, ratings) / rating_counts
    )
    assert [row.adjusted for row in actual] == pytest.approx(
        mean + biases[: len(rating_counts)], rel=1e-8
    )


def test_approx_similar_products_finds_all_pairs(spark, sample_dir):
    reviews = [row for row in with_words(sample_dir) if row["asin"] is not None]
    review_counts = Counter(row["asin"] for row in reviews)
    term_freqs = defaultdict(Counter)
    for row in reviews:
        if review_counts[row["asin"]] >= 100:
            term_freqs[row["asin"]].update(row["words"])
    doc_freqs = Counter(word for words in term_freqs.values() for word in words)
    vectors = {
        asin: {
            word: n * math.log(len(term_freqs) / doc_freqs[word])
            for word, n in words.items()
        }
        for asin, words in term_freqs.items()
    }
    rows = approx_similar_products(spark, sample_dir).collect()
    assert_all_pairs(rows, compute_exact_cosines(vectors, 0.3))


def test_similar_pairs_finds_pairs_and_cliques_despite_common_term(big_spark):
    rng = random.Random(8)
    vectors = {}
    for item in range(330):
        cluster = min(item // 3, 100)
        vectors[item] = {
            "common": 2.5,
            **{f"family {cluster} {i}": rng.uniform(0.8, 1.2) for i in range(18)},
            **{f"own {item} {i}": rng.uniform(0.8, 1.2) for i in range(50)},
        }
    rows = [
        (item, term, w)
        for item, weights in vectors.items()
        for term, w in weights.items()
    ]
    weights_df = create_dataframe(
        big_spark, "item int, term string, weight double", [*rows, (999, "common", 0.0)]
    )
    actual = similarity.similar_pairs(weights_df, 0.3).collect()
    assert_all_pairs(actual, compute_exact_cosines(vectors, 0.3))


@pytest.mark.parametrize("partners", [100, 1000, 4000])
def test_similar_pairs_finds_all_matches_sharing_one_frequent_term(spark, partners):
    rows, expected = [], []
    for hub in range(3):
        neighbours = range((hub + 1) * 10_000, (hub + 1) * 10_000 + partners)
        rows += [(item, f"shared {hub}", 0.304) for item in (hub, *neighbours)]
        rows += [(item, f"own {item}", math.sqrt(1 - 0.304**2)) for item in neighbours]
        expected += [(hub, item, 0.304) for item in neighbours]
    weights_df = create_dataframe(spark, "item int, term string, weight double", rows)
    assert_same_rows(similarity.similar_pairs(weights_df, 0.3).collect(), expected)


def test_spelling_variants_resolve_to_root_word(spark):
    counts = {
        "planets": 10_000,
        "planet": 1000,
        "plane": 100,
        "plant": 1000,
        "plans": 10,
        "clans": 1,
        "plan": 1,
        "lpanet": 1,
        "q" * 200_000: 1,
    }
    variants_df = variant_groups(
        create_dataframe(spark, "word string, count bigint", counts.items())
    )
    assert {
        row.word[:9]: tuple(row[2:])
        for row in variants_df.filter("length(word) < 9").collect()
    } == {
        "planets": (None, "planets", 11_100),
        "planet": ("planets", "planets", 11_100),
        "plane": ("planet", "planets", 11_100),
        "plant": (None, "plant", 1011),
        "plans": ("plant", "plant", 1011),
        "clans": ("plans", "plant", 1011),
        "plan": (None, "plan", 1),
        "lpanet": (None, "lpanet", 1),
    }


def test_long_words_match_across_pattern_hashing_length_threshold(spark):
    counts = [("a" * length, 10 ** (3 - abs(length - 32))) for length in range(29, 36)]
    variants_df = variant_groups(
        create_dataframe(spark, "word string, count bigint", counts)
    )
    lengths = variants_df.selectExpr("length(word)", "length(parent)").collect()
    assert dict(lengths) == {29: 30, 30: 31, 31: 32, 32: None, 33: 32, 34: 33, 35: 34}
