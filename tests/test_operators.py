"""Test join, ranking and sequence operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import desc, get, size

from starlex.operators.gram import gram_matrix
from starlex.operators.joins import (
    HotKeySplit,
    lookup,
    materialize_and_measure,
    tiled_join,
)
from starlex.operators.ranking import (
    best_with_ties,
    number_rows,
    top_k,
    top_k_with_ties,
)
from starlex.operators.sequences import (
    with_previous_non_null,
    split_into_passages,
    with_prefix_sum,
)
from starlex.session import BROADCAST_BYTES
from tests.support import assert_same_rows, create_dataframe, new_session

_rng = random.Random(3)
SCORED_ROWS = [(_rng.choice("aaab"), _rng.randrange(40), i) for i in range(3000)]
SKEWED_KEY_ROWS = [
    (_rng.choice(["hot", "hot", "lost", None, f"k{i % 90}"]), i) for i in range(600)
]
LINES = [
    (
        name,
        line_no,
        [f"{name}{line_no}t{i}" for i in range(_rng.choice([0, 0, 1, 2, 19]))],
    )
    for name in "ab"
    for line_no in sorted(_rng.sample(range(-20, 400), 150))
]


def get_ranked_rows(group):
    return sorted(
        (row for row in SCORED_ROWS if row[0] == group),
        key=lambda row: (-row[1], row[2]),
    )


@pytest.fixture
def scored(big_spark):
    return create_dataframe(big_spark, "team string, score int, id int", SCORED_ROWS)


@pytest.fixture
def lines(big_spark):
    return create_dataframe(
        big_spark, "file_name string, line_no bigint, tokens array<string>", LINES
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(either_spark, how):
    skewed_df = create_dataframe(either_spark, "key string, id int", SKEWED_KEY_ROWS)
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((f"k{i}", i) for i in range(0, 120, 2)),
    ]
    lookup_df = create_dataframe(either_spark, "key string, value int", lookup_rows)
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup(skewed_df, lookup_df, "key", how=how).collect(), expected)


def test_hot_key_split_isolates_skewed_keys(big_spark):
    split = HotKeySplit.of(
        create_dataframe(big_spark, "key string, id int", SKEWED_KEY_ROWS), ["key"]
    )
    assert {row.key for row in split.hot_rows.collect()} == {"hot", "lost", None}
    assert max(Counter(row.key for row in split.cold_rows.collect()).values()) < 10


def test_broadcast_size_check_accounts_for_wide_values(spark):
    session = new_session(spark, {BROADCAST_BYTES.key: "1000"})
    assert materialize_and_measure(
        create_dataframe(session, "labels array<string>", [(["x"],), (None,)])
    )[1]
    assert not materialize_and_measure(
        create_dataframe(session, "labels array<string>", [(["x" * 2000],)])
    )[1]


def test_tiled_join_emits_each_match_once(spark):
    rows = [("big", 23, i) for i in range(23)] + [("small", 2, i) for i in range(2)]
    left_df = create_dataframe(spark, "key string, size int, a int", rows)
    joined_df = tiled_join(
        left_df, left_df.withColumnRenamed("a", "b"), "key", "size", "a", "b", side=5
    )
    expected = [
        (key, a, b)
        for key, _, a in rows
        for right_key, _, b in rows
        if key == right_key
    ]
    assert_same_rows(joined_df.select("key", "a", "b").collect(), expected)


@pytest.mark.parametrize("k", [1, 7, 1500])
def test_top_k_per_group(scored, k):
    expected = [
        (*row, pos)
        for group in "ab"
        for pos, row in enumerate(get_ranked_rows(group)[:k], 1)
    ]
    assert_same_rows(
        top_k(scored, k, [desc("score"), "id"], ["team"]).collect(), expected
    )


def test_best_with_ties_returns_all_tied_rows(scored):
    expected = [
        (*row, len(get_ranked_rows(g)))
        for g in "ab"
        for row in get_ranked_rows(g)
        if row[1] == 39
    ]
    best_df = best_with_ties(scored, "score", ["team"]).select(
        "team", "score", "id", "contenders"
    )
    assert_same_rows(best_df.collect(), expected)


def test_tied_rows_have_same_rank(scored):
    expected = []
    for group in "ab":
        scores = [row[1] for row in get_ranked_rows(group)]
        expected += [(*row, scores.index(row[1]) + 1) for row in get_ranked_rows(group)]
    ranked_df = top_k_with_ties(scored, 70, "score", ["team"]).select(
        "team", "score", "id", "place"
    )
    assert_same_rows(ranked_df.collect(), [row for row in expected if row[-1] <= 70])


def test_row_numbers_and_running_sums_span_range_partitions(scored):
    expected = []
    for group in "ab":
        running_sums = accumulate(row[1] for row in get_ranked_rows(group))
        expected += [
            (*row, pos, next(running_sums))
            for pos, row in enumerate(get_ranked_rows(group), 1)
        ]
    numbered_df = number_rows(
        scored, [desc("score"), "id"], ["team"], running=["score"]
    )
    assert_same_rows(numbered_df.collect(), expected)


def test_prefix_scans_span_blocks_and_reset_per_file(lines):
    expected = []
    for _, file_lines in groupby(LINES, key=lambda line: line[0]):
        token_count, first_token = 0, None
        for name, line_no, tokens in file_lines:
            expected.append((name, line_no, token_count, first_token))
            token_count = token_count + len(tokens)
            first_token = tokens[0] if tokens else first_token
    prefix_sum_df = with_prefix_sum(lines, size("tokens"), "count", bits=2)
    result_df = with_previous_non_null(prefix_sum_df, get("tokens", 0), "first", bits=2)
    assert_same_rows(result_df.drop("tokens").collect(), expected)


@pytest.mark.parametrize("length", [2, 16])
def test_each_token_is_assigned_to_one_passage_with_full_context(lines, length):
    def get_context_window(tokens, i):
        return tokens[max(0, i - 3) : i + 4]

    expected = []
    for name, file_lines in groupby(LINES, key=lambda line: line[0]):
        token_rows = [
            (line_no, token) for _, line_no, tokens in file_lines for token in tokens
        ]
        tokens = [token for _, token in token_rows]
        expected += [
            (name, i, token_rows[i][0], get_context_window(tokens, i))
            for i in range(len(tokens))
        ]
    actual = [
        (
            passage.file_name,
            passage.offset + i,
            passage.line_nos[i],
            get_context_window(passage.tokens, i),
        )
        for passage in split_into_passages(lines, margin=3, length=length).collect()
        for i in range(passage.own_from, min(passage.own_until, len(passage.tokens)))
    ]
    assert_same_rows(actual, expected)


def test_gram_matrix_aggregates_across_blocks_and_tasks(spark):
    rng = np.random.default_rng(4)
    terms = [f"t{i:03}" for i in range(700)]
    matrix = np.zeros((12_000, len(terms)))
    rows = []
    for dense_row in matrix:
        columns = rng.choice(30, rng.integers(4), replace=False)
        dense_row[columns] = rng.random(len(columns))
        rows.append(
            (["unlisted", *(terms[c] for c in columns)], [9.0, *dense_row[columns]])
        )
    gram = np.triu(matrix.T @ matrix)
    expected = [
        (terms[a], terms[b], float(gram[a, b])) for a, b in zip(*np.nonzero(gram))
    ]
    vectors_df = create_dataframe(
        spark, "terms array<string>, weights array<double>", rows
    )
    assert_same_rows(gram_matrix(vectors_df, terms).collect(), expected)
