"""Test invariants between results that must hold for any input."""

import pytest

from starlex.functions.text import ascii_lower, clean_text
from starlex.operators.catalog import (
    candidates,
    category_winners,
    matching_best_ratings,
)
from starlex.operators.words import count_words, top_words
from starlex.sources.tables import Tables


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def collect_top_words(tables, reviews_df, text_col, k):
    return sorted(
        top_words(count_words(reviews_df, text_col, tables.stop_list()), k).collect()
    )


def test_top_words_for_smaller_k_are_prefix_of_larger_k(tables):
    top_200 = collect_top_words(tables, tables.reviews(), "review_text", 200)
    assert (
        collect_top_words(tables, tables.reviews(), "review_text", 199) == top_200[:-1]
    )


@pytest.mark.parametrize("prepare", [ascii_lower, clean_text])
def test_top_words_are_invariant_to_case_precleaning_and_partitioning(tables, prepare):
    expected = collect_top_words(tables, tables.reviews(), "review_text", 200)
    repartitioned_df = tables.reviews().repartition(7)
    assert (
        collect_top_words(tables, repartitioned_df, prepare("review_text"), 200)
        == expected
    )


def test_legacy_report_is_superset_of_category_winners(tables):
    candidates_df = candidates(tables.reviews(), tables.products())
    winners_df = category_winners(candidates_df)
    legacy_df = matching_best_ratings(candidates_df)
    assert set() < set(winners_df.collect()) < set(legacy_df.collect())
