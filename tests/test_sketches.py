"""Test sketch error bounds against exact counts."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import fmean

import numpy as np
import pytest

from starlex.analyses.sketches import CountMin
from starlex.plans.approximate import queries
from tests.support import (
    create_dataframe,
    made_up_word,
    read_rows,
    with_words,
    write_tables,
)


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write reviews whose vocabulary size is several times the sketch capacity."""
    rng = np.random.default_rng(9)

    def generate_text(num_words):
        return " ".join(map(made_up_word, rng.zipf(1.08, num_words)))

    reviews = [
        (
            i,
            "A",
            5.0 if i % 9 else 2.0,
            generate_text(250),
            1,
            datetime(2021 + i % 2, 1, 1, tzinfo=UTC),
        )
        for i in range(2000)
    ]
    lines = [("book", i, generate_text(50)) for i in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("wordy"), reviews=reviews, book_lines=lines
    )


@pytest.fixture(params=["wordy_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_rated_reviews(folder):
    return [row for row in with_words(folder) if row["overall"] in (1, 2, 3, 4, 5)]


def test_approx_top_words_finds_all_heavy_hitters_within_error_bound(spark, folder):
    counts = defaultdict(Counter)
    for row in read_rated_reviews(folder):
        counts[row["overall"]].update(row["words"])
    rows = queries.approx_top_words(spark, folder).collect()
    for rating, word, estimate, total in rows:
        assert total == counts[rating].total()
        assert counts[rating][word] >= total / 2000
        assert abs(estimate - counts[rating][word]) <= total / 10_000
    for rating, word_counts in counts.items():
        threshold = word_counts.total() / 1000
        heavy_hitters = {
            word for word, count in word_counts.items() if count >= threshold
        }
        assert heavy_hitters <= {row.word for row in rows if row.rating == rating}


def test_vocabulary_sizes_are_within_five_percent(spark, folder):
    words = defaultdict(list)
    for row in read_rated_reviews(folder):
        if row["reviewed_at"] and row["words"]:
            for rating in (0, row["overall"]):
                for year in (0, row["reviewed_at"].year):
                    words[rating, year] += row["words"]
    rows = queries.approx_vocabulary_size(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(words)
    for rating, year, total, estimate in rows:
        assert total == len(words[rating, year])
        assert estimate == pytest.approx(len(set(words[rating, year])), rel=0.05, abs=2)


def test_approx_word_lookup_never_underestimates_and_rarely_exceeds_error_bound(
    spark, folder
):
    exact_counts = Counter(word for row in with_words(folder) for word in row["words"])
    lines = with_words(folder, "book_lines", "line_text")
    rows = queries.approx_word_lookup(spark, folder).collect()
    assert dict(row[:2] for row in rows) == Counter(
        word for row in lines for word in row["words"]
    )
    errors = np.array([row.estimate - exact_counts[row.word] for row in rows])
    assert errors.min() >= 0
    assert np.mean(errors <= exact_counts.total() / 10_000) >= 0.99


@pytest.mark.parametrize("words", [0, 1000])
def test_count_min_sketch_has_fixed_size(spark, words):
    words_df = create_dataframe(
        spark, "word string", [(made_up_word(i),) for i in range(words)]
    )
    assert CountMin(depth=3, width=16).summarize(words_df).count() == 48


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_category_quantiles_are_within_one_percent_rank_error(request, spark, data):
    folder = request.getfixturevalue(data)
    ratings_by_asin = defaultdict(list)
    stats_by_category = defaultdict(dict)
    for row in read_rows(folder, "reviews"):
        ratings_by_asin[row["asin"]].append(row["overall"])
    for row in read_rows(folder, "products"):
        ratings = ratings_by_asin[row["asin"]] if row["asin"] is not None else []
        valid_ratings = [
            value for value in ratings if value is not None and math.isfinite(value)
        ]
        for category in set(row["categories"] or []) - {None} if valid_ratings else ():
            stats_by_category[category][row["asin"]] = (
                len(ratings),
                fmean(valid_ratings),
            )

    rows = queries.approx_category_quantiles(spark, folder).collect()
    assert Counter(row.category for row in rows) == dict.fromkeys(stats_by_category, 4)
    for category, percentile, num_products, *quantiles in rows:
        assert num_products == len(stats_by_category[category])
        for quantile, values in zip(
            quantiles, np.array(list(stats_by_category[category].values())).T
        ):
            assert quantile in values
            assert 100 * np.mean(values < quantile) <= percentile + 1
            assert 100 * np.mean(values <= quantile) >= percentile - 1
