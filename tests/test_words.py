"""Tests for stop word removal, word counts and top-N ranking against hand-checked results."""

import pytest

from starlex.analyses.rating_words import counts_by_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import count_words, top_words, with_word_arrays
from tests.support import create_dataframe

SCHEMA = "review_id bigint, review_text string, overall double"
REVIEWS = [
    (1, "The cat, the CAT!", 5.0),
    (2, "Don't stop; we'll do well", 1.0),
    (3, "Blu-ray PS3 80's", 5.0),
    (4, "  dog  cat ", 5.0),
    (5, "red\tfox\nden", 1.0),
    (6, "Café İstanbul 5\N{KELVIN SIGN}", 2.0),
    (7, "cat &amp; dog", 4.5),
    (8, "123 ...", 3.0),
    (9, "", 4.0),
    (10, None, 5.0),
    (11, "dog", None),
]


@pytest.fixture
def reviews(either_spark):
    return create_dataframe(either_spark, SCHEMA, REVIEWS)


@pytest.fixture
def english(either_spark):
    return StopList.english(either_spark)


def test_english_stop_list_has_normalized_contractions(spark):
    words = [row.word for row in StopList.english(spark).words.collect()]
    assert len(words) == len(set(words)) == 172
    assert {"the", "dont", "well", "shell"} <= set(words)
    assert not {"just", "will", "don't", "s"} & set(words)


def test_top_words_breaks_ties_alphabetically(reviews, english):
    top_words_df = top_words(count_words(reviews, "review_text", english), 4)
    assert sorted(top_words_df.collect()) == [
        (1, "cat", 4),
        (2, "dog", 3),
        (3, "amp", 1),
        (4, "bluray", 1),
    ]


def test_top_words_are_ranked_per_exact_rating(reviews, english):
    top_rows = sorted(
        top_words(counts_by_rating(reviews, english), 3, ["rating"]).collect()
    )
    assert top_rows == [
        (1, 1, "redfoxden", 1),
        (1, 2, "stop", 1),
        (2, 1, "caf", 1),
        (2, 2, "stanbul", 1),
        (5, 1, "cat", 3),
        (5, 2, "bluray", 1),
        (5, 3, "dog", 1),
    ]


def test_stop_words_are_trimmed_but_not_normalized(either_spark, reviews):
    stop_list = StopList.of(
        either_spark, [" the\r\r", "the", "Cat", "don't", "", "do well", "do"]
    )
    tokenized_df = with_word_arrays(reviews, "review_text", stop_list, ["review_id"])
    words_by_review = dict(tokenized_df.select("review_id", "words").collect())
    assert words_by_review[1] == ["cat", "cat"]
    assert words_by_review[2] == ["dont", "stop", "well", "well"]
    assert words_by_review[9] == words_by_review[10] == []


def test_empty_stop_list_removes_no_words(either_spark, reviews):
    counts_df = count_words(reviews, "review_text", StopList.of(either_spark, []))
    assert dict(counts_df.collect())["the"] == 2
