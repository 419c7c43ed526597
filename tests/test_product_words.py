"""Test per-product word analyses: edge-case results, shuffle volume and task size."""

import math
import random
from collections import Counter, defaultdict

import pytest

from starlex.analyses.product_words import extract_keywords, typical_reviews
from starlex.operators.gathering import partition_texts_by_group
from starlex.operators.stop_list import StopList
from starlex.session import BROADCAST_BYTES, COMMON_WORDS, TASK_ROWS
from starlex.sources.schemas import REVIEWS
from tests.support import (
    assert_same_rows,
    create_dataframe,
    made_up_word,
    new_session,
    tokenize_text,
)
from tests.usage import usage_of

STOP_WORDS = ["the", "of"]
SENTIMENT_BY_RATING = {1: "complaint", 2: "complaint", 4: "praise", 5: "praise"}


def generate_reviews(words_per_review):
    """Generate synthetic reviews: four for each of 300 products, plus 300 for one hot key."""
    rng = random.Random(0)
    asins = [f"P{n % 300}" for n in range(1200)] + ["HOT"] * 300

    def generate_text():
        return " ".join(
            made_up_word(int(rng.paretovariate(0.3))) for _ in range(words_per_review)
        )

    return [
        (n, asin, rng.choice([1.0, 5.0, 5.0]), generate_text())
        for n, asin in enumerate(asins)
    ]


def generate_edge_case_reviews():
    """Generate reviews with nulls, tokenless text and duplicate IDs for hot and regular products."""
    rows = generate_reviews(6)
    for n, asin in [(2000, "HOT"), (2010, "P1"), (2020, None), (2030, "")]:
        rows += [
            (n, asin, 5.0, None),
            (n + 1, asin, 5.0, ""),
            (n + 2, asin, 1.0, "the 12  of"),
        ]
        rows += [(n + 3, asin, None, "wb wc"), (n + 4, asin, 4.5, "wb wb")]
        rows += [(n + 5, asin, 4.0, "wb wb wc"), (n + 5, asin, 4.0, "wb wb wc")]
        rows += [(n + 6, asin, 2.0, "wb Wd!"), (n + 6, asin, 5.0, "wc")]
    return [
        *rows,
        *((3000 + n, "SILENT", 5.0, None) for n in range(5)),
        (3010, "ONE", 5.0, "wb"),
    ]


def tokenize_without_stop_words(text):
    return [token for token in tokenize_text(text) if token not in STOP_WORDS]


def cosine(a, b):
    sq_norm_product = sum(n * n for n in a.values()) * sum(n * n for n in b.values())
    return (
        sum(n * b[word] for word, n in a.items()) / math.sqrt(sq_norm_product)
        if sq_norm_product
        else 0.0
    )


def expected_typical_reviews(rows, min_reviews):
    review_counts = Counter(row[1] for row in rows)
    vectors_by_group = defaultdict(lambda: defaultdict(Counter))
    for review_id, asin, overall, text in rows:
        if (
            asin is not None
            and review_counts[asin] >= min_reviews
            and overall in SENTIMENT_BY_RATING
            and tokenize_without_stop_words(text)
        ):
            vectors_by_group[asin, SENTIMENT_BY_RATING[overall]][review_id].update(
                tokenize_without_stop_words(text)
            )
    for group_key, vectors in vectors_by_group.items():
        group_total = sum(vectors.values(), Counter())
        scores = {
            review_id: cosine(vector, group_total - vector)
            for review_id, vector in vectors.items()
        }
        best_id = max(sorted(scores), key=scores.get)
        yield from (
            (*group_key, len(vectors), best_id, scores[best_id], r[3])
            for r in rows
            if r[0] == best_id
        )


def expected_keywords(rows, k):
    term_freqs = defaultdict(Counter)
    for _, asin, _, text in rows:
        if asin is not None and tokenize_without_stop_words(text):
            term_freqs[asin].update(tokenize_without_stop_words(text))
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    for asin, counts in term_freqs.items():
        scores = {
            word: n * math.log(len(term_freqs) / doc_freqs[word])
            for word, n in counts.items()
        }
        keywords = sorted(sorted(scores), key=scores.get, reverse=True)[:k]
        yield from (
            (asin, pos, word, counts[word], scores[word])
            for pos, word in enumerate(keywords, 1)
        )


def test_typical_reviews_match_reference_on_edge_cases(either_spark):
    rows = generate_edge_case_reviews()
    stop_list = StopList.of(either_spark, STOP_WORDS)
    result_df = typical_reviews(
        create_dataframe(either_spark, REVIEWS, rows), stop_list, 4
    )
    assert_same_rows(result_df.collect(), expected_typical_reviews(rows, 4))


def test_typical_reviews_respect_task_row_limit(spark):
    spark = new_session(spark, {TASK_ROWS.key: "6000"})
    rows = generate_reviews(40)
    with usage_of(spark) as usage:
        actual = typical_reviews(
            create_dataframe(spark, REVIEWS, rows), StopList.of(spark, []), 4
        ).collect()
    assert_same_rows(actual, expected_typical_reviews(rows, 4))
    assert usage.rows_per_task <= 6000
    assert usage.shuffled_rows < 40 * len(rows)


def test_partitioning_isolates_hot_key_and_preserves_all_rows(spark):
    rows = generate_edge_case_reviews()
    regular_df, hot_df, _ = partition_texts_by_group(
        create_dataframe(spark, REVIEWS, rows), "review_text", ["asin"]
    )
    asin_partitions = regular_df.selectExpr("asin", "spark_partition_id()").collect()
    regular_counts = Counter(row[1] for row in rows if row[1] != "HOT")
    assert Counter(asin for asin, _ in asin_partitions) == regular_counts and len(
        set(asin_partitions)
    ) == len(regular_counts)
    assert [row.asin for row in hot_df.collect()] == ["HOT"] * (
        len(rows) - regular_counts.total()
    )


@pytest.mark.parametrize("common_words", [0, 200, COMMON_WORDS.default])
def test_keywords_match_reference_on_edge_cases(spark, common_words):
    spark = new_session(spark, {COMMON_WORDS.key: str(common_words)})
    rows = generate_edge_case_reviews()
    result_df = extract_keywords(
        create_dataframe(spark, REVIEWS, rows), StopList.of(spark, STOP_WORDS)
    )
    assert_same_rows(result_df.collect(), expected_keywords(rows, 10))


def test_keywords_limit_shuffle_when_vocabulary_is_too_large_to_broadcast(spark):
    spark = new_session(
        spark, {BROADCAST_BYTES.key: "30000", COMMON_WORDS.key: "10000"}
    )
    rng = random.Random(0)
    common_words = [made_up_word(n) for n in range(500)]
    rows = [
        (
            n,
            f"P{n % 300}",
            5.0,
            " ".join([*rng.sample(common_words, 60), made_up_word(500 + n)]),
        )
        for n in range(1200)
    ]
    with usage_of(spark) as usage:
        actual = extract_keywords(
            create_dataframe(spark, REVIEWS, rows), StopList.of(spark, [])
        ).collect()
    assert_same_rows(actual, expected_keywords(rows, 10))
    product_word_pairs = {
        (asin, word) for _, asin, _, text in rows for word in text.split()
    }
    assert usage.shuffled_rows < len(product_word_pairs) / 2
