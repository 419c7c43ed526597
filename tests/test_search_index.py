"""Test the review search index: edge-case results, scan volume and task size."""

import math

from starlex.jobs.review_search import SearchIndex
from starlex.operators.stop_list import StopList
from starlex.sources.schemas import REVIEWS
from tests.support import assert_same_rows, create_dataframe, made_up_word, new_session
from tests.usage import usage_of


def test_build_and_search_respect_task_row_limit(spark, tmp_path):
    spark = new_session(spark, {"spark.starlex.taskRows": "1500"})
    texts = [
        " ".join(made_up_word((n + i) % 50) for i in range(30)) for n in range(1000)
    ]
    texts[7] += " " + texts[7]
    reviews_df = create_dataframe(
        spark, REVIEWS, [(n, "P", 5.0, text) for n, text in enumerate(texts)]
    )
    queries_df = create_dataframe(
        spark, "id int, text string", [(n, texts[7]) for n in range(3)]
    )
    with usage_of(spark) as usage:
        index = SearchIndex(spark, str(tmp_path / "index")).build(
            reviews_df, StopList.of(spark, [])
        )
        actual = index.search(queries_df, "id", "text", 2).drop("score").collect()
    assert sorted(actual) == [(n, *hit) for n in range(3) for hit in [(1, 7), (2, 57)]]
    assert usage.rows_per_task <= 1500


def generate_reviews(spark, num_reviews):
    """Generate synthetic reviews, each with 50 words from a 1,000-word vocabulary."""
    texts = (
        " ".join(made_up_word((n + 7 * i) % 1000) for i in range(50))
        for n in range(num_reviews)
    )
    return create_dataframe(
        spark, REVIEWS, [(n, "P", 5.0, text) for n, text in enumerate(texts)]
    )


def test_build_does_not_rescan_postings(spark, tmp_path):
    with usage_of(spark) as usage:
        SearchIndex(spark, str(tmp_path)).build(
            generate_reviews(spark, 200), StopList.of(spark, [])
        )
    assert usage.scanned_rows < 4 * 200


def test_search_scans_index_once(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.build(generate_reviews(spark, 200), StopList.of(spark, []))
    queries_df = create_dataframe(
        spark, "id int, text string", [(1, " ".join(map(made_up_word, range(1000))))]
    )
    with usage_of(spark) as usage:
        assert len(index.search(queries_df, "id", "text").collect()) == 10
    assert usage.scanned_rows < 1.5 * 200 * 50


def test_search_for_many_terms_skips_non_matching_parquet_pages(spark, tmp_path):
    spark = new_session(spark, {"parquet.page.row.count.limit": "100"})
    index = SearchIndex(spark, str(tmp_path))
    index.build(generate_reviews(spark, 1000), StopList.of(spark, []))
    queries = [(n, made_up_word(n)) for n in range(0, 1000, 25)]
    original_conf = spark.conf.getAll
    with usage_of(spark) as usage:
        actual = index.search(
            create_dataframe(spark, "id int, text string", queries), "id", "text", 99
        ).collect()
    expected = [(n, (n - 7 * i) % 1000) for n, _ in queries for i in range(50)]
    assert_same_rows([(row.id, row.review_id) for row in actual], expected)
    assert usage.scanned_rows < 1000 * 50 / 4
    assert spark.conf.getAll == original_conf


def test_scoring_ignores_tokenless_reviews_and_counts_duplicates(spark, tmp_path):
    texts = [
        (1, "a a b"),
        (2, "b"),
        (2, "b"),
        (3, None),
        (4, ""),
        (5, "the 12"),
        (None, "c b the"),
    ]
    reviews_df = create_dataframe(
        spark, REVIEWS, [(n, None, None, text) for n, text in texts]
    )
    index = SearchIndex(spark, str(tmp_path)).build(
        reviews_df, StopList.of(spark, ["the"])
    )
    queries = [(1, "A a b"), (2, None), (3, "the unknown"), (None, "a")]

    def compute_bm25(term_freq, doc_length, doc_freq):
        return (
            math.log(5 / (doc_freq + 0.5))
            * 2.2
            * term_freq
            / (term_freq + 0.3 + 0.9 * doc_length / 1.75)
        )

    assert_same_rows(
        index.search(
            create_dataframe(spark, "id int, text string", queries), "id", "text"
        ).collect(),
        [
            (1, 1, 1, compute_bm25(2, 3, 1) + compute_bm25(1, 3, 4)),
            (1, 2, 2, 2 * compute_bm25(1, 1, 4)),
            (1, 3, None, compute_bm25(1, 2, 4)),
            (None, 1, 1, compute_bm25(2, 3, 1)),
        ],
    )
