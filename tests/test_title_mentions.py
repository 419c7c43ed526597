"""Test title word mentions in reviews when the catalog is too large to broadcast."""

from starlex.plans.review_words.queries import sql_title_mentions
from tests.support import (
    assert_same_tables,
    made_up_word,
    run_duckdb_query,
    write_tables,
)
from tests.usage import usage_of


def test_reviews_are_not_exploded_before_shuffle(big_spark, tmp_path):
    texts = [
        " ".join(map(made_up_word, range(n % 70, n % 70 + 50))) for n in range(1000)
    ]
    reviews = [
        (n, f"P{min(n % 40, 9)}", 1.0 + n % 5, text) for n, text in enumerate(texts)
    ]
    products = [(n, f"P{n % 10}", made_up_word(2 * n)) for n in range(15)]
    data_dir = write_tables(tmp_path, reviews=reviews, products=products)
    with usage_of(big_spark) as usage:
        actual = sql_title_mentions(big_spark, data_dir).toArrow()
    assert_same_tables(actual, run_duckdb_query(sql_title_mentions, data_dir))
    assert usage.shuffled_rows < 2 * len(reviews)
