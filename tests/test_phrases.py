"""Test task sizing for phrase counting."""

from starlex.analyses.rating_words import top_phrases
from starlex.operators.stop_list import StopList
from starlex.session import HOT_KEY_ROWS
from starlex.sources.schemas import REVIEWS
from tests.support import create_dataframe, made_up_word, new_session
from tests.usage import usage_of


def test_skewed_phrase_counts_are_exact_and_respect_task_row_limit(spark):
    spark = new_session(
        spark, {"spark.starlex.taskRows": "1500", HOT_KEY_ROWS.key: "500"}
    )
    rare_words = (map(made_up_word, range(n, 20_000, 1000)) for n in range(1000))
    texts = (" ".join(["very good", *words]) for words in rare_words)
    reviews_df = create_dataframe(
        spark, REVIEWS, [(n, "P", 5.0, text) for n, text in enumerate(texts)]
    )
    with usage_of(spark) as usage:
        actual = top_phrases(reviews_df, StopList.of(spark, []), 1).collect()
    assert sorted(actual) == [
        (5, 2, 1, "very good", 1000),
        (5, 3, 1, "good wa wbaaa", 1),
    ]
    assert usage.rows_per_task <= 1500
