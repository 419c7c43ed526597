"""Stop list maintenance: find unused entries and candidate stop words."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, try_divide

from starlex.analyses.rating_words import pivot_counts_by_rating
from starlex.defaults import RATINGS
from starlex.operators.ratings import with_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_distinct_words, explode_tokens


def stop_word_hits(
    stop_list: StopList, book_lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count each stop word's entries in the list and its occurrences in books and in reviews."""
    books = book_lines.select(
        lit(True).alias("in_book"), col("line_text").alias("text")
    )
    texts = books.union(reviews.select(lit(False), "review_text"))
    hits = (
        explode_tokens(texts, "text", ["in_book"])
        .groupBy("word")
        .agg(
            count_if("in_book").alias("book_hits"),
            count_if(~col("in_book")).alias("review_hits"),
        )
    )
    entry_counts = stop_list.words.groupBy("word").agg(count("*").alias("listed"))
    return entry_counts.join(stop_list.keep(hits), "word", "left").fillna(0)


def stop_word_candidates(
    reviews: DataFrame,
    stop_list: StopList,
    min_share: float = 0.01,
    max_ratio: float = 2.0,
) -> DataFrame:
    """Find words whose document frequency is high and similar across all ratings in the data."""
    rated = with_rating(reviews)
    review_counts = dict(rated.groupBy("rating").count().collect())
    shares = [try_divide(f"count_{r}", lit(review_counts.get(r, 0))) for r in RATINGS]
    return (
        pivot_counts_by_rating(
            explode_distinct_words(rated, "review_text", stop_list, ["rating"])
        )
        .select(
            "word",
            least(*shares).alias("min_share"),
            greatest(*shares).alias("max_share"),
        )
        .filter(col("min_share") >= min_share)
        .filter(col("max_share") <= max_ratio * col("min_share"))
    )
