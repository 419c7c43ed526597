"""Word co-occurrence and month-over-month word trends in reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, lag, when

from starlex.functions.calendar import utc_month
from starlex.functions.text import tokens
from starlex.operators.gram import gram_matrix
from starlex.operators.ranking import top_k
from starlex.operators.stop_list import StopList
from starlex.operators.words import count_words, vocabulary
from starlex.scratch import materialize


def cooccurrence(reviews: DataFrame, stop_list: StopList, k: int = 500) -> DataFrame:
    """Count the reviews containing each pair of the top ``k`` words, and compute the pair's lift.

    The counts come from the Gram matrix of the reviews' word sets, which avoids exploding a long
    review into one row per word pair.
    """
    vocab = sorted(vocabulary(count_words(reviews, "review_text", stop_list), k))
    word_sets = reviews.select(tokens("review_text").alias("terms"))
    pair_counts = materialize(gram_matrix(word_sets, vocab)).toDF(
        "word_a", "word_b", "together"
    )
    doc_freqs = pair_counts.filter("word_a = word_b").select("word_a", "together")
    lift = col("together") * reviews.count() / (col("using_a") * col("using_b"))
    return (
        pair_counts.filter("word_a < word_b")
        .join(broadcast(doc_freqs.toDF("word_a", "using_a")), "word_a")
        .join(broadcast(doc_freqs.toDF("word_b", "using_b")), "word_b")
        .select("word_a", "word_b", col("together").cast("bigint"), lift.alias("lift"))
    )


def trending_words(
    reviews: DataFrame, stop_list: StopList, k: int = 20, min_count: int = 5
) -> DataFrame:
    """Return the ``k`` fastest-growing words for each UTC month whose previous month has data.

    ``growth`` is the word's frequency in the month divided by its add-one smoothed frequency in
    the previous month.
    """
    dated = reviews.filter("reviewed_at IS NOT NULL").withColumn(
        "month", utc_month("reviewed_at")
    )
    counts = materialize(count_words(dated, "review_text", stop_list, ["month"]))

    def with_previous_month(
        df: DataFrame, column: str, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("month")
        is_consecutive = lag("month").over(window) == add_months("month", -1)
        prev_value = when(is_consecutive, lag(column).over(window)).otherwise(0)
        return df.withColumn(f"prev_{column}", prev_value)

    totals = with_previous_month(
        counts.groupBy("month").agg(F.sum("count").alias("total")), "total"
    )
    words = with_previous_month(counts, "count", "word").filter(
        col("count") >= min_count
    )
    smoothed_prev_count = col("prev_count") + 1
    growth = (col("count") / col("total")) / (smoothed_prev_count / col("prev_total"))
    return (
        top_k(
            words, k, [(col("count") / smoothed_prev_count).desc(), "word"], ["month"]
        )
        .join(totals.filter("prev_total > 0"), "month")
        .select("month", "pos", "word", "count", "prev_count", growth.alias("growth"))
    )
