"""Compare review word usage across star ratings. Reviews without a star rating are ignored."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    size,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starlex.defaults import DISPLEASED_RATINGS, RATING_TOP_WORDS, RATINGS
from starlex.functions.text import sliding_windows, tokens
from starlex.operators.joins import HotKeySplit
from starlex.operators.ranking import top_k
from starlex.operators.ratings import with_rating
from starlex.operators.sizing import estimate_num_partitions
from starlex.operators.stop_list import StopList
from starlex.operators.words import (
    count_words,
    explode_distinct_words,
    explode_words,
    top_words,
    with_word_arrays,
)
from starlex.scratch import materialize_with_metrics
from starlex.session import HOT_KEY_ROWS

# Expected number of sampled rows for a phrase at the hot-key threshold. Sets the sample fraction.
_SAMPLED_HOT_ROWS = 1000


def counts_by_rating(reviews: DataFrame, stop_list: StopList) -> DataFrame:
    """Count words per rating, returning ``(rating, word, count)``."""
    return count_words(with_rating(reviews), "review_text", stop_list, ["rating"])


def pivot_counts_by_rating(words: DataFrame) -> DataFrame:
    """Pivot ``(rating, word)`` rows to ``(word, count_1, ..., count_5, total)`` in one shuffle."""
    rating_counts = (count_if(col("rating") == r).alias(f"count_{r}") for r in RATINGS)
    return words.groupBy("word").agg(*rating_counts, F.count("*").alias("total"))


def word_rating_table(reviews: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one row per word, with a count column for each rating and a total."""
    return pivot_counts_by_rating(
        explode_words(with_rating(reviews), "review_text", stop_list, ["rating"])
    )


def distinctive_words(
    reviews: DataFrame,
    stop_list: StopList,
    k: int = RATING_TOP_WORDS,
    min_count: int = 10,
) -> DataFrame:
    """Return the ``k`` words most overrepresented in each rating relative to the other four.

    ``lift`` is the word's frequency in the rating divided by its add-one smoothed frequency in
    the other ratings.
    """
    count_cols = [*(f"count_{r}" for r in RATINGS), "total"]
    word_counts, totals = materialize_with_metrics(
        word_rating_table(reviews, stop_list),
        **{c: zeroifnull(F.sum(c)) for c in count_cols},
    )

    def build_rating_stats(rating: int) -> Column:
        count = col(f"count_{rating}")
        rating_total = totals[f"count_{rating}"]
        other_count = col("total") - count
        other_total = totals["total"] - rating_total
        lift = try_divide(count, lit(rating_total)) / (
            (other_count + 1) / (other_total + 1)
        )
        return struct(
            lit(rating).alias("rating"),
            count.alias("count"),
            other_count.alias("other_count"),
            lift.alias("lift"),
        )

    words = word_counts.select("word", inline(array(*map(build_rating_stats, RATINGS))))
    odds = col("count") / (col("other_count") + 1)
    ranked = top_k(
        words.filter(col("count") >= min_count), k, [odds.desc(), "word"], ["rating"]
    )
    return ranked.select("rating", "pos", "word", "count", "other_count", "lift")


def top_list_overlap(
    reviews: DataFrame, stop_list: StopList, k: int = RATING_TOP_WORDS
) -> DataFrame:
    """Compute the overlap and mean rank shift of the top ``k`` words for each pair of ratings."""
    ranks = (
        top_words(counts_by_rating(reviews, stop_list), k, ["rating"])
        .groupBy("word")
        .pivot("rating", list(RATINGS))
        .max("pos")
        .toDF("word", *(f"pos_{rating}" for rating in RATINGS))
    )

    def build_overlap_stats(a: int, b: int) -> Column:
        rank_shift = F.abs(col(f"pos_{a}") - col(f"pos_{b}"))
        union_size = F.count(coalesce(f"pos_{a}", f"pos_{b}"))
        return struct(
            lit(a).alias("rating_a"),
            lit(b).alias("rating_b"),
            F.count(rank_shift).alias("shared"),
            try_divide(F.count(rank_shift), union_size).alias("jaccard"),
            avg(rank_shift).alias("mean_shift"),
        )

    overlap_stats = array(
        *(build_overlap_stats(a, b) for a, b in combinations(RATINGS, 2))
    )
    return ranks.agg(overlap_stats.alias("agreements")).select(inline("agreements"))


def top_phrases(
    reviews: DataFrame, stop_list: StopList, k: int = RATING_TOP_WORDS
) -> DataFrame:
    """Return the most frequent bigrams and trigrams for each rating.

    A phrase neither starts nor ends with a stop word, but may have one in the middle.

    Most phrases are rare, so map-side aggregation would hold nearly a whole input split in memory.
    They are repartitioned into bounded-size partitions first, and only hot keys are aggregated
    map-side. A sample determines the hot keys and partition count; the counts cover all reviews.
    """
    spark = reviews.sparkSession
    keys = ["rating", "n", "phrase"]
    fraction = min(1.0, _SAMPLED_HOT_ROWS / max(1, HOT_KEY_ROWS.get(spark)))
    sampled = _extract_phrases(reviews.sample(fraction, seed=0), stop_list)
    sampled, metrics = materialize_with_metrics(sampled, uses=F.count("*"))
    sampled = sampled.repartition(
        estimate_num_partitions(spark, metrics["uses"]), *keys
    )
    estimated_counts = sampled.groupBy(*keys).agg(F.count("*") / fraction)
    split = HotKeySplit.of(_extract_phrases(reviews, stop_list), keys, estimated_counts)
    cold_rows = split.cold_rows.repartition(
        estimate_num_partitions(spark, metrics["uses"] / fraction), *keys
    )
    counts = cold_rows.groupBy(*keys).count()
    if split.hot_rows is not None:
        counts = counts.union(split.hot_rows.groupBy(*keys).count())
    ranked = top_k(counts, k, [desc("count"), "phrase"], ["rating", "n"])
    return ranked.select("rating", "n", "pos", "phrase", "count")


def _extract_phrases(reviews: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one ``(rating, n, phrase)`` row per phrase occurrence."""
    token_windows = (
        with_rating(reviews)
        .select("rating", tokens("review_text").alias("tokens"))
        .select("rating", inline(sliding_windows("tokens", "first", "second", "third")))
    )
    null_token = lit(None).cast("string")
    ngram_tails = stack(lit(2), lit(2), null_token, "second", lit(3), "second", "third")
    phrases = (
        stop_list.drop(token_windows, "first")
        .select("rating", "first", ngram_tails.alias("n", "middle", "last"))
        .filter(col("last").isNotNull())
    )
    phrase = concat_ws(" ", "first", "middle", "last").alias("phrase")
    return stop_list.drop(phrases, "last").select("rating", "n", phrase)


def sentiment_lexicon(
    reviews: DataFrame, stop_list: StopList, min_reviews: int = 20
) -> DataFrame:
    """Compute the rating mean and standard deviation per word, counting each review once."""
    is_low_rating = col("rating").isin(*DISPLEASED_RATINGS)
    return (
        explode_distinct_words(
            with_rating(reviews), "review_text", stop_list, ["rating"]
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("num"),
            avg("rating").alias("avg"),
            stddev_pop("rating").alias("spread"),
            avg(is_low_rating.cast("int")).alias("low_share"),
        )
        .filter(col("num") >= min_reviews)
    )


def review_lengths(reviews: DataFrame, stop_list: StopList) -> DataFrame:
    """Compute review length statistics, in words, for each rating.

    The quantiles are exact. They are computed from a histogram, which has one row per distinct
    length regardless of the number of reviews.
    """
    histogram = (
        with_word_arrays(with_rating(reviews), "review_text", stop_list, ["review_id"])
        .groupBy("rating", size("words").alias("length"))
        .count()
    )
    rating_window = Window.partitionBy("rating")
    cumulative = histogram.withColumns(
        {
            "at_most": F.sum("count").over(rating_window.orderBy("length")),
            "all": F.sum("count").over(rating_window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(col("at_most") * 100 >= col("all") * percent, col("length")))

    total_words = F.sum(col("length") * col("count"))
    return cumulative.groupBy("rating").agg(
        F.sum("count").alias("num"),
        F.sum(when(col("length") == 0, col("count")).otherwise(0)).alias("wordless"),
        total_words.alias("total_words"),
        (total_words / F.sum("count")).alias("mean_words"),
        quantile(50).alias("median_words"),
        quantile(90).alias("p90_words"),
        F.max("length").alias("max_words"),
    )
