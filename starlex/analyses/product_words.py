"""Word statistics for review text, by product and by category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starlex.analyses.contests import top_rated_products
from starlex.defaults import (
    CATEGORIES,
    DISPLEASED_RATINGS,
    MIN_REVIEWS,
    PLEASED_RATINGS,
    RATING_TOP_WORDS,
)
from starlex.operators.catalog import category_sets
from starlex.operators.gathering import partition_texts_by_group
from starlex.operators.joins import Measured, lookup, materialize_and_measure
from starlex.operators.parallelism import coalesce_splits
from starlex.operators.ranking import top_k
from starlex.operators.ratings import (
    reviews_of_qualified_products,
    products_with_min_reviews,
    with_rating,
)
from starlex.operators.similarity import similar_pairs
from starlex.operators.sizing import estimate_num_partitions
from starlex.operators.stop_list import StopList
from starlex.operators.words import count_words, explode_words, top_words
from starlex.scratch import materialize, materialize_with_metrics
from starlex.session import COMMON_WORDS

# A task holds each word in a partial and a final aggregate; review scoring adds a sort and a sum.
_ROWS_PER_WORD_COUNT = 2
_ROWS_PER_SCORED_WORD = 4
# Partitions share most of their words, so coalescing them before aggregating shrinks the shuffle.
_PARTITIONS_PER_VOCABULARY = 4


def top_words_per_category_rating(
    reviews: DataFrame,
    products: DataFrame,
    stop_list: StopList,
    categories: Sequence[str] = CATEGORIES,
    k: int = RATING_TOP_WORDS,
) -> DataFrame:
    """Return the top ``k`` words per category and rating, tokenizing each review only once."""
    categorized = lookup(
        with_rating(reviews), category_sets(products, categories), "asin"
    )
    counts = (
        explode_words(categorized, "review_text", stop_list, ["categories", "rating"])
        .select(explode("categories").alias("category"), "rating", "word")
        .groupBy("category", "rating", "word")
        .count()
    )
    return top_words(counts, k, ["category", "rating"])


def top_words_by_sentiment(
    reviews: DataFrame, stop_list: StopList, k: int = 10, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return each qualified product's top ``k`` words in positive and in negative reviews.

    ``other_count`` is the word's count in reviews of the opposite sentiment.
    """
    sentiment_reviews = with_rating(
        reviews_of_qualified_products(reviews, min_reviews),
        (*DISPLEASED_RATINGS, *PLEASED_RATINGS),
    )
    is_positive = col("rating").isin(*PLEASED_RATINGS)
    unpivoted = expr(
        "stack(2, 'praise', praise, complaint, 'complaint', complaint, praise)"
    )
    counts = (
        explode_words(sentiment_reviews, "review_text", stop_list, ["asin", "rating"])
        .groupBy("asin", "word")
        .agg(
            count_if(is_positive).alias("praise"),
            count_if(~is_positive).alias("complaint"),
        )
        .select("asin", "word", unpivoted.alias("side", "count", "other_count"))
        .filter("count > 0")
    )
    return top_words(counts, k, ["asin", "side"])


def _dot_products(
    reviews: DataFrame, stop_list: StopList, by: Sequence[str]
) -> DataFrame:
    """Compute dot products of each review's word count vector.

    ``dot`` is its dot product with the rest of its group, and ``squares`` is its squared norm.
    """
    review_keys = [*by, "review_id"]
    term_keys = [*by, "word"]
    count = col("count")

    def aggregate_by_review(word_counts: DataFrame) -> DataFrame:
        return word_counts.groupBy(*review_keys).agg(
            F.sum(count * (col("total") - count)).alias("dot"),
            F.sum(count * count).alias("squares"),
        )

    regular, skewed, num_partitions = partition_texts_by_group(
        reviews, "review_text", by, _ROWS_PER_SCORED_WORD
    )
    regular_counts = count_words(
        regular, "review_text", stop_list, review_keys
    ).withColumn("total", F.sum(count).over(Window.partitionBy(*term_keys)))
    skewed_counts = materialize(
        count_words(
            skewed.repartition(num_partitions, *review_keys),
            "review_text",
            stop_list,
            review_keys,
        )
    )
    totals = materialize(
        skewed_counts.groupBy(*term_keys).agg(F.sum(count).alias("total"))
    )
    # A popular product's vocabulary grows with its reviews, so repartition instead of broadcasting.
    partitioned_totals = Measured(
        totals.repartition(num_partitions, *term_keys), small=False
    )
    joined = lookup(skewed_counts, partitioned_totals, *term_keys, key_counts=totals)
    return aggregate_by_review(regular_counts).unionByName(aggregate_by_review(joined))


def typical_reviews(
    reviews: DataFrame, stop_list: StopList, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the most representative positive and negative review of each qualified product.

    ``score`` is the cosine similarity between a review's word counts and those of the product's
    other reviews with the same sentiment. The latter are the group totals minus the review's own
    counts, which avoids pairwise comparisons.
    """
    sentiment_reviews = with_rating(
        reviews_of_qualified_products(reviews, min_reviews),
        (*DISPLEASED_RATINGS, *PLEASED_RATINGS),
    ).withColumn(
        "side",
        when(col("rating").isin(*PLEASED_RATINGS), "praise").otherwise("complaint"),
    )
    group_keys = ["asin", "side"]
    texts = materialize(
        sentiment_reviews.select(*group_keys, "review_id", "review_text")
    )
    dot_products = materialize(_dot_products(texts, stop_list, group_keys))
    # A group's vector is the sum of its review vectors, so their dot products with it sum to its
    # squared norm.
    squared_norms = dot_products.groupBy(*group_keys).agg(
        F.sum(col("dot").cast("decimal(38,0)") + col("squares")).alias("all_squares")
    )
    others_squared_norm = col("all_squares") - 2 * col("dot") - col("squares")
    score = zeroifnull(
        try_divide("dot", sqrt(others_squared_norm.cast("double") * col("squares")))
    )
    best = F.min(
        struct((-score).alias("distance"), "review_id", score.alias("score"))
    ).alias("best")
    top_reviews = (
        lookup(dot_products, squared_norms, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("candidates"), best)
        .select(*group_keys, "candidates", "best.review_id", "best.score")
    )
    with_text = lookup(
        reviews.select("review_id", "review_text"), top_reviews, "review_id"
    )
    return with_text.select(*top_reviews.columns, "review_text")


def top_words_for_winners(
    reviews: DataFrame,
    products: DataFrame,
    stop_list: StopList,
    categories: Sequence[str] = CATEGORIES,
    k: int = 50,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the top words of each category's top-rated products, tokenizing only their reviews."""
    winners = top_rated_products(
        products_with_min_reviews(reviews, min_reviews), products, categories
    )
    winner_reviews = lookup(
        reviews, winners.select("asin").distinct(), "asin", how="left_semi"
    )
    words = top_words(
        count_words(winner_reviews, "review_text", stop_list, ["asin"]), k, ["asin"]
    )
    return winners.join(words, "asin").select(
        "category", "asin", "avg", "pos", "word", "count"
    )


def _with_document_frequency(counts: DataFrame, num_rows: int) -> DataFrame:
    """Add ``users``, the number of products with each word, to ``counts`` (``num_rows`` rows).

    Fewer than n words can each account for over 1/n of the rows, so these common words are
    broadcast. The rest of the vocabulary grows with the data. Only its rows are shuffled, and they
    contain no hot keys.
    """
    spark = counts.sparkSession
    doc_freq = F.count("*")
    doc_frequencies = (
        coalesce_splits(counts, _PARTITIONS_PER_VOCABULARY)
        .groupBy("word")
        .agg(doc_freq.alias("users"))
    )
    common_words, metrics = materialize_with_metrics(
        doc_frequencies.filter(col("users") * COMMON_WORDS.get(spark) > num_rows),
        rows=zeroifnull(F.sum("users")),
    )
    common_lookup = materialize_and_measure(common_words)
    # A rare word's row may be sorted twice in its task: by word, then for the per-product top k.
    num_partitions = estimate_num_partitions(spark, 2 * (num_rows - metrics["rows"]))
    rare_counts = (
        lookup(counts, common_lookup, "word", how="left_anti", key_counts=common_words)
        .repartition(num_partitions, "word")
        .withColumn("users", doc_freq.over(Window.partitionBy("word")))
    )
    return lookup(counts, common_lookup, "word", key_counts=common_words).unionByName(
        rare_counts
    )


def tf_idf(reviews: DataFrame, stop_list: StopList) -> DataFrame:
    """Return ``(asin, word, count, score)``, treating all reviews of a product as one document.

    The TF-IDF score is ``count * log(total products / products with the word)``.
    """
    valid_reviews = reviews.filter(col("asin").isNotNull())
    regular, skewed, _ = partition_texts_by_group(
        valid_reviews, "review_text", ["asin"], _ROWS_PER_WORD_COUNT
    )
    counts, metrics = materialize_with_metrics(
        count_words(regular, "review_text", stop_list, ["asin"]).unionByName(
            count_words(skewed, "review_text", stop_list, ["asin"])
        ),
        rows=F.count("*"),
    )
    num_products = counts.select("asin").distinct().count()
    score = col("count") * log(num_products / col("users"))
    return _with_document_frequency(counts, metrics["rows"]).select(
        "asin", "word", "count", score.alias("score")
    )


def extract_keywords(reviews: DataFrame, stop_list: StopList, k: int = 10) -> DataFrame:
    """Return each product's top ``k`` words by ``tf_idf`` score."""
    ranked = top_k(tf_idf(reviews, stop_list), k, [desc("score"), "word"], ["asin"])
    return ranked.select("asin", "pos", "word", "count", "score")


def similar_products(
    reviews: DataFrame,
    stop_list: StopList,
    min_cosine: float = 0.3,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Find all similar pairs of qualified products by cosine similarity of ``tf_idf`` vectors."""
    weights = tf_idf(reviews_of_qualified_products(reviews, min_reviews), stop_list)
    vectors = weights.select("asin", "word", "score").toDF("item", "term", "weight")
    return similar_pairs(vectors, min_cosine).toDF("asin_a", "asin_b", "cosine")
