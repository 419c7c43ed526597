"""Variants of the category report with different thresholds, ranking rules and time periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from starlex.defaults import CATEGORIES, MIN_REVIEWS
from starlex.functions.calendar import utc_year
from starlex.operators.catalog import (
    by_rating,
    candidates,
    rated_candidates_by_category,
    category_memberships,
)
from starlex.operators.ranking import (
    best_with_ties,
    number_rows,
    top_k,
    top_k_with_ties,
)
from starlex.operators.ratings import (
    TOTAL_COLUMNS,
    mean_rating,
    product_stats,
    rating_totals,
    products_with_min_reviews,
)
from starlex.scratch import materialize, materialize_with_metrics


def top_rated_products(
    stats: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``stats`` rows with the highest ``avg`` per category and ``by``, including ties.

    A product counts once per category, even if several of its listings are in that category.
    """
    categorized = stats.join(category_memberships(products, categories), "asin")
    return best_with_ties(categorized, "avg", [*by, "category"])


def ranked_listings(
    reviews: DataFrame, products: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Rank all listings of products with at least ``min_reviews`` by descending mean rating."""
    ranked = number_rows(candidates(reviews, products, min_reviews), by_rating())
    return ranked.select("pos", "meta_id", "asin", "title", "categories", "num", "avg")


def eligible_category_listings(
    reviews: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return each category's eligible listings, flagging the top-ranked one with ``is_first``."""
    eligible = materialize(
        rated_candidates_by_category(
            candidates(reviews, products, min_reviews), categories
        )
    )
    leaders = top_k(eligible, 1, by_rating(), ["category"])
    leader_ids = leaders.select("category", col("meta_id").alias("leader_id"))
    is_first = col("meta_id") == col("leader_id")
    return eligible.join(broadcast(leader_ids), "category").select(
        "category", "meta_id", "asin", "title", "num", "avg", is_first.alias("is_first")
    )


def leaderboards(
    reviews: DataFrame, products: DataFrame, k: int = 10, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the top ``k`` products of every catalog category, with ties and latest titles."""
    categorized = products_with_min_reviews(reviews, min_reviews).join(
        category_memberships(products, None), "asin"
    )
    latest_titles = (
        products.filter(col("title").isNotNull())
        .groupBy("asin")
        .agg(max_by("title", "meta_id").alias("title"))
    )
    return (
        top_k_with_ties(categorized, k, "avg", ["category"])
        .join(latest_titles, "asin", "left")
        .select("category", "place", "asin", "title", "num", "avg")
    )


def threshold_sweep(
    reviews: DataFrame,
    products: DataFrame,
    thresholds: Sequence[int] = (10, 30, 100, 300, 1000),
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Find the category winners for each minimum review count in one pass over the reviews."""
    stats = (
        products_with_min_reviews(reviews, min(thresholds))
        .withColumn("min_reviews", explode(lit(sorted(set(thresholds)))))
        .filter("num >= min_reviews")
    )
    winners = top_rated_products(stats, products, categories, ["min_reviews"])
    return winners.select("min_reviews", "category", "asin", "num", "avg", "contenders")


def top_products_by_bayesian_average(
    reviews: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    k: int = 20,
    prior_reviews: float = MIN_REVIEWS,
) -> DataFrame:
    """Rank products as if each had ``prior_reviews`` additional reviews at its category's mean."""
    rated = product_stats(reviews).filter("rated > 0")
    categorized = materialize(
        rated.join(category_memberships(products, categories), "asin")
    )
    means = categorized.groupBy("category").agg(
        (F.sum("stars") / F.sum("rated")).alias("mean")
    )
    score = (col("stars") + prior_reviews * col("mean")) / (
        col("rated") + prior_reviews
    )
    scored = categorized.join(broadcast(means), "category").withColumn("score", score)
    top_products = top_k(scored, k, [desc("score"), "asin"], ["category"])
    return top_products.select("category", "pos", "asin", "rated", "avg", "score")


def latest_ratings_per_author(reviews: DataFrame) -> DataFrame:
    """Return ``(asin, overall, replaced)`` for the latest review per reviewer and product.

    ``replaced`` counts the earlier reviews. Anonymous reviews are not deduplicated.
    """
    anonymous_id = when(col("reviewer_id").isNull(), col("review_id"))
    latest = F.max(struct("reviewed_at", "review_id", "overall"))
    return (
        reviews.groupBy("asin", "reviewer_id", anonymous_id)
        .agg(latest["overall"].alias("overall"), (count("*") - 1).alias("replaced"))
        .select("asin", "overall", "replaced")
    )


def deduplicated_winners(
    reviews: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the category winners after deduplicating with ``latest_ratings_per_author``."""
    stats = product_stats(
        latest_ratings_per_author(reviews), F.sum("replaced").alias("dropped")
    )
    winners = top_rated_products(
        stats.filter(col("num") >= min_reviews), products, categories
    )
    return winners.select("category", "asin", "num", "avg", "dropped")


def cumulative_winners_by_year(
    reviews: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the cumulative category winners as of the end of each UTC year that has reviews."""
    yearly, metrics = materialize_with_metrics(
        reviews.filter("reviewed_at IS NOT NULL")
        .groupBy("asin", utc_year("reviewed_at").alias("since"))
        .agg(*rating_totals()),
        years=collect_set("since"),
    )
    years = lit(sorted(metrics["years"])).cast("array<int>")
    cumulative_window = Window.partitionBy("asin").orderBy("since")
    cumulative_stats = (
        yearly.select(
            "asin",
            "since",
            lead("since").over(cumulative_window).alias("until"),
            *(
                F.sum(column).over(cumulative_window).alias(column)
                for column in TOTAL_COLUMNS
            ),
        )
        .filter(col("num") >= min_reviews)
        .withColumn("year", explode(years))
        .filter("year >= since AND (until IS NULL OR year < until)")
        .select("year", "asin", "num", mean_rating().alias("avg"))
    )
    winners = top_rated_products(cumulative_stats, products, categories, ["year"])
    return winners.select("year", "category", "asin", "num", "avg")
