"""Reconciliation reports for reviews and ASINs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    when,
)

from starlex.defaults import CATEGORIES, MIN_REVIEWS, OTHER_CATEGORY, RATINGS
from starlex.operators.catalog import category_sets
from starlex.operators.joins import lookup
from starlex.operators.ratings import product_stats, with_rating

ALL_CATEGORIES = "all"
ALL_RATINGS = 0


def category_rating_totals(
    reviews: DataFrame, products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count reviews and distinct products and reviewers by category and rating, with subtotals.

    A review counts in each of its categories, but only once under ``all``, so subtotals are
    computed from the reviews rather than summed from the per-category counts.
    """
    labels = array_append(coalesce("categories", lit([OTHER_CATEGORY])), ALL_CATEGORIES)
    labelled = lookup(
        with_rating(reviews), category_sets(products, categories), "asin", how="left"
    )
    labelled = labelled.withColumn("category", explode(labels))

    def aggregate_by(entity_col: str, count_alias: str) -> DataFrame:
        """Pre-aggregate by entity so that each is counted once per category and rating."""
        rating = col("rating")
        histogram = array(*(count_if(rating == r) for r in RATINGS))
        is_subtotal = rating == ALL_RATINGS
        num_reviews = when(is_subtotal, col("reviews")).otherwise(
            get("tally", rating - 1)
        )
        rating_sum = when(is_subtotal, col("stars")).otherwise(rating * num_reviews)
        return (
            labelled.groupBy("category", entity_col)
            .agg(
                histogram.alias("tally"),
                count("*").alias("reviews"),
                F.sum(rating).alias("stars"),
            )
            .withColumn("rating", explode(lit([ALL_RATINGS, *RATINGS])))
            .filter(num_reviews > 0)
            .groupBy("category", "rating")
            .agg(
                count(entity_col).alias(count_alias),
                F.sum(num_reviews).alias("num"),
                (F.sum(rating_sum) / F.sum(num_reviews)).alias("avg"),
            )
        )

    reviewer_counts = aggregate_by("reviewer_id", "reviewers").select(
        "category", "rating", "reviewers"
    )
    totals = aggregate_by("asin", "asins").join(reviewer_counts, ["category", "rating"])
    return totals.select("category", "rating", "num", "asins", "reviewers", "avg")


def audit_catalog(
    reviews: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Label each ASIN with the first reason, if any, the category report drops or duplicates it."""
    category_counts = [
        count_if(array_contains("categories", category)) for category in categories
    ]
    listing_stats = (
        products.filter(col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            count("*").alias("listings"),
            count_if(col("title").isNull()).alias("untitled"),
            array_max(array(*category_counts)).alias("entries"),
        )
    )
    status = (
        when(col("num") == 0, "unreviewed")
        .when(col("listings") == 0, "unlisted")
        .when(col("num") < min_reviews, "too_few")
        .when(col("rated") == 0, "unrated")
        .when(col("entries") == 0, "outside")
        .when(col("entries") > 1, "repeated")
        .otherwise("competes")
    )
    return (
        product_stats(reviews)
        .join(listing_stats, "asin", "full")
        .fillna(0)
        .select("asin", "num", "listings", "untitled", status.alias("status"))
    )
