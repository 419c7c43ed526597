"""Product catalog operators and top-rated products per category.

A *listing* is one row of the catalog. An ASIN may have several listings, and a listing may
have several categories. ASINs and categories are always matched exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    asc,
    broadcast,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    lit,
)

from starlex.defaults import CATEGORIES, MIN_REVIEWS
from starlex.operators.joins import lookup
from starlex.operators.ranking import best_with_ties_materialized
from starlex.operators.ratings import products_with_min_reviews
from starlex.scratch import materialize

WINNER_COLUMNS = ("category", "meta_id", "asin", "title", "num", "avg")


def by_rating() -> list[Column]:
    """Return sort keys for descending mean rating, with ASIN and listing id as tie-breakers."""
    return [desc_nulls_last("avg"), asc("asin"), asc("meta_id")]


def explode_categories(
    listings: DataFrame, categories: Sequence[str] | None = CATEGORIES
) -> DataFrame:
    """Explode to one row per listing and category, limited to ``categories`` unless it is None."""
    if categories is None:
        matched_categories = array_distinct("categories")
    else:
        matched_categories = array_intersect("categories", lit(list(categories)))
    exploded = listings.withColumn("category", explode(matched_categories))
    return exploded.filter(col("category").isNotNull()).drop("categories")


def category_memberships(
    products: DataFrame, categories: Sequence[str] | None = CATEGORIES
) -> DataFrame:
    """Return the distinct ``(asin, category)`` pairs across all listings of each product."""
    exploded = explode_categories(products.filter(col("asin").isNotNull()), categories)
    return exploded.select("asin", "category").distinct()


def category_sets(
    products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Aggregate ``category_memberships`` into one ``(asin, categories)`` row per product."""
    category_list = collect_list("category").alias("categories")
    return category_memberships(products, categories).groupBy("asin").agg(category_list)


def candidates(
    reviews: DataFrame, products: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return all listings of products that meet ``min_reviews``, with their ``num`` and ``avg``."""
    return lookup(products, products_with_min_reviews(reviews, min_reviews), "asin")


def rated_candidates_by_category(
    listings: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Explode candidates with a non-null mean rating to one row per matching category."""
    return explode_categories(listings.filter(col("avg").isNotNull()), categories)


def best_ratings(
    listings: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return ``(category, avg)`` with the highest mean rating among each category's candidates."""
    return (
        rated_candidates_by_category(listings, categories)
        .groupBy("category")
        .agg(F.max("avg").alias("avg"))
    )


def category_winners(
    listings: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the ``candidates`` with the highest mean rating in each category, including ties."""
    top_rated = best_with_ties_materialized(
        rated_candidates_by_category(listings, categories), "avg", ["category"]
    )
    return top_rated.select(*WINNER_COLUMNS)


def matching_best_ratings(
    listings: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """For each category, return candidates from *any* category that match its top mean rating."""
    listings = materialize(listings)
    matches = listings.join(broadcast(best_ratings(listings, categories)), "avg")
    return matches.select(*WINNER_COLUMNS)
