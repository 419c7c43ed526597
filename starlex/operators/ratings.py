"""Star-rating buckets and per-product rating statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from starlex.defaults import MIN_REVIEWS, RATINGS
from starlex.functions.ratings import finite, is_rating_in
from starlex.operators.joins import lookup

TOTAL_COLUMNS = ("num", "rated", "stars")


def with_rating(reviews: DataFrame, ratings: Sequence[int] = RATINGS) -> DataFrame:
    """Keep reviews whose ``overall`` exactly matches one of ``ratings``; add it as ``rating``."""
    overall = col("overall")
    rating = overall.try_cast("double").try_cast("int")
    return reviews.filter(is_rating_in(overall, ratings)).withColumn("rating", rating)


def rating_totals() -> list[Column]:
    """Return the aggregate expressions for ``TOTAL_COLUMNS``, which are additive across groups.

    ``num`` counts all reviews, ``rated`` counts finite ratings, and ``stars`` sums those ratings.
    """
    rating = finite(col("overall"))
    return [
        count("*").alias("num"),
        count(rating).alias("rated"),
        F.sum(rating).alias("stars"),
    ]


def mean_rating() -> Column:
    """Compute the mean rating from ``rating_totals``, or null if there are no ratings.

    Whole and half stars sum exactly in floating point, so ties do not depend on partitioning.
    """
    return try_divide("stars", "rated")


def product_stats(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(asin, num, rated, stars, avg)`` and any ``extra_aggs`` per reviewed product."""
    return (
        reviews.filter(col("asin").isNotNull())
        .groupBy("asin")
        .agg(*rating_totals(), *extra_aggs)
        .withColumn("avg", mean_rating())
    )


def products_with_min_reviews(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return ``(asin, num, avg)`` for products with at least ``min_reviews`` reviews."""
    return (
        product_stats(reviews)
        .filter(col("num") >= min_reviews)
        .select("asin", "num", "avg")
    )


def reviews_of_qualified_products(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return all reviews of products with at least ``min_reviews`` reviews."""
    qualified_asins = products_with_min_reviews(reviews, min_reviews).select("asin")
    return lookup(reviews, qualified_asins, "asin", how="left_semi")
