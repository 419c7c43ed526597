"""Product similarity and clustering based on overlapping sets of reviewers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from starlex.defaults import MIN_REVIEWS
from starlex.operators.components import connected_components
from starlex.operators.joins import lookup
from starlex.operators.overlap import top_k_by_jaccard, spanning_links
from starlex.operators.ratings import (
    reviews_of_qualified_products,
    products_with_min_reviews,
)
from starlex.scratch import materialize


def product_reviewers(reviews: DataFrame) -> DataFrame:
    """Return distinct pairs of non-null ASIN and reviewer id as ``(item, member)``."""
    valid_reviews = reviews.filter("asin IS NOT NULL AND reviewer_id IS NOT NULL")
    return valid_reviews.select("asin", "reviewer_id").distinct().toDF("item", "member")


def co_reviewed(
    reviews: DataFrame, k: int = 10, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return each qualified product's ``k`` nearest neighbours by reviewer Jaccard similarity."""
    nearest = top_k_by_jaccard(
        product_reviewers(reviews_of_qualified_products(reviews, min_reviews)), k
    )
    return nearest.select(
        col("item").alias("asin"),
        "pos",
        col("other").alias("other_asin"),
        "shared",
        "jaccard",
    )


def cluster_products_by_reviewers(
    reviews: DataFrame,
    min_jaccard: Fraction = Fraction(1, 20),
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Cluster qualified products into connected components by reviewer Jaccard similarity."""
    edges = spanning_links(
        product_reviewers(reviews_of_qualified_products(reviews, min_reviews)),
        min_jaccard,
    )
    components = connected_components(edges).toDF("asin", "group_asin")
    clustered = materialize(
        products_with_min_reviews(reviews, min_reviews)
        .join(components, "asin", "left")
        .select("asin", coalesce("group_asin", "asin").alias("group_asin"))
    )
    sizes = clustered.groupBy("group_asin").agg(count("*").alias("group_size"))
    return lookup(clustered, sizes, "group_asin").select(
        "asin", "group_asin", "group_size"
    )
