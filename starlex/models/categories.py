"""Product category classification from review text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
)

from starlex.defaults import CATEGORIES, OTHER_CATEGORY
from starlex.models.naive_bayes import NaiveBayes
from starlex.operators.joins import lookup
from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_words


def product_labels(
    reviews: DataFrame, products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return ``(asin, label, first_listing)`` for reviewed products in at most one given category.

    The label is the matching category, ``other`` if the product is only listed outside
    ``categories``, and null if it has no category at all.
    """
    matches = [when(bool_or(array_contains("categories", c)), c) for c in categories]
    product_categories = products.groupBy("asin").agg(
        array_compact(array(*matches)).alias("named"),
        bool_or(size(array_compact("categories")) > 0).alias("categorised"),
        F.min("meta_id").alias("first_listing"),
    )
    label = when(col("categorised"), coalesce(get("named", 0), lit(OTHER_CATEGORY)))
    return (
        reviews.select("asin")
        .dropna()
        .distinct()
        .join(product_categories, "asin", "left")
        .filter(get("named", 1).isNull())
        .select("asin", label.alias("label"), "first_listing")
    )


def _distinct_product_words(
    reviews: DataFrame, products: DataFrame, stop_list: StopList
) -> DataFrame:
    """Deduplicate words per product so that a best-seller does not dominate its category."""
    product_reviews = lookup(reviews, products, "asin")
    return explode_words(
        product_reviews, "review_text", stop_list, products.columns
    ).distinct()


def fit_category_model(
    reviews: DataFrame, labels: DataFrame, stop_list: StopList
) -> NaiveBayes:
    """Fit a category classifier on ``labels``, which has one ``(asin, label)`` row per product."""
    labels = labels.select("asin", "label")
    return NaiveBayes.fit(labels, _distinct_product_words(reviews, labels, stop_list))


def predict_categories(
    model: NaiveBayes, reviews: DataFrame, products: DataFrame, stop_list: StopList
) -> DataFrame:
    """Add a ``predicted`` column to ``products``, which has one row per ``asin``."""
    words = _distinct_product_words(reviews, products.select("asin"), stop_list)
    return model.predict(products, words, "asin").drop("log_score")
