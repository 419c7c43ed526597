"""Temporary SQL views over the review and product collections."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

REVIEWS_VIEW = "items"
PRODUCTS_VIEW = "metadata"
STOP_WORDS_VIEW = "stop_words"


def register_views(reviews: DataFrame, products: DataFrame) -> None:
    """Create or replace the temporary views ``items`` (reviews) and ``metadata`` (products).

    The ``review_text`` column is also exposed under its document field name, ``reviewText``.
    """
    if "review_text" in reviews.columns:
        reviews = reviews.withColumn("reviewText", reviews["review_text"])
    reviews.createOrReplaceTempView(REVIEWS_VIEW)
    products.createOrReplaceTempView(PRODUCTS_VIEW)


def query_views(
    reviews: DataFrame,
    products: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against both views, binding ``parameters`` to ``:name`` markers."""
    register_views(reviews, products)
    return reviews.sparkSession.sql(statement, args=dict(parameters or {}))
