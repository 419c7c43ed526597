"""Category report job: each category's top-rated products with a minimum number of reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from starlex.defaults import CATEGORIES, MIN_REVIEWS
from starlex.functions.formatting import format_mean, tsv_line
from starlex.operators.catalog import (
    candidates,
    category_winners,
    matching_best_ratings,
)
from starlex.sinks.output import VersionedOutput
from starlex.sinks.reports import Report, number_report_rows, write_report
from starlex.sources.collections import Collection, read_products, read_reviews

# Legacy reports swap the labels of these two categories.
LEGACY_LABELS = {"Video Games": "Toys & Games", "Toys & Games": "Video Games"}


def category_report_rows(
    reviews: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
    legacy: bool = False,
) -> tuple[DataFrame, int]:
    """Return the top products in report order, each with its ``line``, and the row count.

    ``legacy`` reproduces old reports for comparison: a category also lists products from other
    categories with the same mean rating, and two labels are swapped.
    """
    select_top = matching_best_ratings if legacy else category_winners
    top_products = select_top(candidates(reviews, products, min_reviews), categories)
    top_products = top_products.withColumn("label", col("category"))
    if legacy:
        top_products = top_products.replace(LEGACY_LABELS, subset="label")
    category_order = array_position(lit(list(categories)), col("category"))
    numbered, row_count = number_report_rows(
        top_products, [category_order, "asin", "meta_id"]
    )
    report_df = numbered.select(
        col("pos").cast("int"),
        "category",
        "label",
        "meta_id",
        "asin",
        "title",
        "num",
        "avg",
        tsv_line("label", "title", "num", format_mean(col("avg"))).alias("line"),
    )
    return report_df, row_count


def run_category_report(
    spark: SparkSession,
    reviews: Collection,
    products: Collection,
    output: str,
    categories: Sequence[str] = CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
    legacy: bool = False,
    label: str | None = None,
) -> Report:
    """Publish the category report; it is empty if no product qualifies."""
    reviews_df = read_reviews(spark, reviews)
    products_df = read_products(spark, products)
    report_df, row_count = category_report_rows(
        reviews_df, products_df, categories, min_reviews, legacy
    )
    return write_report(report_df, VersionedOutput(spark, output), label, row_count)
