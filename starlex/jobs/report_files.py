"""Write the category and rating reports as six files with fixed names."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from starlex.defaults import RATING_TOP_WORDS, RATINGS
from starlex.jobs.category_report import category_report_rows
from starlex.jobs.word_count import word_report_rows
from starlex.operators.parallelism import ensure_parallelism
from starlex.operators.ratings import with_rating
from starlex.operators.words import count_words
from starlex.sinks.reports import Report, write_named_reports
from starlex.sources.collections import Collection, read_products, read_reviews
from starlex.sources.text_files import read_stop_file

# File names expected by downstream consumers.
CATEGORY_FILE = "output.txt"
RATING_FILE = "output%d.txt"


def run_report_files(
    spark: SparkSession,
    reviews: Sequence[Collection],
    products: Sequence[Collection],
    stop_file: str,
    output: str,
) -> Report:
    """Write reports over the union of the given collections (tables, exports or connectors)."""

    def union_sources(
        reader: Callable[[Collection], DataFrame], sources: Sequence[Collection]
    ) -> DataFrame:
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            map(reader, sources),
        )

    reviews_df = union_sources(
        lambda source: ensure_parallelism(read_reviews(spark, source)), reviews
    )
    counts = count_words(
        with_rating(reviews_df),
        "review_text",
        read_stop_file(spark, stop_file),
        ["rating"],
    )
    top_words = word_report_rows(counts, RATING_TOP_WORDS, ["rating"]).select(
        format_string(RATING_FILE, "rating").alias("file"),
        col("word").alias("name"),
        col("count").alias("num"),
        "pos",
        "line",
    )
    top_products, _ = category_report_rows(
        union_sources(lambda source: read_reviews(spark, source), reviews),
        union_sources(lambda source: read_products(spark, source), products),
    )
    report_df = (
        top_products.withColumns({"file": lit(CATEGORY_FILE), "name": col("category")})
        .select("file", "name", "title", "num", "avg", "pos", "line")
        .unionByName(top_words, allowMissingColumns=True)
    )
    return write_named_reports(
        report_df, [CATEGORY_FILE, *(RATING_FILE % r for r in RATINGS)], output
    )
