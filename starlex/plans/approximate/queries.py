"""Approximate queries over a data folder that accept a bounded error to save memory or time."""

from pyspark.sql import DataFrame, SparkSession

from starlex.analyses import product_words, sketches
from starlex.operators.words import count_words, explode_words
from starlex.scratch import create_scratch_folder
from starlex.sinks.output import VersionedOutput
from starlex.sources.tables import Tables


def _store_summary(summary: DataFrame) -> DataFrame:
    spark = summary.sparkSession
    return VersionedOutput(spark, create_scratch_folder(spark, "summary")).write_table(
        summary
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a relative frequency of at least 0.1% per rating, using fixed memory."""
    tables = Tables(spark, data_dir)
    return sketches.frequent_words(tables.review_texts(), tables.stop_list())


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per rating and year, and overall, from stored mergeable sketches."""
    tables = Tables(spark, data_dir)
    summary = sketches.vocabulary_sketches(tables.review_texts(), tables.stop_list())
    return sketches.vocabulary_sizes(_store_summary(summary))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each prose word occurs in the reviews from a stored Count-Min sketch."""
    tables = Tables(spark, data_dir)
    stop_list = tables.stop_list()
    sketch = sketches.CountMin()
    counters = sketch.summarize(
        explode_words(tables.review_texts(), "review_text", stop_list)
    )
    lookup_words = count_words(tables.book_lines(), "line_text", stop_list).toDF(
        "word", "book_count"
    )
    return sketch.estimate(_store_summary(counters), lookup_words)


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of review counts and mean ratings per category to help set thresholds."""
    tables = Tables(spark, data_dir)
    return sketches.category_quantiles(tables.reviews(), tables.products())


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequently reviewed products with similar review vocabulary."""
    tables = Tables(spark, data_dir)
    return product_words.similar_products(tables.review_texts(), tables.stop_list())
