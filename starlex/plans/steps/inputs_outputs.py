"""Queries for inspecting the sources and sinks of the report jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starlex.operators.words import count_tokens
from starlex.plans.files import book_files, dialogue_files, stop_file
from starlex.plans.reports.queries import (
    category_report,
    rating_words_report,
    word_count_report,
)
from starlex.scratch import create_scratch_folder
from starlex.sinks.line_files import write_lines
from starlex.sources.collections import Collection, read_products, read_reviews
from starlex.sources.tables import Tables
from starlex.sources.text_files import read_corpus, read_stop_file


def _write_json_collection(export_df: DataFrame) -> Collection:
    output_dir = create_scratch_folder(export_df.sparkSession, "export")
    return Collection(write_lines(export_df, "doc", output_dir), "json")


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the prose corpus from text files."""
    return read_corpus(spark, book_files(Tables(spark, data_dir)))


def scan_text_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dialogue corpus from gzip files, hex-encoding each line to show its raw bytes."""
    lines = read_corpus(spark, dialogue_files(Tables(spark, data_dir)))
    return lines.select(F.hex(col("value").cast("binary")).alias("line_hex"))


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop words found in the prose corpus and the number of tokens each removes."""
    tables = Tables(spark, data_dir)
    stop_list = read_stop_file(spark, stop_file(tables))
    return stop_list.keep(count_tokens(tables.book_lines(), "line_text"))


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews from the JSON export using the same reader as the jobs."""
    return read_reviews(
        spark, _write_json_collection(Tables(spark, data_dir).review_dump())
    )


def scan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product listings from the JSON export using the same reader as the jobs."""
    source = _write_json_collection(Tables(spark, data_dir).product_dump())
    return read_products(spark, source).drop("meta_id")


def sink_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word count report and read back its lines."""
    tables = Tables(spark, data_dir)
    return spark.read.text(word_count_report(tables, book_files(tables)).path).toDF(
        "line"
    )


def sink_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five rating reports and read back their lines."""
    lines = spark.read.text(rating_words_report(Tables(spark, data_dir)).path)
    return lines.select("rating", col("value").alias("line"))


def sink_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category report and read back its lines."""
    return spark.read.text(
        category_report(Tables(spark, data_dir)).path, lineSep="\n"
    ).toDF("line")
