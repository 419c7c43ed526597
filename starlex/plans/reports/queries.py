"""Queries that run the report and ingest jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlex.analyses.export_profile import field_profile
from starlex.jobs.category_report import run_category_report
from starlex.jobs.ingest import run_ingest
from starlex.jobs.rating_words import run_rating_words
from starlex.jobs.refresh import ReportInputs, run_refresh
from starlex.jobs.report_files import run_report_files
from starlex.jobs.word_count import run_word_count
from starlex.plans.files import book_files, dialogue_files, export_files, stop_file
from starlex.scratch import create_scratch_folder
from starlex.sinks.reports import Report
from starlex.sources.collections import Collection
from starlex.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT, ExportSchema
from starlex.sources.tables import Tables


def word_count_report(tables: Tables, corpus_path: str) -> Report:
    output_dir = create_scratch_folder(tables.spark, "report")
    return run_word_count(tables.spark, corpus_path, stop_file(tables), output_dir)


def rating_words_report(tables: Tables) -> Report:
    output_dir = create_scratch_folder(tables.spark, "report")
    reviews = Collection(tables.path("reviews"))
    return run_rating_words(tables.spark, reviews, stop_file(tables), output_dir)


def category_report(tables: Tables, legacy: bool = False) -> Report:
    output_dir = create_scratch_folder(tables.spark, "report")
    reviews = Collection(tables.path("reviews"))
    products = Collection(tables.path("products"))
    return run_category_report(
        tables.spark, reviews, products, output_dir, legacy=legacy
    )


def _ingest(lines: DataFrame, schema: ExportSchema) -> DataFrame:
    spark = lines.sparkSession
    ingested = run_ingest(
        spark, export_files(lines), schema, create_scratch_folder(spark, "ingest")
    )
    return ingested.rows.drop("line")


def corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 2,000 most frequent words in the prose corpus, read from plain text files."""
    tables = Tables(spark, data_dir)
    return word_count_report(tables, book_files(tables)).rows


def gzip_corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 2,000 words in the dialogue corpus, read from mixed-encoding gzip files."""
    tables = Tables(spark, data_dir)
    return word_count_report(tables, dialogue_files(tables)).rows


def top_rated_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's top-rated products among those with at least 100 reviews."""
    return category_report(Tables(spark, data_dir)).rows.drop("label")


def top_rated_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category report in legacy mode for comparison with the current report."""
    return category_report(Tables(spark, data_dir), legacy=True).rows.drop(
        "category", "line"
    )


def top_words_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 500 most frequent review words for each of the five star ratings."""
    return rating_words_report(Tables(spark, data_dir)).rows


def ingest_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review export line into a typed row or mark it as rejected."""
    return _ingest(Tables(spark, data_dir).review_dump(), REVIEW_EXPORT)


def ingest_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product export line into a typed row with flattened categories or reject it."""
    return _ingest(Tables(spark, data_dir).product_dump(), PRODUCT_EXPORT)


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight reports, then read back the lines and the total count of each."""
    tables = Tables(spark, data_dir)
    inputs = ReportInputs(
        books=book_files(tables),
        dialogue=dialogue_files(tables),
        stop_file=stop_file(tables),
        reviews=Collection(tables.path("reviews")),
        products=Collection(tables.path("products")),
    )
    return run_refresh(
        spark, inputs, create_scratch_folder(spark, "reports"), run_id="initial"
    )


def reports_from_loose_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write six fixed-name report files from combined tables and exports and return their rows."""
    tables = Tables(spark, data_dir)
    reviews, products = (
        [
            Collection(tables.path(table_name)),
            Collection(export_files(export_df), "json"),
        ]
        for table_name, export_df in (
            ("reviews", tables.review_dump()),
            ("products", tables.product_dump()),
        )
    )
    output_dir = create_scratch_folder(spark, "reports")
    report = run_report_files(spark, reviews, products, stop_file(tables), output_dir)
    return report.rows.drop("pos", "line")


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequencies of all fields in both exports, including nested fields."""
    tables = Tables(spark, data_dir)

    def profile_export(source: str, export_df: DataFrame) -> DataFrame:
        fields = field_profile(export_df.withColumnRenamed("doc", "line"))
        return fields.select(lit(source).alias("source"), "*")

    review_profile = profile_export("review_dump", tables.review_dump())
    return review_profile.union(profile_export("product_dump", tables.product_dump()))
