"""Refresh job: rebuild all eight reports in one resumable run."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, regexp_extract, zeroifnull

from starlex.defaults import RATINGS
from starlex.jobs.category_report import run_category_report
from starlex.jobs.rating_words import run_rating_words
from starlex.jobs.word_count import run_word_count
from starlex.sinks.output import VersionedOutput
from starlex.sinks.reports import rating_report_path
from starlex.sources.collections import Collection

# Extract the count from a report line. Titles may contain tabs, so both are anchored at the end.
_WORD_COUNT_PATTERN = r"\t(\d+)\z"
_REVIEW_COUNT_PATTERN = r"\t(\d+)\t-?\d+[.e][\de+-]+\z"


@dataclass(frozen=True)
class ReportInputs:
    """Input sources for the eight reports."""

    books: str
    dialogue: str
    stop_file: str
    reviews: Collection
    products: Collection


def run_refresh(
    spark: SparkSession, inputs: ReportInputs, output: str, run_id: str
) -> DataFrame:
    """Publish the reports under ``output`` and return their ``verify_reports`` metrics.

    ``run_id`` identifies the refresh, for example by date. Reusing a run ID rebuilds only the
    reports it has not published yet; a new ID rebuilds all of them. The jobs are independent and
    run concurrently, so one failure does not block the others.
    """
    jobs = {
        "books": partial(run_word_count, spark, inputs.books, inputs.stop_file),
        "dialogue": partial(run_word_count, spark, inputs.dialogue, inputs.stop_file),
        "ratings": partial(run_rating_words, spark, inputs.reviews, inputs.stop_file),
        "categories": partial(
            run_category_report, spark, inputs.reviews, inputs.products
        ),
    }
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(job), f"{output}/{name}", label=run_id
            )
            for name, job in jobs.items()
            if not VersionedOutput(spark, f"{output}/{name}").has_label(run_id)
        ]
    for future in futures:
        future.result()
    return verify_reports(spark, output)


def verify_reports(spark: SparkSession, output: str) -> DataFrame:
    """Compute ``(report, line_count, total)`` from the published files; empty reports get zeros."""

    def get_output_path(name: str) -> str:
        return VersionedOutput(spark, f"{output}/{name}").path()

    def read_counts(report: str, path: str, pattern: str) -> DataFrame:
        count = regexp_extract("value", pattern, 1).try_cast("bigint")
        return spark.read.text(path, lineSep="\n").select(lit(report), count)

    ratings_path = get_output_path("ratings")
    reports = {
        "books": (get_output_path("books"), _WORD_COUNT_PATTERN),
        "dialogue": (get_output_path("dialogue"), _WORD_COUNT_PATTERN),
        "categories": (get_output_path("categories"), _REVIEW_COUNT_PATTERN),
        **{
            f"rating_{r}": (rating_report_path(ratings_path, r), _WORD_COUNT_PATTERN)
            for r in RATINGS
        },
    }
    placeholders = spark.range(1, numPartitions=1).select(
        explode(lit(list(reports))).alias("report"),
        lit(None).cast("bigint").alias("count"),
    )
    lines = reduce(
        DataFrame.union,
        (read_counts(name, *spec) for name, spec in reports.items()),
        placeholders,
    )
    return lines.groupBy("report").agg(
        F.count("count").alias("line_count"), zeroifnull(F.sum("count")).alias("total")
    )
