"""Rating words job: one report of the most frequent review words for each star rating."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starlex.defaults import RATING_TOP_WORDS, RATINGS
from starlex.jobs.word_count import word_report_rows
from starlex.operators.parallelism import ensure_parallelism
from starlex.operators.ratings import with_rating
from starlex.operators.words import count_words
from starlex.sinks.output import VersionedOutput
from starlex.sinks.reports import Report, write_rating_reports
from starlex.sources.collections import Collection, read_reviews
from starlex.sources.text_files import read_stop_file


def run_rating_words(
    spark: SparkSession,
    reviews: Collection,
    stop_file: str,
    output: str,
    k: int = RATING_TOP_WORDS,
    ratings: Sequence[int] = RATINGS,
    label: str | None = None,
) -> Report:
    """Publish the reports for all ratings together, from a single scan of the reviews."""
    rated = with_rating(ensure_parallelism(read_reviews(spark, reviews)), ratings)
    counts = count_words(
        rated, "review_text", read_stop_file(spark, stop_file), ["rating"]
    )
    report_df = word_report_rows(counts, k, ["rating"])
    return write_rating_reports(
        report_df, ratings, VersionedOutput(spark, output), label
    )
