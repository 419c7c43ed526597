"""Jobs that write derived tables and word lists for downstream use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from starlex.analyses.corpus import sorted_vocabulary
from starlex.analyses.stop_words import stop_word_candidates
from starlex.functions.formatting import tsv_line
from starlex.operators.ratings import with_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import with_word_arrays
from starlex.scratch import materialize
from starlex.sinks.line_files import write_lines
from starlex.sinks.output import VersionedOutput
from starlex.sinks.reports import Report, write_report


def write_review_tokens(
    reviews: DataFrame, stop_list: StopList, output: str
) -> DataFrame:
    """Write each review's ``words`` and stop word count (``stopped``), and return the table."""
    num_stop_words = size("tokens") - size("words")
    df = with_word_arrays(reviews, "review_text", stop_list, ["review_id"])
    tokenized = df.select("review_id", "words", num_stop_words.alias("stopped"))
    return VersionedOutput(reviews.sparkSession, output).write_table(tokenized)


def write_rating_partitions(reviews: DataFrame, output: str) -> DataFrame:
    """Write the reviews partitioned by rating (``rating=<stars>``) and return the table.

    There is no shuffle: every task writes its own file to each partition, so the skewed five-star
    partition, which holds half of all reviews, is written by all tasks.
    """
    rated = with_rating(reviews).select("review_id", "rating", "asin", "review_text")
    return VersionedOutput(reviews.sparkSession, output).write_table(rated, ["rating"])


def write_vocabulary(lines: DataFrame, stop_list: StopList, output: str) -> Report:
    """Write the full vocabulary as ``word<TAB>count`` lines in alphabetical order."""
    report_df = sorted_vocabulary(lines, stop_list).withColumn(
        "line", tsv_line("word", "count")
    )
    return write_report(report_df, VersionedOutput(lines.sparkSession, output))


def write_extended_stop_file(
    reviews: DataFrame, stop_list: StopList, output: str
) -> DataFrame:
    """Write a file of the existing and candidate stop words, and return the candidates."""
    candidates = materialize(stop_word_candidates(reviews, stop_list))
    stop_words = (
        stop_list.words.union(candidates.select("word")).distinct().orderBy("word")
    )
    with VersionedOutput(reviews.sparkSession, output).publishing() as path:
        write_lines(stop_words, "word", path)
    return candidates
