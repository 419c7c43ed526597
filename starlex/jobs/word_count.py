"""Word count job: report the most frequent words in text files, excluding stop words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starlex.defaults import CORPUS_TOP_WORDS
from starlex.functions.formatting import tsv_line
from starlex.operators.words import count_words, top_words
from starlex.sinks.output import VersionedOutput
from starlex.sinks.reports import Report, write_report
from starlex.sources.text_files import read_corpus, read_stop_file


def word_report_rows(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` words per group, with ``line`` formatted as ``word<TAB>count``."""
    return top_words(counts, k, by).withColumn("line", tsv_line("word", "count"))


def run_word_count(
    spark: SparkSession,
    corpus: str,
    stop_file: str,
    output: str,
    k: int = CORPUS_TOP_WORDS,
    label: str | None = None,
) -> Report:
    """Publish the ``k`` most frequent words of plain or compressed files in any 8-bit encoding."""
    counts = count_words(
        read_corpus(spark, corpus), "value", read_stop_file(spark, stop_file)
    )
    return write_report(
        word_report_rows(counts, k), VersionedOutput(spark, output), label
    )
