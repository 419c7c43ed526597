"""Vocabulary statistics for a corpus with schema ``(file_name, line_no, line_text)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when, zeroifnull

from starlex.defaults import CORPUS_TOP_WORDS
from starlex.functions.text import decode_latin1, unwrap_lines
from starlex.operators.ranking import number_rows
from starlex.operators.stop_list import StopList
from starlex.operators.words import by_frequency, count_words, top_words
from starlex.scratch import materialize, materialize_with_metrics


def top_words_per_language(
    documents: DataFrame, stop_list: StopList, k: int = CORPUS_TOP_WORDS
) -> DataFrame:
    """Return the top words per ``lang`` in multi-line documents; null is a separate group."""
    counts = count_words(documents, unwrap_lines("text"), stop_list, ["lang"])
    return top_words(counts, k, ["lang"])


def top_words_per_file(lines: DataFrame, stop_list: StopList, k: int = 50) -> DataFrame:
    """Return the top ``k`` words per file, each with its ``share`` of the file's word count."""
    counts = materialize(count_words(lines, "line_text", stop_list, ["file_name"]))
    totals = counts.groupBy("file_name").agg(F.sum("count").alias("total"))
    return (
        top_words(counts, k, ["file_name"])
        .join(totals, "file_name")
        .withColumn("share", col("count") / col("total"))
        .drop("total")
    )


def sorted_vocabulary(lines: DataFrame, stop_list: StopList) -> DataFrame:
    """Return each word with its alphabetical ``pos``, count and number of files containing it."""
    counts = (
        count_words(lines, "line_text", stop_list, ["file_name"])
        .groupBy("word")
        .agg(F.sum("count").alias("count"), count("*").alias("files"))
    )
    return number_rows(counts, ["word"]).select("pos", "word", "count", "files")


def cumulative_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the fraction of text covered by the top ``pos`` words."""
    counts, totals = materialize_with_metrics(counts, words=F.sum("count"))
    coverage = col("running_count") / lit(totals["words"])
    return number_rows(counts, by_frequency(), running=["count"]).select(
        "pos", "word", "count", "running_count", coverage.alias("coverage")
    )


def compare_corpora(
    book_lines: DataFrame,
    quote_lines: DataFrame,
    stop_list: StopList,
    k: int = CORPUS_TOP_WORDS,
) -> DataFrame:
    """Return the words in either corpus's top ``k``, with their count and rank in both.

    ``ratio`` compares add-one smoothed frequencies: above 1 a word is more frequent in prose, and
    below 1 in dialogue.
    """
    books = book_lines.select(
        lit("book").alias("corpus"), col("line_text").alias("text")
    )
    quotes = quote_lines.select(lit("quote"), decode_latin1("line_bytes"))

    def sum_for_corpus(corpus: str, column: str) -> Column:
        return F.sum(when(col("corpus") == corpus, col(column)))

    counts, totals = materialize_with_metrics(
        count_words(books.union(quotes), "text", stop_list, ["corpus"]),
        book=zeroifnull(sum_for_corpus("book", "count")),
        quote=zeroifnull(sum_for_corpus("quote", "count")),
    )

    def smoothed_frequency(corpus: str) -> Column:
        return (col(f"{corpus}_count") + 1) / (totals[corpus] + 1)

    return (
        number_rows(counts, by_frequency(), ["corpus"])
        .groupBy("word")
        .agg(
            zeroifnull(sum_for_corpus("book", "count")).alias("book_count"),
            zeroifnull(sum_for_corpus("quote", "count")).alias("quote_count"),
            sum_for_corpus("book", "pos").alias("book_pos"),
            sum_for_corpus("quote", "pos").alias("quote_pos"),
        )
        .filter(least("book_pos", "quote_pos") <= k)
        .withColumn("ratio", smoothed_frequency("book") / smoothed_frequency("quote"))
    )
