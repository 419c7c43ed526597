"""Pipeline steps that turn raw text into a ranking of the most frequent words."""

from pyspark.sql import DataFrame, SparkSession

from starlex.analyses.rating_words import counts_by_rating
from starlex.defaults import CORPUS_TOP_WORDS, RATING_TOP_WORDS
from starlex.functions import text
from starlex.operators import words
from starlex.operators.ranking import number_rows
from starlex.sources.tables import Tables

_LINE_KEY_COLUMNS = ["file_name", "line_no"]


def _document_word_counts(tables: Tables) -> DataFrame:
    return words.count_words(
        tables.documents(), text.unwrap_lines("text"), tables.stop_list()
    )


def _review_word_counts(tables: Tables) -> DataFrame:
    return words.count_words(tables.review_texts(), "review_text", tables.stop_list())


def ascii_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase A to Z in each book line, leaving all other characters unchanged."""
    lines = Tables(spark, data_dir).book_lines()
    return lines.select(
        *_LINE_KEY_COLUMNS, text.ascii_lower("line_text").alias("lowered")
    )


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove everything except ASCII letters and spaces from each book line."""
    lines = Tables(spark, data_dir).book_lines()
    return lines.select(
        *_LINE_KEY_COLUMNS, text.strip_non_letters("line_text").alias("letters")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each book line for word counting."""
    lines = Tables(spark, data_dir).book_lines()
    return lines.select(
        *_LINE_KEY_COLUMNS, text.clean_text("line_text").alias("cleaned")
    )


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned book line on spaces, keeping empty tokens."""
    lines = Tables(spark, data_dir).book_lines()
    return lines.select(
        *_LINE_KEY_COLUMNS,
        text.split_words(text.clean_text("line_text")).alias("pieces")
    )


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each book line using the same rules as for stop list entries."""
    lines = Tables(spark, data_dir).book_lines()
    return lines.select(
        *_LINE_KEY_COLUMNS, text.strip_whitespace("line_text").alias("stripped")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned book line into one row per token, without filtering."""
    return words.explode_raw_tokens(
        Tables(spark, data_dir).book_lines(), "line_text", _LINE_KEY_COLUMNS
    )


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the book lines and drop the empty tokens produced by consecutive spaces."""
    return words.explode_tokens(
        Tables(spark, data_dir).book_lines(), "line_text", _LINE_KEY_COLUMNS
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the book lines and remove stop words."""
    tables = Tables(spark, data_dir)
    return words.explode_words(
        tables.book_lines(), "line_text", tables.stop_list(), _LINE_KEY_COLUMNS
    )


def stopword_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the quote lines and remove stop words with the anti join used for large stop lists."""
    tables = Tables(spark, data_dir)
    tokens = words.explode_tokens(
        tables.quote_lines(), text.decode_latin1("line_bytes"), _LINE_KEY_COLUMNS
    )
    return tables.stop_list().anti_join(tokens)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return _document_word_counts(Tables(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 document words, like the word count job but without writing files."""
    return words.top_words(
        _document_word_counts(Tables(spark, data_dir)), CORPUS_TOP_WORDS
    )


def sort_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review word counts, numbered in alphabetical order."""
    counts = _review_word_counts(Tables(spark, data_dir))
    return number_rows(counts, ["word"]).select("pos", "word", "count")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most frequent words across all reviews, regardless of rating."""
    return words.top_words(
        _review_word_counts(Tables(spark, data_dir)), CORPUS_TOP_WORDS
    )


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 words per rating, like the rating words job but without writing files."""
    tables = Tables(spark, data_dir)
    counts = counts_by_rating(tables.review_texts(), tables.stop_list())
    return words.top_words(counts, RATING_TOP_WORDS, ["rating"])
