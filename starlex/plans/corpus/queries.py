"""Queries over the prose and dialogue corpora in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starlex.analyses import contexts, corpus, dialogue
from starlex.jobs.derived import write_vocabulary
from starlex.jobs.word_index import WordIndex
from starlex.operators.words import count_words
from starlex.scratch import create_scratch_folder
from starlex.sources.tables import Tables


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full prose vocabulary in alphabetical order and return its rows."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "vocabulary")
    return write_vocabulary(
        tables.book_lines(), tables.stop_list(), output_dir
    ).rows.drop("line")


def document_top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most frequent words per document language."""
    tables = Tables(spark, data_dir)
    return corpus.top_words_per_language(tables.documents(), tables.stop_list())


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words per book, with their relative frequencies."""
    tables = Tables(spark, data_dir)
    return corpus.top_words_per_file(tables.book_lines(), tables.stop_list())


def dialogue_top_words_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 spoken words per title, excluding names, headings and stage directions."""
    tables = Tables(spark, data_dir)
    return dialogue.top_words_per_title(tables.quote_lines(), tables.stop_list())


def corpus_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top words of both corpora to distinguish prose from dialogue vocabulary."""
    tables = Tables(spark, data_dir)
    return corpus.compare_corpora(
        tables.book_lines(), tables.quote_lines(), tables.stop_list()
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative coverage of the prose corpus by its top k words, to help choose k."""
    tables = Tables(spark, data_dir)
    return corpus.cumulative_coverage(
        count_words(tables.book_lines(), "line_text", tables.stop_list())
    )


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams that occur at least five times by how far their frequency exceeds chance."""
    tables = Tables(spark, data_dir)
    return contexts.collocations(tables.book_lines(), tables.stop_list())


def corpus_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index and list the lines containing each word, per book."""
    tables = Tables(spark, data_dir)
    index = WordIndex(spark, create_scratch_folder(spark, "index"))
    return index.build(tables.book_lines(), tables.stop_list()).per_file()


def corpus_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of the top 20 words, with five tokens of context on either side."""
    tables = Tables(spark, data_dir)
    return contexts.concordance(tables.book_lines(), tables.stop_list())


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word centrality in the adjacency graph, which frequency alone does not capture."""
    tables = Tables(spark, data_dir)
    return contexts.word_centrality(tables.book_lines(), tables.stop_list())
