"""An inverted index that maps each word in a corpus to the files and lines containing it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    lit,
    sort_array,
    substring,
)

from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_words
from starlex.sinks.output import VersionedOutput

LINES_PER_BLOCK = 65_536
_SCHEMA = "word string, file_name string, count bigint, line_nos array<bigint>, initial string"


def _first_letter(word: Column) -> Column:
    return substring(word, 1, 1)


class WordIndex:
    """An inverted index, partitioned by first letter and sorted by word.

    A lookup scans one partition and uses Parquet statistics to read only the pages with the word.
    Each row covers one block of a file's lines, so row size is bounded regardless of file size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._output = VersionedOutput(spark, path)

    def build(
        self,
        lines: DataFrame,
        stop_list: StopList,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> "WordIndex":
        """Index ``(file_name, line_no, line_text)`` rows, replacing any existing index."""
        postings = (
            explode_words(lines, "line_text", stop_list, ["file_name", "line_no"])
            .withColumn("block", floor(col("line_no") / lines_per_block))
            .groupBy("word", "file_name", "block")
            .agg(
                count("*").alias("count"),
                sort_array(collect_set("line_no")).alias("line_nos"),
            )
            .withColumn("initial", _first_letter(col("word")))
        )
        sorted_postings = postings.orderBy("initial", "word", "file_name", "block")
        self._output.write_table(sorted_postings, ["initial"])
        return self

    def postings(self) -> DataFrame:
        """Read the postings: ``(word, file_name, count, line_nos, initial)`` per block of lines."""
        return self._output.read_table(_SCHEMA)

    def find(self, word: str) -> DataFrame:
        """Return ``(file_name, line_no)`` for every line that contains ``word``."""
        predicate = (col("initial") == _first_letter(lit(word))) & (col("word") == word)
        hits = self.postings().filter(predicate)
        return hits.select("file_name", explode("line_nos").alias("line_no"))

    def per_file(self) -> DataFrame:
        """Return one row per word and file, with all line numbers in a single array.

        The array grows with the file size. For files with billions of lines, use ``postings``.
        """
        line_nos = flatten(sort_array(collect_list("line_nos")))
        return (
            self.postings()
            .groupBy("word", "file_name")
            .agg(F.sum("count").alias("count"), line_nos.alias("line_nos"))
        )
