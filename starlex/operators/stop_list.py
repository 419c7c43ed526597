"""Stop word filtering for stop lists of any size."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from starlex.functions.text import strip_whitespace, word_set_sql
from starlex.operators.joins import lookup
from starlex.session import INLINE_STOP_WORDS

# Entries of Spark's English stop list that the reports count as ordinary words.
_ENGLISH_STOP_WORD_EXCLUSIONS = {"can", "don", "just", "now", "s", "t", "will"}


class StopList:
    """A stop word list backed by a DataFrame with one raw ``entry`` per row.

    Entries are trimmed but not cleaned or lowercased, and must match a token exactly. Small lists
    are inlined as a hash-set predicate in the scan; larger lists are applied with a join.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @classmethod
    def of(cls, spark: SparkSession, entries: Iterable[str]) -> "StopList":
        entry_array = lit(list(entries)).cast("array<string>")
        return cls(
            spark.range(1, numPartitions=1).select(explode(entry_array).alias("entry"))
        )

    @classmethod
    def english(cls, spark: SparkSession) -> "StopList":
        """Return the standard 172-word English list, with apostrophes removed to match tokens."""
        words = {
            word.replace("'", "")
            for word in StopWordsRemover.loadDefaultStopWords("english")
        }
        return cls.of(spark, sorted(words - _ENGLISH_STOP_WORD_EXCLUSIONS))

    @cached_property
    def words(self) -> DataFrame:
        """The trimmed, non-blank entries in a ``word`` column, including duplicates."""
        return self.entries.select(strip_whitespace("entry").alias("word")).filter(
            "word != ''"
        )

    @cached_property
    def _sql_set(self) -> str | None:
        """An SQL ``IN`` list of the words that can match a token, or None if too many to inline."""
        limit = INLINE_STOP_WORDS.get(self.entries.sparkSession)
        rows = self.words.filter(col("word").rlike(r"\A[a-z]+\z")).take(limit + 1)
        return (
            word_set_sql(sorted({row.word for row in rows}))
            if len(rows) <= limit
            else None
        )

    def drop(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Return the rows whose token in ``column`` is not a stop word."""
        if self._sql_set is None:
            return self.anti_join(df, column)
        return df.filter(f"`{column}` NOT IN {self._sql_set}")

    def keep(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Return the rows whose token in ``column`` is a stop word."""
        if self._sql_set is None:
            return self._join(df, column, "left_semi")
        return df.filter(f"`{column}` IN {self._sql_set}")

    def anti_join(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Like ``drop``, but always use an anti join against the stop list."""
        return self._join(df, column, "left_anti")

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        stop_words = self.words.distinct().toDF(column)
        return lookup(df, stop_words, column, how=how).select(*df.columns)

    def with_words(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add ``words``: the ``tokens`` array without stop words, preserving order and duplicates.

        ``id_cols`` must be non-null and uniquely identify a row.
        """
        if self._sql_set is not None:
            filtered_tokens = expr(
                f"filter(tokens, token -> token NOT IN {self._sql_set})"
            )
            return df.withColumn("words", filtered_tokens)
        exploded = self.drop(
            df.select(*id_cols, posexplode("tokens").alias("_place", "word"))
        )
        ordered_words = sort_array(collect_list(struct("_place", "word")))["word"]
        joined = df.join(
            exploded.groupBy(*id_cols).agg(ordered_words.alias("words")),
            list(id_cols),
            "left",
        )
        return joined.withColumn("words", coalesce("words", array()))
