"""Operators for tokenization, word counts and top-k word rankings.

A *token* is a non-empty, space-delimited substring of cleaned text; a *word* is a token that is
not a stop word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, asc, desc, explode

from starlex.functions.text import clean_text, is_one_of, split_words, tokens
from starlex.operators.ranking import top_k
from starlex.operators.stop_list import StopList


def by_frequency() -> list[Column]:
    """Return the sort order for word rankings: count descending, then word ascending."""
    return [desc("count"), asc("word")]


def explode_raw_tokens(
    df: DataFrame, text_col: Column | str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Clean the text, split it on spaces and explode the result, keeping empty strings."""
    return df.select(
        *keep_cols, explode(split_words(clean_text(text_col))).alias("word")
    )


def explode_tokens(
    df: DataFrame, text_col: Column | str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token as ``(*keep_cols, word)``."""
    return explode_raw_tokens(df, text_col, keep_cols).filter("word != ''")


def explode_words(
    df: DataFrame,
    text_col: Column | str,
    stop_list: StopList,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per word occurrence, excluding stop words."""
    return stop_list.drop(explode_tokens(df, text_col, keep_cols))


def explode_distinct_words(
    df: DataFrame,
    text_col: Column | str,
    stop_list: StopList,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct word in each input row."""
    distinct_token_col = explode(array_distinct(tokens(text_col))).alias("word")
    return stop_list.drop(df.select(*keep_cols, distinct_token_col))


def with_word_arrays(
    df: DataFrame, text_col: Column | str, stop_list: StopList, id_cols: Sequence[str]
) -> DataFrame:
    """Add the array columns ``tokens`` and ``words`` to rows keyed by ``id_cols``."""
    return stop_list.with_words(df.withColumn("tokens", tokens(text_col)), id_cols)


def count_tokens(
    df: DataFrame, text_col: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count tokens as ``(*group_cols, word, count)``, partially aggregating before the shuffle."""
    return explode_tokens(df, text_col, group_cols).groupBy(*group_cols, "word").count()


def count_words(
    df: DataFrame,
    text_col: Column | str,
    stop_list: StopList,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count tokens as in ``count_tokens``, excluding stop words.

    Spark pushes the filter for a short stop list down to the scan; a long list is applied after
    aggregation.
    """
    return stop_list.drop(count_tokens(df, text_col, group_cols))


def count_elements(df: DataFrame, array_col: str) -> DataFrame:
    """Return ``(word, count)`` for the already tokenized text in ``array_col``."""
    return df.select(explode(array_col).alias("word")).groupBy("word").count()


def filter_by_words(
    df: DataFrame, words: Sequence[str], word_col: str = "word"
) -> DataFrame:
    """Return the rows whose ``word_col`` value is in ``words``."""
    return df.filter(is_one_of(word_col, words))


def top_words(counts: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``k`` most frequent words as ``(*group_cols, pos, word, count, ...)``."""
    extra_cols = [
        name for name in counts.columns if name not in (*group_cols, "word", "count")
    ]
    return top_k(counts, k, by_frequency(), group_cols).select(
        *group_cols, "pos", "word", "count", *extra_cols
    )


def vocabulary(counts: DataFrame, size: int) -> list[str]:
    """Collect the ``size`` most frequent words into a list, most frequent first."""
    return [
        row.word for row in counts.orderBy(*by_frequency()).select("word").take(size)
    ]
