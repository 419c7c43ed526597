"""Analyze spelling variants merged by text normalization and the misspellings that remain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    substr,
    when,
)

from starlex.defaults import CORPUS_TOP_WORDS
from starlex.functions.text import clean_text, split_words
from starlex.operators.joins import broadcast_if_small, lookup
from starlex.operators.stop_list import StopList
from starlex.operators.words import by_frequency
from starlex.scratch import materialize, materialize_with_metrics

_WILDCARD = "?"


def _mode_with_count(column: str) -> Column:
    """Aggregate to the most frequent value and its count, breaking ties by ascending byte order."""
    mode = F.min(struct((-col("count")).alias("negated"), column))
    return struct(mode[column].alias("value"), (-mode["negated"]).alias("count"))


def raw_spellings(
    reviews: DataFrame, stop_list: StopList, k: int = CORPUS_TOP_WORDS
) -> DataFrame:
    """Summarize the raw spellings that normalize to each of the ``k`` most frequent words.

    ``altered`` counts the occurrences that had characters removed. Spellings are aggregated first,
    so each is normalized only once.
    """
    spellings = (
        reviews.select(explode(split_words("review_text")).alias("spelling"))
        .groupBy("spelling")
        .count()
        .withColumn("word", clean_text("spelling"))
    )
    has_removed_chars = octet_length("spelling") > octet_length("word")
    words = spellings.groupBy("word").agg(
        F.sum("count").alias("count"),
        count("*").alias("spellings"),
        F.sum(when(has_removed_chars, col("count")).otherwise(0)).alias("altered"),
        _mode_with_count("spelling").alias("top"),
    )
    # Materialize to block predicate pushdown, which would normalize every occurrence.
    return (
        stop_list.drop(materialize(words).filter("word != ''"))
        .orderBy(*by_frequency())
        .limit(k)
        .withColumns({"top_spelling": col("top.value"), "top_count": col("top.count")})
        .drop("top")
    )


def _edit_patterns(words: DataFrame, num_chars: int, replacement: str) -> DataFrame:
    """Replace ``num_chars`` characters at each offset, returning ``(word, count, pattern)``."""
    word = col("word")
    offset = col("_letters_before")
    pattern = concat(
        left(word, offset), lit(replacement), substr(word, offset + num_chars + 1)
    )
    offsets = explode(sequence(lit(0), F.length(word) - num_chars))
    return words.withColumn("_letters_before", offsets).select(
        "word", "count", _compact_pattern(pattern)
    )


def _compact_pattern(pattern: Column) -> Column:
    """Return the pattern or its MD5 digest, whichever is shorter."""
    return (
        when(octet_length(pattern) < 32, pattern)
        .otherwise(md5(pattern))
        .alias("pattern")
    )


def spelling_parents(
    counts: DataFrame, min_length: int = 5, ratio: int = 10
) -> DataFrame:
    """Map likely misspellings to their corrections, returning ``(word, parent)``.

    The parent is the most frequent word at edit distance 1 that is at least ``ratio`` times as
    frequent. Frequent words generate patterns by substituting a wildcard, inserting a wildcard or
    deleting a character. Rare words use their own spelling and their wildcard substitutions as
    join keys. Only the most frequent word for a pattern can be a parent, so candidates are reduced
    to one per pattern before the join, which avoids pairwise comparison.
    """
    length = col("length")
    words = counts.withColumn("length", F.length("word")).filter(length >= min_length)
    # Pattern generation is quadratic in word length. These bounds prune words that cannot match.
    count_bounds = (
        words.withColumn("length", explode(sequence(length - 1, length + 1)))
        .groupBy("length")
        .agg(F.max("count").alias("highest"), F.min("count").alias("lowest"))
    )
    words = lookup(words, count_bounds, "length")
    frequent = words.filter(col("count") >= ratio * col("lowest"))
    rare = words.filter(ratio * col("count") <= col("highest"))

    candidates = (
        _edit_patterns(frequent, 1, _WILDCARD)
        .union(_edit_patterns(frequent, 0, _WILDCARD))
        .union(_edit_patterns(frequent, 1, ""))
        .groupBy("pattern")
        .agg(_mode_with_count("word").alias("offer"))
    )
    return (
        _edit_patterns(rare, 1, _WILDCARD)
        .union(rare.select("word", "count", _compact_pattern(col("word"))))
        .join(broadcast_if_small(candidates), "pattern")
        .filter(col("offer.count") >= ratio * col("count"))
        .select("word", col("offer.value").alias("parent"), "offer.count")
        .groupBy("word")
        .agg(_mode_with_count("parent")["value"].alias("parent"))
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` to ``(word, parent)`` by pointer jumping, doubling the path length each pass."""
    paths = materialize(parents.withColumn("root", col("parent")))
    while True:
        next_hops = paths.select(col("word").alias("root"), col("root").alias("next"))
        paths, metrics = materialize_with_metrics(
            lookup(paths, next_hops, "root", how="left"), moved=count("next")
        )
        paths = paths.select("word", "parent", coalesce("next", "root").alias("root"))
        if not metrics["moved"]:
            return paths


def variant_groups(
    counts: DataFrame, min_length: int = 5, ratio: int = 10
) -> DataFrame:
    """Return each word with its ``parent``, its canonical ``root`` and its group's total count."""
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or parents could form a cycle")
    counts = materialize(counts)
    variants = _resolve_roots(spelling_parents(counts, min_length, ratio))
    resolved = materialize(
        counts.join(variants, "word", "left").withColumn(
            "root", coalesce("root", "word")
        )
    )
    totals = resolved.groupBy("root").agg(F.sum("count").alias("root_count"))
    return lookup(resolved, totals, "root").select(
        "word", "count", "parent", "root", "root_count"
    )
