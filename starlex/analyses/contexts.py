"""Word co-occurrence and context for a corpus with schema ``(file_name, line_no, line_text)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
    transform,
    try_element_at,
    when,
)

from starlex.functions.text import sliding_windows, tokens
from starlex.operators.joins import lookup, measure_stored
from starlex.operators.linear import solve_symmetric
from starlex.operators.sequences import with_previous_non_null, split_into_passages
from starlex.operators.stop_list import StopList
from starlex.operators.words import count_words, vocabulary, with_word_arrays
from starlex.scratch import materialize, materialize_with_metrics


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``tokens``. Recomputing them is cheaper than materializing them."""
    return lines.select("file_name", "line_no", tokens("line_text").alias("tokens"))


def collocations(
    lines: DataFrame, stop_list: StopList, min_count: int = 5
) -> DataFrame:
    """Return bigram counts and their ``lift``, the ratio of observed to expected count.

    A bigram may span line breaks, but not files or stop words. Bigrams within a line are counted
    locally; only each line's first and last tokens are sorted into file order.
    """
    tokenized = _tokenize_lines(lines)
    # A line's last token is paired with null here, so these counts sum to the unigram counts.
    within_lines = tokenized.select(
        inline(sliding_windows("tokens", "first_word", "second_word"))
    )
    within_lines = materialize(
        within_lines.groupBy("first_word", "second_word").count()
    )
    boundary_tokens = tokenized.select(
        "file_name",
        "line_no",
        get("tokens", 0).alias("second_word"),
        try_element_at("tokens", lit(-1)).alias("last_token"),
    )
    across_lines = with_previous_non_null(
        materialize(boundary_tokens), col("last_token"), "first_word"
    )
    bigrams = (
        within_lines.union(across_lines.select("first_word", "second_word", lit(1)))
        .filter("first_word IS NOT NULL AND second_word IS NOT NULL")
        .groupBy("first_word", "second_word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    bigrams = stop_list.drop(stop_list.drop(bigrams, "first_word"), "second_word")

    unigrams = within_lines.groupBy("first_word").agg(F.sum("count").alias("count"))
    unigrams, totals = materialize_with_metrics(
        stop_list.drop(unigrams, "first_word"), words=F.sum("count")
    )
    frequent = measure_stored(unigrams.filter(col("count") >= min_count))
    for side in ("first", "second"):
        bigrams = lookup(
            bigrams, frequent.renamed(f"{side}_word", f"{side}_count"), f"{side}_word"
        )
    expected_count = (
        col("first_count").cast("double") * col("second_count") / lit(totals["words"])
    )
    lift = col("count") / expected_count
    return bigrams.select("first_word", "second_word", "count", lift.alias("lift"))


def concordance(
    lines: DataFrame, stop_list: StopList, num_keywords: int = 20, width: int = 5
) -> DataFrame:
    """Return each occurrence of the most frequent words, with up to ``width`` tokens on each side.

    Context includes stop words and spans line breaks, but never crosses a file boundary.
    """
    keywords = vocabulary(count_words(lines, "line_text", stop_list), num_keywords)

    def index_if_keyword(token: Column, i: Column) -> Column:
        return when(
            token.isin(keywords) & (i >= col("own_from")) & (i < col("own_until")), i
        )

    def build_occurrence(i: Column) -> Column:
        left_width = least(i, lit(width))
        return struct(
            (col("offset") + i + 1).alias("token_no"),
            get("line_nos", i).alias("line_no"),
            get("tokens", i).alias("word"),
            array_join(F.slice("tokens", i - left_width + 1, left_width), " ").alias(
                "left_text"
            ),
            array_join(F.slice("tokens", i + 2, width), " ").alias("right_text"),
        )

    occurrences = transform(
        array_compact(transform("tokens", index_if_keyword)), build_occurrence
    )
    return split_into_passages(_tokenize_lines(lines), width).select(
        "file_name", inline(occurrences)
    )


def word_graph_edges(lines: DataFrame, stop_list: StopList) -> DataFrame:
    """Return ``(word, neighbour, weight)`` edges in both directions for distinct adjacent words.

    ``weight`` is the co-occurrence count. Stop words are skipped, and edges never span lines.
    """
    id_cols = ["file_name", "line_no"]
    left, right = col("left"), col("right")
    symmetric_edges = stack(lit(2), left, right, right, left).alias("word", "neighbour")
    return (
        with_word_arrays(lines, "line_text", stop_list, id_cols)
        .select(inline(sliding_windows("words", "left", "right")))
        .filter(left != right)
        .groupBy(least(left, right).alias("left"), greatest(left, right).alias("right"))
        .agg(count("*").alias("weight"))
        .select(symmetric_edges, "weight")
    )


def word_centrality(
    lines: DataFrame, stop_list: StopList, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over ``word_graph_edges``. Scores average 1.

    With ``x = score / strength`` the fixed point is the symmetric linear system
    ``strength * x - damping * W x = 1 - damping``, which the conjugate gradient method solves in
    far fewer passes than power iteration.
    """
    edges = materialize(word_graph_edges(lines, stop_list))
    nodes = edges.groupBy("word").agg(F.sum("weight").alias("strength"))
    equations = nodes.select(
        "*",
        col("word").alias("node"),
        col("strength").alias("diagonal"),
        lit(1 - damping).alias("target"),
    )
    off_diagonal = edges.select(
        col("word").alias("node"),
        col("neighbour").alias("other"),
        (-damping * col("weight")).alias("coefficient"),
    )
    score = col("solution") * col("strength")
    return solve_symmetric(equations, off_diagonal).select(
        "word", "strength", score.alias("score")
    )
