"""Full-text search over reviews, ranked by BM25."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    log,
    nullifzero,
    size,
    sort_array,
    substring,
)

from starlex.functions.text import is_one_of
from starlex.operators.joins import lookup
from starlex.operators.ranking import top_k
from starlex.operators.sizing import estimate_num_partitions
from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_tokens, with_word_arrays
from starlex.scratch import materialize, materialize_with_metrics, store_with_metrics
from starlex.session import configured
from starlex.sinks.output import VersionedOutput

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Maximum number of query terms to push down to the scan; above this, only a join is used.
_MAX_PUSHDOWN_WORDS = 10_000
# Parquet skips pages between query terms only if Spark pushes down one predicate per term. These
# are nested, so thousands would overflow the stack, and each would re-decode a file's dictionary.
_IN_FILTER_THRESHOLD = 500
_POINT_LOOKUP_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_IN_FILTER_THRESHOLD),
    "parquet.filter.dictionary.enabled": "false",
}
_POSTINGS_SCHEMA = (
    "word string, review_id bigint, count bigint, length int, initial string"
)


def _first_letter() -> Column:
    return substring("word", 1, 1).alias("initial")


def _with_word_runs(tokenized: DataFrame) -> DataFrame:
    """Run-length encode each review's sorted ``words`` as ``runs`` to count without a groupBy."""
    ends_sql = (
        "filter(sequence(1, size(words)), n -> NOT get(words, n - 1) <=> get(words, n))"
    )
    runs_sql = """transform(ends, (stop, n) ->
        struct(words[stop - 1] AS word, bigint(stop - nvl(get(ends, n - 1), 0)) AS count))"""
    return tokenized.withColumn("ends", expr(ends_sql)).select(
        "review_id", size("words").alias("length"), expr(runs_sql).alias("runs")
    )


def _build_postings(term_counts: DataFrame) -> DataFrame:
    """Explode term counts into one posting per review and distinct word."""
    words = term_counts.select("review_id", "length", inline("runs"))
    return words.select("word", "review_id", "length", "count", _first_letter())


class SearchIndex:
    """An inverted index, partitioned by first letter and sorted by word to minimize page reads."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._output = VersionedOutput(spark, path)

    def build(self, reviews: DataFrame, stop_list: StopList) -> "SearchIndex":
        """Index the words of every review, replacing any existing index."""
        tokenized = with_word_arrays(reviews, "review_text", stop_list, ["review_id"])
        length = nullifzero("length")
        # Persist the counts: range partitioning reads its input twice, first to sample the bounds.
        term_counts, metrics = store_with_metrics(
            _with_word_runs(
                tokenized.select("review_id", sort_array("words").alias("words"))
            ),
            uses=F.sum(length),
            reviews=count(length),
            mean_length=avg(length),
        )
        postings = _build_postings(term_counts)
        sort_cols = ["initial", "word", "review_id"]
        partitioned = postings.repartitionByRange(
            estimate_num_partitions(self._spark, metrics["uses"]), *sort_cols
        )
        corpus_stats = self._spark.range(1, numPartitions=1).select(
            lit(metrics["reviews"]).cast("bigint").alias("reviews"),
            lit(metrics["mean_length"]).cast("double").alias("mean_length"),
        )
        with self._output.publishing() as path:
            sorted_postings = partitioned.sortWithinPartitions(*sort_cols)
            sorted_postings.write.partitionBy("initial").parquet(f"{path}/postings")
            corpus_stats.write.parquet(f"{path}/totals")
        return self

    def search(
        self, queries: DataFrame, key_col: str, text_col: str, k: int = 10
    ) -> DataFrame:
        """Return each query's top ``k`` reviews by BM25 as ``(key_col, pos, review_id, score)``."""
        path = self._output.path()
        num_reviews, mean_length = self._spark.read.parquet(f"{path}/totals").first()
        query_terms = materialize(
            explode_tokens(queries, text_col, [key_col]).distinct()
        )
        distinct_terms = query_terms.select("word").distinct()
        postings = self._spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")
        terms = [row.word for row in distinct_terms.take(_MAX_PUSHDOWN_WORDS + 1)]
        if len(terms) <= _MAX_PUSHDOWN_WORDS:
            initials = sorted({term[0] for term in terms})
            postings = postings.filter(
                is_one_of("initial", initials) & is_one_of("word", terms)
            )
        else:
            postings = lookup(postings, distinct_terms, "word", how="left_semi")
        # Materialize the matching postings, which are read for both counting and scoring.
        with configured(
            self._spark,
            _POINT_LOOKUP_CONF if len(terms) <= _IN_FILTER_THRESHOLD else {},
        ):
            postings = materialize(postings.drop("initial"))

        doc_freqs = postings.groupBy("word").agg(count("*").alias("holders"))
        idf = log((num_reviews + 1) / (col("holders") + 0.5))
        length_norm = _K1 * (1 - _B + _B * col("length") / lit(mean_length))
        term_score = idf * (_K1 + 1) * col("count") / (col("count") + length_norm)
        # Decimal sums are order-independent, so identical reviews get exactly the same score.
        score = F.sum(term_score.cast("decimal(24,18)")).cast("double").alias("score")
        matched_terms, metrics = materialize_with_metrics(
            query_terms.join(doc_freqs, "word"), hits=F.sum("holders")
        )
        hits = lookup(postings, matched_terms, "word", key_counts=doc_freqs)
        partitioned = hits.repartition(
            estimate_num_partitions(self._spark, metrics["hits"]), key_col, "review_id"
        )
        scores = partitioned.groupBy(key_col, "review_id").agg(score)
        top_reviews = top_k(scores, k, [desc("score"), "review_id"], [key_col])
        return top_reviews.select(key_col, "pos", "review_id", "score")
