"""Approximate aggregations using sketches whose size does not grow with the input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from starlex.functions.calendar import utc_year
from starlex.operators.catalog import category_memberships
from starlex.operators.ratings import product_stats, with_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_words

ALL = 0
_HLL_LOG_SIZE = 14
_TASKS_PER_MERGE = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a key that groups a few hundred partitions for the first stage of a two-stage merge.

    Without it, one task would have to merge a sketch from every task of the scan.
    """
    return df.withColumn("merge_group", floor(spark_partition_id() / _TASKS_PER_MERGE))


def frequent_words(
    reviews: DataFrame, stop_list: StopList, inverse_support: int = 1000
) -> DataFrame:
    """Find each rating's heavy hitters: words with a frequency of at least ``1 / inverse_support``.

    A frequent-items sketch that tracks ``m`` words has an error below ``3 / m`` of the total.
    Here that is under a tenth of the threshold, so filtering at three quarters of the threshold
    keeps every frequent word and excludes words at half the threshold or below.
    """
    max_tracked = 30 * inverse_support
    max_reported = 2 * inverse_support
    words = explode_words(with_rating(reviews), "review_text", stop_list, ["rating"])
    return (
        _with_merge_group(words)
        .groupBy("rating", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
        .groupBy("rating")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .withColumn("leaders", expr(f"approx_top_k_estimate(sketch, {max_reported})"))
        .select("rating", inline("leaders").alias("word", "estimate"), "total")
        .filter(col("estimate") >= 0.75 * col("total") / inverse_support)
    )


def vocabulary_sketches(reviews: DataFrame, stop_list: StopList) -> DataFrame:
    """Return ``(rating, year, total, sketch)`` with a 16 kB HyperLogLog word sketch per group."""
    dated = reviews.filter("reviewed_at IS NOT NULL").withColumn(
        "year", utc_year("reviewed_at")
    )
    words = explode_words(
        with_rating(dated), "review_text", stop_list, ["rating", "year"]
    )
    return (
        _with_merge_group(words)
        .groupBy("rating", "year", "merge_group")
        .agg(
            count("*").alias("total"),
            hll_sketch_agg("word", _HLL_LOG_SIZE).alias("sketch"),
        )
        .groupBy("rating", "year")
        .agg(F.sum("total").alias("total"), hll_union_agg("sketch").alias("sketch"))
    )


def vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts by rating and year. A rating or year of 0 marks a total."""
    return (
        sketches.cube("rating", "year")
        .agg(
            F.sum("total").alias("total"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .filter(col("total").isNotNull())
        .fillna(ALL, ["rating", "year"])
    )


@dataclass(frozen=True)
class CountMin:
    """A Count-Min sketch stored as a table of ``depth * width`` counters ``(cell, hits)``.

    The sketch never underestimates. The error exceeds ``c / width`` of the total word count with
    probability below ``c ** -depth``; with the defaults, it exceeds 0.01% of the total for fewer
    than one word in 10,000. Sketches with the same dimensions merge by summing their counters.
    """

    depth: int = 5
    width: int = 1 << 16

    def _cells(self) -> Column:
        cells = (
            row * self.width + pmod(xxhash64("word", lit(row)), lit(self.width))
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")

    def summarize(self, words: DataFrame) -> DataFrame:
        """Build the counter table from a DataFrame with one row per ``word`` occurrence."""
        zeros = words.sparkSession.range(self.depth * self.width).select("id", lit(0))
        hits = words.select(self._cells(), lit(1).alias("hits"))
        return hits.union(zeros).groupBy("cell").agg(F.sum("hits").alias("hits"))

    def estimate(self, counters: DataFrame, words: DataFrame) -> DataFrame:
        """Add an ``estimate`` column with the approximate count of each distinct ``word``."""
        probes = words.select("*", self._cells()).join(broadcast(counters), "cell")
        return probes.groupBy(*words.columns).agg(F.min("hits").alias("estimate"))


def category_quantiles(
    reviews: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of product review counts and mean ratings per category.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        product_stats(reviews)
        .filter(col("avg").isNotNull())
        .join(category_memberships(products, None), "asin")
        .groupBy("category")
        .agg(
            count("*").alias("asins"),
            percentile_approx("num", fractions, accuracy).alias("num_value"),
            percentile_approx("avg", fractions, accuracy).alias("avg_value"),
        )
    )
    exploded = inline(
        arrays_zip(lit(list(percentiles)).alias("percent"), "num_value", "avg_value")
    )
    return quantiles.select("category", "asins", exploded).select(
        "category", "percent", "asins", "num_value", "avg_value"
    )
