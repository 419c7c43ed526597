"""Review aggregates that are maintained incrementally by adding and retracting counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from starlex.defaults import MIN_REVIEWS, RATING_TOP_WORDS
from starlex.functions.ratings import finite
from starlex.operators.ratings import with_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_words, top_words


@dataclass(frozen=True)
class CountAggregate:
    """A grouped count over reviews. Counts are integers, so retractions are exact.

    ``keys`` maps the grouping columns to their types. ``occurrences`` expands reviews to one row
    per item to count, preserving their other columns; it reads only the listed review ``fields``.
    """

    name: str
    fields: tuple[str, ...]
    keys: dict[str, str]
    occurrences: Callable[[DataFrame], DataFrame]

    @property
    def schema(self) -> str:
        return (
            "".join(f"{name} {dtype}, " for name, dtype in self.keys.items())
            + "count bigint"
        )

    def count(
        self,
        signed_reviews: DataFrame,
        prev_counts: DataFrame | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Add reviews whose ``sign`` is 1 to ``prev_counts`` and retract those with -1."""
        deltas = self.occurrences(signed_reviews).select(
            *self.keys, *by, col("sign").alias("count")
        )
        return self.total(
            deltas if prev_counts is None else deltas.unionByName(prev_counts), by
        )

    def total(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        sums = counts.groupBy(*self.keys, *by).agg(F.sum("count").alias("count"))
        return sums.filter("count != 0")


def product_ratings() -> CountAggregate:
    """Define an aggregate of review counts by product and rating; invalid ratings map to null.

    Storing counts avoids the floating-point error that a running sum of ratings would accumulate.
    """
    return CountAggregate(
        "product_ratings",
        ("asin", "overall"),
        {"asin": "string", "overall": "double"},
        lambda reviews: reviews.filter("asin IS NOT NULL").withColumn(
            "overall", finite(col("overall"))
        ),
    )


def rating_words(stop_list: StopList) -> CountAggregate:
    """Define an aggregate of word counts by star rating."""
    return CountAggregate(
        "rating_words",
        ("overall", "review_text"),
        {"rating": "int", "word": "string"},
        lambda reviews: explode_words(
            with_rating(reviews), "review_text", stop_list, ["rating", *reviews.columns]
        ),
    )


def product_stats_change(
    counts: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute each product's base and current count and mean from ``product_ratings`` counts.

    ``crossing`` shows whether it ``entered`` or ``left`` the set that meets ``min_reviews``.
    """

    def weighted_mean(count_col: str) -> Column:
        num_rated = F.sum(when(col("overall").isNotNull(), col(count_col)))
        return try_divide(F.sum(col("overall") * col(count_col)), num_rated)

    was_eligible = col("old_num") >= min_reviews
    is_eligible = col("num") >= min_reviews
    crossing = (
        when(is_eligible & ~was_eligible, "entered")
        .when(was_eligible & ~is_eligible, "left")
        .otherwise("none")
    )
    stats = counts.groupBy("asin").agg(
        F.sum("old_count").alias("old_num"),
        weighted_mean("old_count").alias("old_avg"),
        F.sum("count").alias("num"),
        weighted_mean("count").alias("avg"),
    )
    return stats.withColumn("crossing", crossing)


def current_top_words(counts: DataFrame, k: int = RATING_TOP_WORDS) -> DataFrame:
    """Return the top ``k`` words per rating from ``rating_words`` counts, with ``old_count``."""
    return top_words(counts.filter("count > 0"), k, ["rating"])
