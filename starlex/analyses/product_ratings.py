"""Per-product rating statistics: overall profiles, monthly history and review burst detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    month,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from starlex.defaults import MIN_REVIEWS, RATINGS
from starlex.functions.calendar import utc_day, utc_month
from starlex.operators.ratings import mean_rating, product_stats, rating_totals


def rating_profiles(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Return each product's review count, mean rating and rating histogram.

    ``enough`` flags products with at least ``min_reviews`` reviews.
    """
    histogram = {f"stars_{r}": count_if(col("overall") == r) for r in RATINGS}
    stats = product_stats(
        reviews, *(count.alias(name) for name, count in histogram.items())
    )
    has_min_reviews = col("num") >= min_reviews
    return stats.select(
        "asin", "num", "rated", "avg", *histogram, has_min_reviews.alias("enough")
    )


def _totals_per_period(reviews: DataFrame, period: Column) -> DataFrame:
    """Pre-aggregate by product and period so windows run over periods rather than reviews."""
    dated_reviews = reviews.filter("asin IS NOT NULL AND reviewed_at IS NOT NULL")
    return dated_reviews.groupBy("asin", period).agg(*rating_totals())


def _mean_over(window: WindowSpec) -> Column:
    return try_divide(F.sum("stars").over(window), F.sum("rated").over(window))


def rating_history(reviews: DataFrame, recent_months: int = 3) -> DataFrame:
    """Return each product's monthly and cumulative review count and mean rating by UTC month.

    ``recent_avg`` is the rolling mean over the last ``recent_months`` calendar months.
    """
    month_window = Window.partitionBy("asin").orderBy("month_no")
    cumulative_window = month_window.rangeBetween(Window.unboundedPreceding, 0)
    return (
        _totals_per_period(reviews, utc_month("reviewed_at").alias("month"))
        .withColumn("month_no", 12 * year("month") + month("month"))
        .select(
            "asin",
            "month",
            "num",
            mean_rating().alias("avg"),
            F.sum("num").over(cumulative_window).alias("running_num"),
            _mean_over(cumulative_window).alias("running_avg"),
            _mean_over(month_window.rangeBetween(1 - recent_months, 0)).alias(
                "recent_avg"
            ),
        )
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 10, prior_days: int = 28
) -> DataFrame:
    """Find UTC days on which a product's review count spikes.

    The count must reach ``min_reviews`` and exceed the total for the previous ``prior_days`` days.
    """
    lookback_window = (
        Window.partitionBy("asin").orderBy("day_no").rangeBetween(-prior_days, -1)
    )
    return (
        _totals_per_period(reviews, utc_day("reviewed_at").alias("day"))
        .withColumn("day_no", unix_date("day"))
        .select(
            "asin",
            "day",
            "num",
            mean_rating().alias("avg"),
            zeroifnull(F.sum("num").over(lookback_window)).alias("prior_num"),
            _mean_over(lookback_window).alias("prior_avg"),
        )
        .filter((col("num") >= min_reviews) & (col("num") > col("prior_num")))
    )
