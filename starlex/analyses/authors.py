"""Reviewer activity, and how each reviewer's ratings compare with those of other reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from starlex.defaults import RATINGS
from starlex.functions.calendar import utc_day
from starlex.functions.ratings import star_rating
from starlex.operators.joins import lookup
from starlex.operators.ratings import with_rating


def author_profiles(reviews: DataFrame) -> DataFrame:
    """Return each reviewer's review count, peak daily count, mean rating and ``gap``.

    ``gap`` is the mean absolute deviation from the consensus. A review's consensus is the mean
    rating everyone else gave the product, computed from the product totals minus the reviewer's.
    """
    attributed_reviews = reviews.filter(col("reviewer_id").isNotNull())
    rating = star_rating(col("overall"))
    product_aggs = F.count("*").alias("all_rated"), F.sum("rating").alias("all_stars")
    product_totals = with_rating(reviews).groupBy("asin").agg(*product_aggs)
    histogram = {f"given_{stars}": count_if(rating == stars) for stars in RATINGS}
    reviewer_product_totals = attributed_reviews.groupBy("reviewer_id", "asin").agg(
        F.count("*").alias("num"),
        F.count(rating).alias("rated"),
        F.sum(rating).alias("stars"),
        *(count.alias(name) for name, count in histogram.items()),
    )
    consensus = try_divide(
        col("all_stars") - col("stars"), col("all_rated") - col("rated")
    )
    num_compared = F.sum(when(consensus.isNotNull(), col("rated")).otherwise(0))
    abs_deviation = sum(
        col(name) * F.abs(stars - consensus) for name, stars in zip(histogram, RATINGS)
    )
    profiles = (
        lookup(reviewer_product_totals, product_totals, "asin", how="left")
        .groupBy("reviewer_id")
        .agg(
            F.sum("num").alias("num"),
            F.count("asin").alias("asins"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg"),
            num_compared.alias("compared"),
            try_divide(F.sum(col("rated") * consensus), num_compared).alias(
                "others_avg"
            ),
            try_divide(F.sum(abs_deviation), num_compared).alias("gap"),
        )
    )
    dated_count = F.count("reviewed_at").alias("num")
    daily_counts = attributed_reviews.groupBy(
        "reviewer_id", utc_day("reviewed_at")
    ).agg(dated_count)
    peak_counts = daily_counts.groupBy("reviewer_id").agg(
        F.max("num").alias("busiest_day_num")
    )
    return profiles.join(peak_counts, "reviewer_id").select(
        "reviewer_id",
        "num",
        "asins",
        "busiest_day_num",
        "avg",
        "compared",
        "others_avg",
        "gap",
    )
