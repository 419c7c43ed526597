"""Test how much data the recommender sends to the driver."""

from starlex.models.recommender import recommend
from tests.support import new_session
from tests.usage import usage_of


def test_user_tables_are_not_collected_to_driver(spark):
    spark = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_users = 40_000
    reviews_df = spark.range(2 * num_users).selectExpr(
        "greatest(id div 2, 2) AS reviewer_id", "concat('P', id % 31) AS asin"
    )
    with usage_of(spark) as usage:
        rows = recommend(reviews_df, passes=2).collect()
    assert sorted(row[:2] for row in rows) == [(2, pos) for pos in range(1, 11)]
    assert usage.driver_bytes < 4 * num_users
