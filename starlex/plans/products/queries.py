"""Queries over the products, ratings and categories in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starlex.analyses import accounting, audiences, contests, product_ratings
from starlex.analyses.authors import author_profiles
from starlex.analyses.export_profile import category_tree
from starlex.defaults import MIN_REVIEWS
from starlex.sources.tables import Tables
from starlex.sources.views import query_views

# Group products by mean rating first to count the winners without a window or self-join.
BEST_RATINGS_STATEMENT = """
WITH qualified AS (
    SELECT asin, count(*) AS num, avg(overall) FILTER (WHERE abs(overall) < double('inf')) AS avg
    FROM items
    GROUP BY asin
    HAVING num >= :min_reviews AND avg IS NOT NULL
),
memberships AS (
    SELECT DISTINCT asin, category
    FROM metadata LATERAL VIEW explode(categories) AS category
    WHERE category IS NOT NULL
),
levels AS (
    SELECT category, avg, count(*) AS products, sum(num) AS reviews
    FROM qualified JOIN memberships USING (asin)
    GROUP BY category, avg
)
SELECT category, sum(products) AS contenders, sum(reviews) AS review_total,
       max(avg) AS best_avg, max_by(products, avg) AS winners
FROM levels
GROUP BY category
"""


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, mean rating and rating histogram of each reviewed product."""
    return product_ratings.rating_profiles(Tables(spark, data_dir).reviews())


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly history of each product's review count and mean rating."""
    return product_ratings.rating_history(Tables(spark, data_dir).reviews())


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a product's daily review count, which may distort its mean rating."""
    return product_ratings.review_bursts(Tables(spark, data_dir).reviews())


def qualified_products_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listings of products with at least 100 reviews globally by mean rating."""
    tables = Tables(spark, data_dir)
    return contests.ranked_listings(tables.reviews(), tables.products())


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings eligible for the category report, flagging the top-rated per category."""
    tables = Tables(spark, data_dir)
    return contests.eligible_category_listings(tables.reviews(), tables.products())


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = BEST_RATINGS_STATEMENT
) -> DataFrame:
    """Run SQL on the ``items`` and ``metadata`` views (default: top mean rating per category)."""
    tables = Tables(spark, data_dir)
    return query_views(
        tables.reviews(), tables.products(), statement, {"min_reviews": MIN_REVIEWS}
    )


def category_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated products in each catalog category, including ties."""
    tables = Tables(spark, data_dir)
    return contests.leaderboards(tables.reviews(), tables.products())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category winners for a range of minimum review counts."""
    tables = Tables(spark, data_dir)
    return contests.threshold_sweep(tables.reviews(), tables.products())


def damped_rating_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products per category by Bayesian average, with no review threshold.

    Means based on few reviews are shrunk toward the category mean.
    """
    tables = Tables(spark, data_dir)
    return contests.top_products_by_bayesian_average(
        tables.reviews(), tables.products()
    )


def one_vote_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category winners using only the latest review per reviewer and product."""
    tables = Tables(spark, data_dir)
    return contests.deduplicated_winners(tables.reviews(), tables.products())


def category_winners_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category winners as of the end of each year."""
    tables = Tables(spark, data_dir)
    return contests.cumulative_winners_by_year(tables.reviews(), tables.products())


def category_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, products and reviewers by category and rating, with deduplicated subtotals."""
    tables = Tables(spark, data_dir)
    return accounting.category_rating_totals(tables.reviews(), tables.products())


def catalog_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ASIN qualifies for the category report and, if not, why."""
    tables = Tables(spark, data_dir)
    return accounting.audit_catalog(tables.reviews(), tables.products())


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products sharing the most reviewers with each frequently reviewed product."""
    return audiences.co_reviewed(Tables(spark, data_dir).reviews())


def co_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently reviewed products by shared reviewers."""
    return audiences.cluster_products_by_reviewers(Tables(spark, data_dir).reviews())


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, reviews and ratings per node of the product export's category tree."""
    tables = Tables(spark, data_dir)
    return category_tree(
        tables.product_dump().withColumnRenamed("doc", "line"), tables.reviews()
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's review volume, review rate and deviation from others' ratings."""
    return author_profiles(Tables(spark, data_dir).reviews())
