"""Pipeline steps that derive the category winners from the reviews and product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from starlex.functions.formatting import format_mean, tsv_line
from starlex.functions.ratings import star_rating
from starlex.operators import catalog
from starlex.operators.ranking import number_rows, top_k
from starlex.operators.ratings import product_stats, products_with_min_reviews
from starlex.sources.tables import Tables

_CANDIDATE_COLUMNS = ["category", "meta_id", "asin", "title", "num", "avg"]


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return catalog.candidates(tables.reviews(), tables.products())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the review columns used by the category report."""
    return Tables(spark, data_dir).reviews().select("review_id", "asin", "overall")


def coerce_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's ``overall`` value and the star rating it maps to, if any."""
    reviews = Tables(spark, data_dir).reviews()
    return reviews.select(
        "review_id", "overall", star_rating(col("overall")).alias("rating")
    )


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per product, including duplicate and unrated reviews."""
    return product_stats(Tables(spark, data_dir).reviews()).select("asin", "num")


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean rating, or null if it has no finite mean."""
    return product_stats(Tables(spark, data_dir).reviews()).select("asin", "avg")


def min_review_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with at least 100 reviews."""
    return products_with_min_reviews(Tables(spark, data_dir).reviews()).select(
        "asin", "num"
    )


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean rating in one aggregation for products with enough reviews."""
    return products_with_min_reviews(Tables(spark, data_dir).reviews())


def join_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products with enough reviews to their listings, dropping products without a listing."""
    columns = ["meta_id", "asin", "title", "categories", "num", "avg"]
    return _candidates(spark, data_dir).select(*columns)


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing into one row per report category it belongs to."""
    listings = catalog.explode_categories(Tables(spark, data_dir).products())
    return listings.select("category", "meta_id", "asin", "title")


def labelled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates from all four categories, each labelled with its category."""
    return catalog.rated_candidates_by_category(_candidates(spark, data_dir)).select(
        *_CANDIDATE_COLUMNS
    )


def sort_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with enough reviews by descending mean rating."""
    stats = products_with_min_reviews(Tables(spark, data_dir).reviews())
    ranked = number_rows(stats, [desc_nulls_last("avg"), "asin"])
    return ranked.select("pos", "asin", "num", "avg")


def first_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single top-ranked candidate in each category."""
    candidates = catalog.rated_candidates_by_category(_candidates(spark, data_dir))
    return top_k(candidates, 1, catalog.by_rating(), ["category"]).select(
        *_CANDIDATE_COLUMNS
    )


def best_rating_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest mean rating in each category."""
    return catalog.best_ratings(_candidates(spark, data_dir))


def best_per_group_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates with the highest mean rating in their category, including ties."""
    return catalog.category_winners(_candidates(spark, data_dir))


def match_best_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each category's highest mean against listings of any category, as legacy reports did."""
    return catalog.matching_best_ratings(_candidates(spark, data_dir))


def format_tsv_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product's ASIN, review count and mean rating as a TSV report line."""
    line = tsv_line("asin", "num", format_mean(col("avg")))
    return product_stats(Tables(spark, data_dir).reviews()).select(
        "asin", line.alias("line")
    )
