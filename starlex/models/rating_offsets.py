"""Baseline rating model: a global mean plus per-product and per-author offsets (bias terms)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when, zeroifnull

from starlex.defaults import RATINGS
from starlex.operators.joins import HotKeySplit, lookup
from starlex.operators.linear import solve_diagonal_minus_gram
from starlex.scratch import store, store_with_metrics
from starlex.sinks.output import VersionedOutput

_LOWEST = float(min(RATINGS))
_HIGHEST = float(max(RATINGS))
_PRODUCTS_SCHEMA = "asin string, rated bigint, avg double, product_offset double"
_AUTHORS_SCHEMA = "reviewer_id bigint, author_offset double"


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a product, an author and an in-range rating, which may be fractional."""
    with_ids = reviews.filter("asin IS NOT NULL AND reviewer_id IS NOT NULL")
    in_range = with_ids.filter(col("overall").between(_LOWEST, _HIGHEST))
    return in_range.select("review_id", "asin", "reviewer_id", "overall")


@dataclass(frozen=True)
class RatingOffsets:
    """Ridge regression of ratings on author and product.

    A product's offset is corrected for author bias, and shrunk toward zero if the product has
    few reviews.
    """

    mean: float
    products: DataFrame
    authors: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, l2_penalty: float = 10.0, tolerance: float = 1e-8
    ) -> "RatingOffsets":
        """Fit the offsets on the output of ``filter_valid_ratings``.

        The loss is the squared error plus ``l2_penalty`` times the sum of squared offsets.
        The normal equations have one unknown per product and per author, coupled by every review.
        An author's offset is determined by the offsets of their products, so the author unknowns
        are eliminated exactly (Schur complement) and only the product system is solved.
        """
        pairs, metrics = store_with_metrics(
            ratings.groupBy("asin", "reviewer_id").agg(
                F.count("*").alias("times"), F.sum("overall").alias("stars")
            ),
            mean=F.sum("stars") / F.sum("times"),
        )
        mean = metrics["mean"] or (_LOWEST + _HIGHEST) / 2
        count = col("times")
        residual = F.sum("stars") - mean * F.sum(count)
        authors = store(
            pairs.groupBy("reviewer_id").agg(
                F.count("*").alias("products"),
                (F.sum(count) + l2_penalty).alias("inertia"),
                residual.alias("surplus"),
            )
        )
        by_author = HotKeySplit.of(
            pairs, ["reviewer_id"], authors.drop("inertia", "surplus")
        )
        with_author_stats = store(by_author.join(authors.hint("shuffle_hash")))
        # Single-product authors add no off-diagonal terms; they only lower that product's diagonal.
        correction = F.sum(
            when(col("products") == 1, count * count / col("inertia")).otherwise(0)
        )
        equations = with_author_stats.groupBy(col("asin").alias("node")).agg(
            F.sum(count).alias("rated"),
            (F.sum("stars") / F.sum(count)).alias("avg"),
            (F.sum(count) + l2_penalty - correction).alias("diagonal"),
            (residual - F.sum(count * col("surplus") / col("inertia"))).alias("target"),
        )
        factors = with_author_stats.filter("products > 1").selectExpr(
            "asin AS node",
            "reviewer_id AS link",
            "times / sqrt(inertia) AS coefficient",
        )
        solution = solve_diagonal_minus_gram(equations, factors, tolerance)
        products = store(
            solution.selectExpr(
                "node AS asin", "rated", "avg", "solution AS product_offset"
            )
        )
        by_product = HotKeySplit.of(pairs, ["asin"], products.select("asin", "rated"))
        offset = (residual - F.sum(count * col("product_offset"))) / (
            F.sum(count) + l2_penalty
        )
        with_offsets = by_product.join(products.select("asin", "product_offset"))
        author = col("reviewer_id").try_cast("bigint").alias("reviewer_id")
        return cls(
            mean,
            products,
            with_offsets.groupBy(author).agg(offset.alias("author_offset")),
        )

    def save(self, model_dir: str) -> None:
        spark = self.products.sparkSession
        with VersionedOutput(spark, model_dir).publishing() as path:
            mean = spark.range(1, numPartitions=1).select(lit(self.mean).alias("mean"))
            mean.write.parquet(f"{path}/mean")
            self.products.write.parquet(f"{path}/products")
            self.authors.write.parquet(f"{path}/authors")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RatingOffsets":
        path = VersionedOutput(spark, model_dir).path()
        return cls(
            spark.read.schema("mean double").parquet(f"{path}/mean").first().mean,
            spark.read.schema(_PRODUCTS_SCHEMA).parquet(f"{path}/products"),
            spark.read.schema(_AUTHORS_SCHEMA).parquet(f"{path}/authors"),
        )

    def adjusted_means(self) -> DataFrame:
        """Return each product's raw mean rating and its mean adjusted for author bias."""
        adjusted = self.mean + col("product_offset")
        return self.products.select("asin", "rated", "avg", adjusted.alias("adjusted"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to ``(asin, reviewer_id)`` rows; unseen ids get no offset."""
        joined = lookup(
            pairs, self.products.select("asin", "product_offset"), "asin", how="left"
        )
        joined = lookup(joined, self.authors, "reviewer_id", how="left")
        prediction = (
            self.mean + zeroifnull("product_offset") + zeroifnull("author_offset")
        )
        clamped = least(greatest(prediction, lit(_LOWEST)), lit(_HIGHEST))
        return joined.select(*pairs.columns, clamped.alias("predicted"))
