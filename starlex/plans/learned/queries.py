"""Queries that train a model on a data folder and apply it.

Predictive models are trained without the holdout set, saved, and reloaded for inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starlex.defaults import CORPUS_TOP_WORDS
from starlex.functions.ratings import star_rating
from starlex.models import categories, clusters
from starlex.models.holdout import is_held_out
from starlex.models.naive_bayes import NaiveBayes
from starlex.models.polarity import PolarityModel, with_polarity
from starlex.models.rating_offsets import RatingOffsets, filter_valid_ratings
from starlex.models.recommender import recommend
from starlex.models.star_rating import fit_star_model, predict_stars
from starlex.operators.words import with_word_arrays
from starlex.scratch import materialize, create_scratch_folder
from starlex.sinks.output import VersionedOutput
from starlex.sources.tables import Tables

# Fitting the offsets to a tighter tolerance does not change the predicted star rating.
_PREDICTION_TOLERANCE = 1e-3


def rating_from_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from word counts for held-out reviews and those without a valid rating."""
    tables = Tables(spark, data_dir)
    reviews = tables.review_texts()
    stop_list = tables.stop_list()
    model_dir = create_scratch_folder(spark, "model")
    fit_star_model(reviews.filter(~is_held_out()), stop_list).save(model_dir)
    reviews_to_score = reviews.filter(
        is_held_out() | star_rating(col("overall")).isNull()
    )
    model = NaiveBayes.load(spark, model_dir)
    return predict_stars(model, reviews_to_score, stop_list).dropna(subset="predicted")


def review_polarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out review is positive rather than negative."""
    tables = Tables(spark, data_dir)
    reviews = with_polarity(tables.review_texts())
    stop_list = tables.stop_list()
    model_dir = create_scratch_folder(spark, "model")
    PolarityModel.fit(reviews.filter(~is_held_out()), stop_list).save(spark, model_dir)
    scored = PolarityModel.load(spark, model_dir).score(
        reviews.filter(is_held_out()), stop_list
    )
    return scored.select("review_id", "label", "probability")


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from review text for uncategorized and held-out products."""
    tables = Tables(spark, data_dir)
    reviews = tables.review_texts()
    stop_list = tables.stop_list()
    products = materialize(
        categories.product_labels(tables.reviews(), tables.products())
    )
    is_training_row = col("label").isNotNull() & ~is_held_out("first_listing")
    model_dir = create_scratch_folder(spark, "model")
    categories.fit_category_model(
        reviews, products.filter(is_training_row), stop_list
    ).save(model_dir)
    products_to_score = products.filter(~is_training_row).select("asin", "label")
    return categories.predict_categories(
        NaiveBayes.load(spark, model_dir), reviews, products_to_score, stop_list
    )


def product_word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently reviewed products into eight clusters by their use of the top 500 words."""
    tables = Tables(spark, data_dir)
    profiles = clusters.build_word_profiles(tables.review_texts(), tables.stop_list())
    return clusters.cluster_profiles(profiles)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean product ratings adjusted for reviewer bias."""
    return RatingOffsets.fit(
        filter_valid_ratings(Tables(spark, data_dir).reviews())
    ).adjusted_means()


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each held-out review from reviewer and product offsets."""
    ratings = filter_valid_ratings(Tables(spark, data_dir).reviews())
    model_dir = create_scratch_folder(spark, "model")
    RatingOffsets.fit(
        ratings.filter(~is_held_out()), tolerance=_PREDICTION_TOLERANCE
    ).save(model_dir)
    return RatingOffsets.load(spark, model_dir).predict(ratings.filter(is_held_out()))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten new product recommendations per reviewer with at least five reviewed products."""
    recommendations = recommend(
        Tables(spark, data_dir).reviews().filter(~is_held_out())
    )
    return VersionedOutput(
        spark, create_scratch_folder(spark, "recommendations")
    ).write_table(recommendations)
