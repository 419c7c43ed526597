"""Star rating prediction from review text using naive Bayes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starlex.functions.ratings import star_rating
from starlex.models.naive_bayes import NaiveBayes
from starlex.operators.ratings import with_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import explode_words


def fit_star_model(reviews: DataFrame, stop_list: StopList) -> NaiveBayes:
    """Fit a classifier on the reviews that have a valid star rating."""
    rated = with_rating(reviews).withColumnRenamed("rating", "label")
    return NaiveBayes.fit(
        rated, explode_words(rated, "review_text", stop_list, ["label"])
    )


def predict_stars(
    model: NaiveBayes, reviews: DataFrame, stop_list: StopList
) -> DataFrame:
    """Return ``(review_id, rating, predicted, log_score)``, with the actual ``rating`` if valid."""
    documents = reviews.select("review_id", star_rating(col("overall")).alias("rating"))
    words = explode_words(reviews, "review_text", stop_list, ["review_id"])
    return model.predict(documents, words, "review_id")
