"""Binary sentiment classification of review text."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from starlex.defaults import DISPLEASED_RATINGS, PLEASED_RATINGS
from starlex.operators.ratings import with_rating
from starlex.operators.stop_list import StopList
from starlex.operators.words import with_word_arrays
from starlex.scratch import materialize_with_metrics
from starlex.sinks.output import VersionedOutput


def with_polarity(reviews: DataFrame) -> DataFrame:
    """Keep only positive and negative reviews, adding a ``label`` of 1 and 0 respectively."""
    polar_reviews = with_rating(reviews, (*DISPLEASED_RATINGS, *PLEASED_RATINGS))
    return polar_reviews.withColumn(
        "label", col("rating").isin(*PLEASED_RATINGS).cast("int")
    )


def _with_hashed_features(df: DataFrame, num_features: int) -> DataFrame:
    """Hash each row's ``words`` into a binary ``features`` vector of length ``num_features``."""
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df)


@dataclass(frozen=True)
class PolarityModel:
    """Logistic regression on hashed words. The model size is independent of the vocabulary."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        stop_list: StopList,
        num_features: int = 1 << 17,
        l2_penalty: float = 3.0,
        max_iterations: int = 20,
    ) -> "PolarityModel":
        """Fit the model on reviews labelled by ``with_polarity``.

        One empty example per label acts as a prior, which keeps the model well-defined when a label
        is missing from the training data.
        """
        examples = with_word_arrays(reviews, "review_text", stop_list, ["review_id"])
        prior = reviews.sparkSession.range(2, numPartitions=1).select("id", array())
        examples = _with_hashed_features(
            examples.select("label", "words").union(prior), num_features
        )
        examples, metrics = materialize_with_metrics(
            examples.select("label", "features"), rows=count("*")
        )
        estimator = LogisticRegression(
            regParam=l2_penalty / metrics["rows"],
            standardization=False,
            maxIter=max_iterations,
        )
        return cls(estimator.fit(examples))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        with VersionedOutput(spark, model_dir).publishing() as path:
            self.regression.save(path)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PolarityModel":
        return cls(
            LogisticRegressionModel.load(VersionedOutput(spark, model_dir).path())
        )

    def score(self, reviews: DataFrame, stop_list: StopList) -> DataFrame:
        """Add the ``probability`` that each review is positive."""
        tokenized = with_word_arrays(reviews, "review_text", stop_list, ["review_id"])
        scored = self.regression.transform(
            _with_hashed_features(tokenized, self.regression.numFeatures)
        )
        positive_prob = vector_to_array("probability")[1]
        return scored.select(*reviews.columns, positive_prob.alias("probability"))
