"""K-means clustering of products by the word frequencies in their reviews."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sqrt,
    str_to_map,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from starlex.defaults import MIN_REVIEWS
from starlex.operators.linear import ConvergenceError
from starlex.operators.ranking import top_k
from starlex.operators.ratings import reviews_of_qualified_products
from starlex.operators.stop_list import StopList
from starlex.operators.words import (
    count_tokens,
    count_words,
    filter_by_words,
    vocabulary,
)
from starlex.scratch import materialize, materialize_with_metrics

_MAX_ATTEMPTS = 10
_MAX_ITERATIONS = 100


def build_word_profiles(
    reviews: DataFrame,
    stop_list: StopList,
    vocab_size: int = 500,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return ``(asin, features)`` for products that meet the ``min_reviews`` threshold.

    The features are L2-normalized counts of the ``vocab_size`` most frequent words.
    """
    vocab = vocabulary(count_words(reviews, "review_text", stop_list), vocab_size)
    counts = count_tokens(
        reviews_of_qualified_products(reviews, min_reviews), "review_text", ["asin"]
    )
    vocab_map = str_to_map(lit(",".join(vocab)))
    # Use relative frequencies so that proportional counts produce bit-identical profiles.
    freqs = map_zip_with(
        vocab_map, "counts", lambda _, __, n: zeroifnull(n) / col("total")
    )
    vectors = (
        filter_by_words(counts, vocab)
        .groupBy("asin")
        .agg(
            map_from_entries(collect_list(struct("word", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .select("asin", array_to_vector(map_values(freqs)).alias("shares"))
    )
    return (
        Normalizer(inputCol="shares", outputCol="features")
        .transform(vectors)
        .drop("shares")
    )


def cluster_profiles(profiles: DataFrame, k: int = 8) -> DataFrame:
    """Run k-means and return ``(asin, cluster, distance)``, with the distance to the centroid.

    All ``k`` clusters are non-empty, unless there are fewer than ``k`` distinct profiles.
    """
    points = materialize(profiles)
    assignments = _assign_clusters(points, k)
    mean = vector_to_array(Summarizer.mean(col("features")))
    centroids = assignments.groupBy("cluster").agg(mean.alias("centre"))
    sq_diffs = zip_with(
        vector_to_array("features"), "centre", lambda x, y: (x - y) * (x - y)
    )
    distance = sqrt(aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "cluster").select(
        "asin", "cluster", distance.alias("distance")
    )


def _assign_clusters(points: DataFrame, k: int) -> DataFrame:
    points = points.withColumn("shape", xxhash64("features"))
    hashes, hash_metrics = materialize_with_metrics(
        top_k(points.select("shape").distinct(), k + 1, ["shape"]), shapes=count("*")
    )
    if hash_metrics["shapes"] <= k:
        return points.join(broadcast(hashes), "shape").withColumn(
            "cluster", col("pos") - 1
        )
    # A poor initialization can leave a cluster empty, so retry with a new seed and more init steps.
    kmeans = KMeans(k=k, maxIter=_MAX_ITERATIONS, predictionCol="cluster")
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(points)
        assignments, metrics = materialize_with_metrics(
            model.transform(points), used=collect_set("cluster")
        )
        if len(metrics["used"]) == k:
            return assignments
    raise ConvergenceError(
        f"k-means left a cluster empty in all of {_MAX_ATTEMPTS} attempts"
    )
