"""Partition a stream of review documents into rating buckets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starlex.functions.ratings import star_rating
from starlex.sources.exports import REJECTED, REVIEW_EXPORT
from starlex.streaming.job import StreamJob

UNRATED = "unrated"


class ReviewBuckets(StreamJob):
    """Appends lines from ``read_export_stream`` to a table partitioned by rating bucket.

    The buckets are the five star ratings, ``unrated``, and ``rejected``, which holds malformed lines
    unchanged. Spark's file sink logs the files of each committed batch, so none is read twice.
    """

    def _bucketed(self) -> DataFrame:
        stars = coalesce(star_rating(col("overall")).cast("string"), lit(UNRATED))
        bucket = when(col("status") == REJECTED, REJECTED).otherwise(stars)
        return (
            REVIEW_EXPORT.parse(self.stream).withColumn("bucket", bucket).drop("status")
        )

    def _writer(self) -> DataStreamWriter:
        writer = self._bucketed().writeStream.format("parquet").partitionBy("bucket")
        return writer.option("path", f"{self.folder}/buckets")

    def result(self) -> DataFrame:
        """Read the partitioned output table."""
        return self.spark.read.schema(self._bucketed().schema).parquet(
            f"{self.folder}/buckets"
        )


def compute_bucket_stats(reviews: DataFrame) -> DataFrame:
    """Count the rows, non-null review texts and distinct ASINs in each bucket."""
    return reviews.groupBy("bucket").agg(
        count("*").alias("num"),
        count("review_text").alias("with_text"),
        count_distinct("asin").alias("asins"),
    )
