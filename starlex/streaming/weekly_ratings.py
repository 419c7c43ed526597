"""Aggregate the review stream into weekly review counts and mean ratings per category."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from starlex.defaults import CATEGORIES
from starlex.functions.calendar import utc_week
from starlex.functions.ratings import finite
from starlex.operators.catalog import category_memberships
from starlex.operators.ratings import TOTAL_COLUMNS, mean_rating
from starlex.scratch import materialize
from starlex.streaming.job import StreamJob

_SUM_COLUMNS = (*TOTAL_COLUMNS, "late_num")


class WeeklyRatings(StreamJob):
    """Maintains a table of running totals per category and UTC week.

    A review is late if it was stored more than ``grace_period`` after it was written. This depends
    only on the review itself, whereas a watermark would drop late reviews, and do so
    nondeterministically. The table is the job's only state; its label records the last batch applied.
    """

    def __init__(
        self,
        reviews: DataFrame,
        job_dir: str,
        products: DataFrame,
        categories: Sequence[str] = CATEGORIES,
        grace_period: timedelta = timedelta(weeks=1),
    ):
        super().__init__(reviews, job_dir)
        self._memberships = materialize(category_memberships(products, categories))
        self._grace_micros = grace_period // timedelta(microseconds=1)

    def result(self) -> DataFrame:
        """Return ``(category, week, num, avg, late_num)``; ``num`` and ``avg`` exclude late reviews."""
        weekly_totals = super().result()
        return weekly_totals.select(
            "category", "week", "num", mean_rating().alias("avg"), "late_num"
        )

    def _writer(self) -> DataStreamWriter:
        valid_reviews = self.stream.filter(
            "asin IS NOT NULL AND reviewed_at IS NOT NULL"
        )
        projected = valid_reviews.select("asin", "overall", "reviewed_at", "stored_at")
        return projected.writeStream.foreachBatch(self._add)

    def _add(self, reviews: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.output.has_label(label):
            return
        totals = self._per_product(reviews).join(self._memberships, "asin").drop("asin")
        if self.output.current() is not None:
            totals = totals.unionByName(self.output.read_table(totals.schema))
        weekly_totals = totals.groupBy("category", "week").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        self.output.write_table(weekly_totals, label=label)

    def _per_product(self, reviews: DataFrame) -> DataFrame:
        """Pre-aggregate by product and week so that hot keys do not skew the category join."""
        delay_micros = unix_micros("stored_at") - unix_micros("reviewed_at")
        is_late = coalesce(delay_micros > self._grace_micros, lit(False))
        rating = when(~is_late, finite(col("overall")))
        return reviews.groupBy("asin", utc_week("reviewed_at").alias("week")).agg(
            count_if(~is_late).alias("num"),
            count(rating).alias("rated"),
            F.sum(rating).alias("stars"),
            count_if(is_late).alias("late_num"),
        )
