"""Emit an alert when a product reaches the minimum review count for the category report."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, max_by, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from starlex.defaults import MIN_REVIEWS
from starlex.operators.ranking import top_k
from starlex.operators.ratings import TOTAL_COLUMNS, mean_rating, rating_totals
from starlex.scratch import materialize_with_metrics
from starlex.sinks.output import VersionedOutput
from starlex.sinks.parted_output import hash_partition
from starlex.streaming.job import StreamJob

_STATE_SCHEMA = "asin string, num bigint, rated bigint, stars double, review_id bigint, stored_at timestamp"


class OutOfOrderError(RuntimeError):
    """Raised when a batch has a ``review_id`` at or below the highest one already processed."""


class ThresholdAlerts(StreamJob):
    """Appends one alert per product to ``alerts``, in the batch with its ``threshold``-th review.

    Batches must arrive in ascending ``review_id`` order or the job fails; order within a batch does
    not matter. The state table holds running totals over each product's first reviews and is
    hash-partitioned by ASIN into ``parts`` partitions. Each batch reads and rewrites only the
    affected partitions. A grouped state function would send all reviews for a hot key to one task;
    here each task emits at most ``threshold`` reviews per product.
    """

    def __init__(
        self,
        reviews: DataFrame,
        job_dir: str,
        threshold: int = MIN_REVIEWS,
        parts: int | None = None,
    ):
        super().__init__(reviews, job_dir)
        self._threshold, self._parts = threshold, self._state_parts(parts)

    def result(self) -> DataFrame:
        """Return all alerts, with the triggering review and the mean rating up to and including it."""
        return self._alerts(self._state().read("progress", _STATE_SCHEMA))

    def _alerts(self, totals: DataFrame) -> DataFrame:
        at_threshold = totals.filter(col("num") == self._threshold)
        return at_threshold.select(
            "asin", "review_id", "stored_at", mean_rating().alias("avg")
        )

    def _writer(self) -> DataStreamWriter:
        valid_reviews = self.stream.filter("asin IS NOT NULL")
        projected = valid_reviews.select("asin", "review_id", "stored_at", "overall")
        return projected.writeStream.foreachBatch(self._advance)

    def _advance(self, reviews: DataFrame, batch_id: int) -> None:
        """Publish alerts, then commit state. Both writes are idempotent, so retries are safe."""
        label = f"batch-{batch_id}"
        state = self._state()
        partition_col = hash_partition("asin", self._parts)
        batch_stats = reviews.agg(
            F.min("review_id"), F.max("review_id"), collect_set(partition_col)
        )
        min_id, max_id, affected_partitions = batch_stats.first()
        if state.label == label or not affected_partitions:
            return
        if min_id <= state.notes.get("highest_id", -math.inf):
            raise OutOfOrderError(
                f"review {min_id} came after review {state.notes['highest_id']}"
            )
        is_new = col("review_id") >= min_id
        updated_totals, metrics = materialize_with_metrics(
            self._add(
                reviews, state.read("progress", _STATE_SCHEMA, affected_partitions)
            ).select("*", partition_col),
            alerts=count_if(is_new & (col("num") == self._threshold)),
        )
        alert_output = VersionedOutput(self.spark, f"{self.folder}/alerts/{label}")
        if metrics["alerts"] and alert_output.current() is None:
            alert_output.write_table(self._alerts(updated_totals.filter(is_new)))
        state.replace(
            affected_partitions,
            {"progress": updated_totals},
            label,
            parts=self._parts,
            highest_id=max_id,
        )

    def _add(self, reviews: DataFrame, previous_totals: DataFrame) -> DataFrame:
        """Merge a batch into the running totals, tracking the last review counted per product."""
        last_review_aggs = (
            F.max("review_id").alias("review_id"),
            max_by("stored_at", "review_id").alias("stored_at"),
        )
        batch_totals = (
            top_k(reviews, self._threshold, ["review_id"], ["asin"])
            .join(
                previous_totals.select("asin", col("num").alias("seen")), "asin", "left"
            )
            .filter(zeroifnull("seen") + col("pos") <= self._threshold)
            .groupBy("asin")
            .agg(*rating_totals(), *last_review_aggs)
        )
        return (
            batch_totals.unionByName(previous_totals, allowMissingColumns=True)
            .groupBy("asin")
            .agg(
                *(F.sum(name).alias(name) for name in TOTAL_COLUMNS), *last_review_aggs
            )
        )
