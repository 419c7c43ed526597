"""Merge a change data capture (CDC) feed into stored reviews and their aggregates."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    struct,
    when,
)

from starlex.filesystem import FileSystem
from starlex.incremental.summaries import CountAggregate
from starlex.operators.joins import broadcast_if_small, measure_stored
from starlex.scratch import materialize_with_metrics
from starlex.sinks.output import VersionedOutput
from starlex.sinks.parted_output import PartedOutput
from starlex.sources.schemas import STORED_REVIEWS

REVIEW_FIELDS = ("asin", "overall", "review_text", "reviewer_id", "reviewed_at")
RANGE_ROWS = 4_000_000
_REVIEWS = "reviews"
_CORRECTIONS = "corrections"
_RANGES_FILE = "_RANGES.json"


class ReviewStore:
    """A merge-on-read review table maintained from a CDC feed of inserts, updates and deletes.

    The directory holds a *base* snapshot, which batches never rewrite, and deltas (*corrections*):
    the latest version of each changed review and the net change to each aggregate. Both are
    range-partitioned and sorted by ID, and a batch reads and republishes only the affected
    partitions. A batch's deltas are committed atomically, so readers never see a partial batch.

    The highest change ID wins for each review and deletes are kept as tombstones, so changes can
    safely arrive out of order or be replayed.

    A store that only serves aggregates can omit the review ``fields`` that they do not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aggregates: Sequence[CountAggregate] = (),
        fields: Sequence[str] = REVIEW_FIELDS,
    ):
        self._spark = spark
        self._base = VersionedOutput(spark, path)
        self._files = FileSystem(spark, path)
        self._summaries = aggregates
        self._summarized = {name for agg in aggregates for name in agg.fields}
        self._fields = [
            name for name in REVIEW_FIELDS if name in {*fields, *self._summarized}
        ]

    def load(self, reviews: DataFrame, range_rows: int = RANGE_ROWS) -> None:
        """Replace the store with a full snapshot, in partitions of about ``range_rows`` rows."""
        change_id = lit(None).cast("bigint").alias("last_change_id")
        df = reviews.select(
            "review_id", *self._fields, change_id, lit(False).alias("deleted")
        )
        inserts = reviews.withColumn("sign", lit(1))
        self._publish_base(
            df, {agg.name: agg.count(inserts) for agg in self._summaries}, range_rows
        )

    def apply(self, changes: DataFrame) -> int:
        """Merge one CDC batch and return the number of changed reviews.

        Only the IDs and the fields needed to retract aggregate counts are read from the base.
        """
        self._require_all_summaries()
        base_path = self._base.path()
        partition_id = _range_partition_id(
            json.loads(self._files.read_text(f"{base_path}/{_RANGES_FILE}"))
        )
        batch_keys = changes.select("review_id", partition_id)
        min_id, max_id, batch_partitions = batch_keys.agg(
            F.min("review_id"), F.max("review_id"), collect_set("part")
        ).first()
        deltas = self._corrections(base_path)
        pruning_filter = col("part").isin(batch_partitions) & col("review_id").between(
            min_id, max_id
        )
        delta_rows = deltas.read(_REVIEWS, STORED_REVIEWS, batch_partitions)
        stored = (
            self._base_rows(base_path).filter(pruning_filter).unionByName(delta_rows)
        )
        diff = _diff_reviews(
            stored.drop(*(set(REVIEW_FIELDS) - self._summarized)), changes, self._fields
        )
        diff, metrics = materialize_with_metrics(
            diff.select("*", partition_id),
            reviews=count("*"),
            touched=collect_set("part"),
        )
        if metrics["reviews"]:
            self._correct(deltas, diff, list(metrics["touched"]))
        return metrics["reviews"]

    def compact(self, range_rows: int = RANGE_ROWS) -> None:
        """Merge the deltas into a new base snapshot and recompute the partition bounds.

        Run this once the deltas are large relative to the base, or inserts have made the last
        partition oversized.
        """
        self._require_all_summaries()
        counts = {agg.name: agg.total(self.summary(agg)) for agg in self._summaries}
        self._publish_base(self._rows(), counts, range_rows)

    def reviews(self) -> DataFrame:
        """Return the current reviews; ``last_change_id`` is null for those that never changed."""
        return self._rows().filter("NOT deleted").drop("deleted")

    def summary(self, aggregate: CountAggregate) -> DataFrame:
        """Return each aggregate key with its base ``old_count`` and its current ``count``."""
        base_path = self._base.path()
        base_counts = self._spark.read.schema(aggregate.schema).parquet(
            f"{base_path}/{aggregate.name}"
        )
        delta_counts = (
            self._corrections(base_path)
            .read(aggregate.name, aggregate.schema)
            .drop("part")
        )
        return (
            base_counts.withColumn("old_count", col("count"))
            .unionByName(delta_counts.withColumn("old_count", lit(0)))
            .groupBy(*aggregate.keys)
            .agg(F.sum("count").alias("count"), F.sum("old_count").alias("old_count"))
        )

    def _correct(
        self, deltas: PartedOutput, diff: DataFrame, partitions: list[int]
    ) -> None:
        def select_version(name: str, sign: int) -> DataFrame:
            return diff.select("part", f"{name}.*", lit(sign).alias("sign")).filter(
                "NOT deleted"
            )

        signed_reviews = select_version("after", 1).union(select_version("before", -1))
        counts = {
            agg.name: agg.count(
                signed_reviews,
                deltas.read(agg.name, agg.schema, partitions),
                by=["part"],
            )
            for agg in self._summaries
        }
        existing = deltas.read(_REVIEWS, STORED_REVIEWS, partitions)
        upserted = existing.join(diff, "review_id", "left_anti").unionByName(
            diff.select("review_id", "part", "after.*"), allowMissingColumns=True
        )
        deltas.replace(partitions, {_REVIEWS: upserted, **counts})

    def _require_all_summaries(self) -> None:
        """Raise if the configured aggregates differ from the stored ones.

        Otherwise a write would leave a stored aggregate stale or update one that has no base.
        """
        stored_names = set(self._files.names(self._base.path())) - {
            _REVIEWS,
            _CORRECTIONS,
        }
        if stored_names != {agg.name for agg in self._summaries}:
            raise ValueError(
                f"the store was loaded with the summaries {sorted(stored_names)}"
            )

    def _rows(self) -> DataFrame:
        base_path = self._base.path()
        delta_rows = self._corrections(base_path).read(_REVIEWS, STORED_REVIEWS)
        changed_ids, can_broadcast = measure_stored(delta_rows.select("review_id"))
        changed_ids = broadcast(changed_ids) if can_broadcast else changed_ids
        unchanged = self._base_rows(base_path).join(
            changed_ids, "review_id", "left_anti"
        )
        return unchanged.unionByName(delta_rows).drop("part")

    def _base_rows(self, base_path: str) -> DataFrame:
        return self._spark.read.schema(f"{STORED_REVIEWS}, part int").parquet(
            f"{base_path}/{_REVIEWS}"
        )

    def _corrections(self, base_path: str) -> PartedOutput:
        return PartedOutput(self._spark, f"{base_path}/{_CORRECTIONS}")

    def _publish_base(
        self, df: DataFrame, counts: dict[str, DataFrame], range_rows: int
    ) -> None:
        num_partitions = -(-df.count() // range_rows)
        bounds = []
        if num_partitions > 1:
            quantiles = [i / num_partitions for i in range(1, num_partitions)]
            bounds = df.agg(
                percentile_approx("review_id", quantiles, 10 * num_partitions)
            ).first()[0]
        partitioned = df.select("*", _range_partition_id(bounds)).hint(
            "rebalance", "part"
        )
        with self._base.publishing() as path:
            sorted_df = partitioned.sortWithinPartitions("part", "review_id")
            sorted_df.write.partitionBy("part").parquet(f"{path}/{_REVIEWS}")
            for name, table in counts.items():
                table.write.parquet(f"{path}/{name}")
            self._files.write_text(f"{path}/{_RANGES_FILE}", json.dumps(bounds))


def _range_partition_id(bounds: list[int]) -> Column:
    """Compute ``part``, the number of sorted ``bounds`` below ``review_id``, by binary search."""
    if not bounds:
        return lit(0).alias("part")
    bounds_array = expr(f"array({', '.join(map(str, bounds))})")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        exceeds_bound = get(bounds_array, index + step - 1) < col("review_id")
        return when(exceeds_bound, index + step).otherwise(index)

    return F.aggregate(steps, lit(0), advance).alias("part")


def _diff_reviews(
    stored: DataFrame, changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``(review_id, before, after)`` for each review with a newer version in the batch."""
    incoming = changes.select(
        "review_id",
        *fields,
        col("change_id").alias("last_change_id"),
        (col("op") == "delete").alias("deleted"),
        lit(False).alias("stored"),
    )
    incoming_ids = broadcast_if_small(changes.select("review_id").distinct())
    existing = stored.join(incoming_ids, "review_id", "left_semi").withColumn(
        "stored", lit(True)
    )
    # Structs compare field by field, and the null change ID of an unchanged review sorts lowest.
    version = struct("last_change_id", "deleted", *fields)
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("review_id")
        .agg(
            F.max(when(col("stored"), version)).alias("before"),
            F.max(version).alias("after"),
        )
        .filter("after.last_change_id IS DISTINCT FROM before.last_change_id")
    )
