"""A category report that is updated incrementally from the review stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter

from starlex.defaults import CATEGORIES, MIN_REVIEWS
from starlex.operators.catalog import WINNER_COLUMNS, explode_categories
from starlex.operators.joins import lookup, measure_stored
from starlex.operators.ranking import best_with_ties_materialized
from starlex.operators.ratings import products_with_min_reviews
from starlex.scratch import materialize, materialize_with_metrics
from starlex.sinks.output import VersionedOutput
from starlex.sinks.parted_output import PartedOutput, hash_partition
from starlex.streaming.job import StreamJob

_LISTINGS_SCHEMA = "asin string, category string, meta_id bigint, title string"
_STATS_SCHEMA = "asin string, num bigint, avg double"
_LEADERS_SCHEMA = f"{_LISTINGS_SCHEMA}, num bigint, avg double"


class LiveCategoryWinners(StreamJob):
    """Republishes the category winners after every micro-batch, using a static catalog.

    Spark's state store holds three aggregates per product and emits the updated products that have
    enough reviews. A winner's mean can drop, so the statistics of all such products are persisted
    too, hashed by ASIN into ``parts`` partitions, each with its own category leaders. A batch
    recomputes leaders only for the affected partitions, joining them to the matching partitions
    of a catalog that is filtered to the report categories once.
    """

    def __init__(
        self,
        reviews: DataFrame,
        folder: str,
        products: DataFrame,
        categories: Sequence[str] = CATEGORIES,
        min_reviews: int = MIN_REVIEWS,
        parts: int | None = None,
    ):
        super().__init__(reviews, folder)
        self._products = products
        self._categories = categories
        self._min_reviews = min_reviews
        self._parts = self._state_parts(parts)

    def _writer(self) -> DataStreamWriter:
        stats = products_with_min_reviews(self.stream, self._min_reviews)
        return stats.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the batch's statistics and publish the winners. Replaying a batch is idempotent."""
        partitioned = updates.select("*", hash_partition("asin", self._parts))
        updates, metrics = materialize_with_metrics(
            partitioned, touched=collect_set("part")
        )
        state = self._state()
        if metrics["touched"]:
            state = self._update(state, updates, list(metrics["touched"]))
        winners = best_with_ties_materialized(
            state.read("leaders", _LEADERS_SCHEMA), "avg", ["category"]
        )
        self.output.write_table(
            winners.select(*WINNER_COLUMNS), label=f"batch-{batch_id}"
        )

    def _update(
        self, state: PartedOutput, updates: DataFrame, partition_ids: list[int]
    ) -> PartedOutput:
        unchanged = state.read("stats", _STATS_SCHEMA, partition_ids).join(
            updates, "asin", "left_anti"
        )
        stats = materialize(unchanged.unionByName(updates))
        listings = self._catalog().filter(col("part").isin(partition_ids))
        candidates = lookup(listings, measure_stored(stats), "asin", "part")
        leaders = best_with_ties_materialized(candidates, "avg", ["category", "part"])
        return state.replace(
            partition_ids, {"stats": stats, "leaders": leaders}, parts=self._parts
        )

    def _catalog(self) -> DataFrame:
        catalog = VersionedOutput(self.spark, f"{self.folder}/catalog")
        if not catalog.has_label(label := f"parts-{self._parts}"):
            listings = explode_categories(
                self._products.dropna(subset="asin"), self._categories
            )
            partitioned = listings.select(
                "*", hash_partition("asin", self._parts)
            ).hint("rebalance", "part")
            catalog.write_table(partitioned, ["part"], label)
        return catalog.read_table(f"{_LISTINGS_SCHEMA}, part int")
