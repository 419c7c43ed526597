"""Maintain top-k word counts over a text stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starlex.operators.stop_list import StopList
from starlex.operators.words import count_tokens, top_words
from starlex.scratch import materialize
from starlex.streaming.job import StreamJob


class LiveTopWords(StreamJob):
    """Publishes each group's ``k`` most frequent words after every batch.

    All counts are held in Spark's state store. Counts only increase, so a word can enter the top k
    only in a batch that updates its count. Each batch therefore ranks just the previous top k and
    the updated words instead of the whole vocabulary.
    """

    def __init__(
        self,
        stream: DataFrame,
        job_dir: str,
        text: str,
        stop_list: StopList,
        k: int,
        by: Sequence[str] = (),
    ):
        super().__init__(stream, job_dir)
        self._text = text
        self._stop_list = stop_list
        self._k = k
        self._by = by

    def _writer(self) -> DataStreamWriter:
        counts = count_tokens(self.stream, self._text, self._by)
        return counts.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Publish the new top k. Keeping each word's maximum count makes retries idempotent."""
        counts = self._stop_list.drop(materialize(updated_counts))
        if self.output.current() is not None:
            counts = (
                counts.unionByName(self.output.read_table(counts.schema))
                .groupBy(*self._by, "word")
                .agg(F.max("count").alias("count"))
            )
        self.output.write_table(
            top_words(counts, self._k, self._by), label=f"batch-{batch_id}"
        )
