"""Shared file sources, checkpointing and triggers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starlex.sinks.output import VersionedOutput
from starlex.sinks.parted_output import PartedOutput
from starlex.sources import schemas

# Retain enough versions for in-flight reads to finish while newer versions are published.
_RETAINED_VERSIONS = 10


def read_corpus_stream(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream text files as one row per line, in a ``value`` column."""
    return spark.readStream.options(**options).text(input_dir)


def read_export_stream(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream JSON Lines files as unparsed ``(file_name, line)`` rows."""
    lines = spark.readStream.options(**options).text(input_dir, lineSep="\n")
    return lines.selectExpr("_metadata.file_name", "value AS line")


def read_review_stream(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream reviews from Parquet files."""
    return (
        spark.readStream.options(**options).schema(schemas.REVIEWS).parquet(input_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output in ``job_dir``.

    A new job that uses the same directory resumes from the existing checkpoint.
    """

    def __init__(self, stream: DataFrame, job_dir: str):
        self.stream = stream
        self.spark = stream.sparkSession
        self.folder = job_dir
        self.output = VersionedOutput(
            self.spark, f"{job_dir}/result", keep=_RETAINED_VERSIONS
        )

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""
        return self.output.read_table()

    def _state(self) -> PartedOutput:
        """Return the state tables that the job maintains outside Spark's state store."""
        return PartedOutput(self.spark, f"{self.folder}/state")

    def _state_parts(self, requested: int | None) -> int:
        """Return the stored partition count, else ``requested``, else the shuffle partition count."""
        default = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._state().notes.get("parts", requested or default)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()
