"""Ingest job: load a raw JSON Lines export into a typed table and quarantine malformed lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starlex.sinks.output import VersionedOutput
from starlex.sources.exports import ACCEPTED, REJECTED, ExportSchema
from starlex.sources.text_files import read_numbered_lines


class RowCountMismatchError(RuntimeError):
    """Raised when the number of rows written differs from the number of lines read."""


@dataclass(frozen=True)
class IngestResult:
    """The result of an ingest run. ``rows`` reads the published table, one row per input line."""

    path: str
    accepted: int
    rejected: int
    rows: DataFrame

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their source file and line number."""
        return self.rows.filter(col("status") == REJECTED).select(
            "file_name", "line_no", "line"
        )

    def __str__(self) -> str:
        return f"{self.accepted} accepted and {self.rejected} rejected lines at {self.path}"


def run_ingest(
    spark: SparkSession, input_path: str, schema: ExportSchema, output: str
) -> IngestResult:
    """Write valid records to ``status=ok`` and malformed lines to ``status=rejected`` in one pass.

    The output is published only if the two row counts add up to the number of input lines.
    """
    lines = read_numbered_lines(spark, input_path)
    parsed = schema.parse(lines).select(
        "file_name", "line_no", "status", *schema.columns, "line"
    )
    with VersionedOutput(spark, output).publishing() as path:
        parsed.write.partitionBy("status").parquet(path)
        stored = spark.read.schema(parsed.schema).parquet(path).select(*parsed.columns)
        statuses = stored.select("status").union(lines.select(lit("read")))
        counts = dict(statuses.groupBy("status").count().collect())
        total, accepted, rejected = (
            counts.get(key, 0) for key in ("read", ACCEPTED, REJECTED)
        )
        if accepted + rejected != total:
            raise RowCountMismatchError(
                f"read {total} lines but stored {accepted} + {rejected}"
            )
    return IngestResult(path, accepted, rejected, stored)
