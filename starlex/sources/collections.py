"""Read the review and product collections from tables, JSON exports or Spark connectors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct, when, xxhash64

from starlex.sources import schemas
from starlex.sources.exports import (
    ACCEPTED,
    PRODUCT_EXPORT,
    REVIEW_EXPORT,
    ExportSchema,
)
from starlex.sources.text_files import require_input

TABLE_FORMATS = ("parquet", "orc")
FILE_FORMATS = (*TABLE_FORMATS, "json")


@dataclass(frozen=True)
class Collection:
    """The location, storage format and read options of a collection.

    ``parquet`` and ``orc`` are tables with this library's column names. ``json`` is a JSON Lines
    export, in which malformed lines are skipped. Any other format names a Spark connector for a
    document store, such as ``mongodb``. Options apply to this read only; connection strings
    belong in the Spark configuration.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        if self.format in FILE_FORMATS:
            require_input(spark, self.path, "collection")
        return (
            spark.read.format(self.format)
            .options(**self.options)
            .schema(schema)
            .load(self.path)
        )

    def load_export(
        self, spark: SparkSession, export_schema: ExportSchema
    ) -> DataFrame:
        path = require_input(spark, self.path, "collection")
        lines = spark.read.options(**self.options).text(path, lineSep="\n")
        parsed = export_schema.parse(lines.select(col("value").alias("line")))
        # A filter on the status would be pushed below the projection and parse every line twice.
        accepted = when(
            col("status") == ACCEPTED, array(struct(*export_schema.columns))
        )
        return parsed.select(inline(accepted))

    def load_documents(
        self, spark: SparkSession, export_schema: ExportSchema, schema: str
    ) -> DataFrame:
        """Load typed rows from an export or connector, using ``schema`` if schema inference fails."""
        if self.format == "json":
            return self.load_export(spark, export_schema)
        try:
            documents = (
                spark.read.format(self.format).options(**self.options).load(self.path)
            )
        except AnalysisException:
            documents = self.load(spark, schema)
        return export_schema.convert(documents)


def read_reviews(spark: SparkSession, source: Collection) -> DataFrame:
    """Read reviews as ``(asin, overall, review_text)``; tables also include IDs and timestamps."""
    if source.format in TABLE_FORMATS:
        return source.load(spark, schemas.REVIEWS)
    return source.load_documents(spark, REVIEW_EXPORT, schemas.REVIEW_DOCUMENTS)


def read_products(spark: SparkSession, source: Collection) -> DataFrame:
    """Read product listings as ``(meta_id, asin, title, categories)``.

    Documents have no numeric ID, so a content hash serves as a deterministic tie-breaker.
    """
    if source.format in TABLE_FORMATS:
        return source.load(spark, schemas.PRODUCTS)
    documents = source.load_documents(spark, PRODUCT_EXPORT, schemas.PRODUCT_DOCUMENTS)
    columns = PRODUCT_EXPORT.columns
    return documents.select(xxhash64(*columns).alias("meta_id"), *columns)
