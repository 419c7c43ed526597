"""Read a data directory containing one Parquet table, ``<name>.parquet``, per input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starlex.operators.parallelism import ensure_parquet_parallelism
from starlex.operators.stop_list import StopList
from starlex.sources import schemas

_LINE_KEY_COLUMNS = ("file_name", "line_no")


@dataclass(frozen=True)
class Tables:
    """Readers for the tables in a data directory. Text tables are partitioned to use all cores."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def reviews(self) -> DataFrame:
        return self._read("reviews", schemas.REVIEWS)

    def review_texts(self) -> DataFrame:
        """Read the reviews with enough partitions for parallel text processing."""
        return ensure_parquet_parallelism(self.reviews(), "review_id")

    def review_changes(self) -> DataFrame:
        return self._read("review_changes", schemas.REVIEW_CHANGES)

    def products(self) -> DataFrame:
        return self._read("products", schemas.PRODUCTS)

    def book_lines(self) -> DataFrame:
        return ensure_parquet_parallelism(
            self._read("book_lines", schemas.BOOK_LINES), *_LINE_KEY_COLUMNS
        )

    def quote_lines(self) -> DataFrame:
        return ensure_parquet_parallelism(
            self._read("quote_lines", schemas.QUOTE_LINES), *_LINE_KEY_COLUMNS
        )

    def review_dump(self) -> DataFrame:
        return self._read("review_dump", schemas.EXPORT_LINES)

    def product_dump(self) -> DataFrame:
        return self._read("product_dump", schemas.EXPORT_LINES)

    def documents(self) -> DataFrame:
        return ensure_parquet_parallelism(
            self._read("documents", schemas.DOCUMENTS), "doc_id"
        )

    def stop_list(self) -> StopList:
        return StopList(self._read("stop_lines", schemas.STOP_LINES))
