"""Parse a document store's JSON Lines export into typed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, to_variant_object, variant_get, when

from starlex.functions.documents import (
    json_number,
    parse_json_object,
    json_string,
    json_string_list,
)

ACCEPTED = "ok"
REJECTED = "rejected"


@dataclass(frozen=True)
class Field:
    """A mapping from a top-level JSON field to a column, with its conversion function."""

    column: str
    json_name: str
    convert: Callable[[Column], Column]


@dataclass(frozen=True)
class ExportSchema:
    """The fields to extract from one document type. All other fields are ignored."""

    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line`` in a batch or streaming DataFrame, adding ``status`` and the typed columns.

        A line that is not exactly one JSON object is rejected. Only rejected rows keep ``line``.
        """
        document = col("_document")
        json_names = (field.json_name for field in self.fields)
        output_columns = {
            "status": when(document.isNull(), REJECTED).otherwise(ACCEPTED),
            "line": when(document.isNull(), col("line")),
            **{
                field.column: field.convert(document[field.json_name])
                for field in self.fields
            },
        }
        parsed = lines.withColumn("_document", parse_json_object("line", *json_names))
        return parsed.withColumns(output_columns).drop("_document")

    def convert(self, documents: DataFrame) -> DataFrame:
        """Convert already parsed documents to the typed columns, using the same rules as for JSON."""

        def to_variant(name: str) -> Column:
            if name not in documents.columns:
                return lit(None).cast("variant")
            return variant_get(to_variant_object(array(name)), "$[0]", "variant")

        return documents.select(
            *(f.convert(to_variant(f.json_name)).alias(f.column) for f in self.fields)
        )


REVIEW_EXPORT = ExportSchema(
    (
        Field("asin", "asin", json_string),
        Field("overall", "overall", json_number),
        Field("review_text", "reviewText", json_string),
    )
)
PRODUCT_EXPORT = ExportSchema(
    (
        Field("asin", "asin", json_string),
        Field("title", "title", json_string),
        Field("categories", "categories", json_string_list),
    )
)
