"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, sequence, transform, when


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, empty if ``count`` is not positive."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)
