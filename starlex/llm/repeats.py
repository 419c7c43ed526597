"""Handling of duplicate ``(doc_id, text)`` rows. Only rows with a duplicate id are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from starlex.llm.columns import indices, text_or_empty
from starlex.operators.joins import lookup, materialize_and_measure

_DUPLICATES_PER_BATCH = 1 << 10


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``(doc_id, text)``, keeping the maximum row by struct ordering."""
    parts = _split_unique_and_duplicates(docs)
    return (
        docs
        if parts is None
        else parts[0].select("row.*").union(parts[1].select("row.*"))
    )


def number_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of duplicate ``(doc_id, text)`` rows."""
    parts = _split_unique_and_duplicates(docs)
    if parts is None:
        return docs.withColumn("copy", lit(0).cast("bigint"))
    return (
        explode_copies(parts[1])
        .select("row.*", "copy")
        .union(parts[0].select("row.*", lit(0)))
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``. Split large counts across tasks."""
    copies = col("copies")
    batch_starts = sequence(lit(0), copies - 1, lit(_DUPLICATES_PER_BATCH))
    batches = df.withColumn("copy", explode(batch_starts))
    large_groups = batches.filter(copies > _DUPLICATES_PER_BATCH).repartition("copy")
    offsets = indices(least(copies - col("copy"), lit(_DUPLICATES_PER_BATCH)))
    copy_indices = transform(offsets, lambda offset: col("copy") + offset)
    small_groups = batches.filter(copies <= _DUPLICATES_PER_BATCH)
    return small_groups.union(large_groups).withColumn("copy", explode(copy_indices))


def _split_unique_and_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Return unique-id rows and the rest grouped by id and text, or None if all ids are unique."""
    keyed = docs.select(
        struct("doc_id").alias("id"), text_or_empty(), struct("*").alias("row")
    )
    duplicate_ids = materialize_and_measure(
        keyed.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    if duplicate_ids.rows.coalesce(1).isEmpty():
        return None
    groups = lookup(keyed, duplicate_ids, "id", how="left_semi").groupBy("id", "text")
    deduplicated = groups.agg(F.max("row").alias("row"), count("*").alias("copies"))
    return lookup(keyed, duplicate_ids, "id", how="left_anti"), deduplicated
