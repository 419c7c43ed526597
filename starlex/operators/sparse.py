"""Dot products for selected pairs of sparse vectors stored as ``(item, term, weight)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    inline,
    pmod,
    struct,
    xxhash64,
)

from starlex.operators.joins import lookup

_TERMS_PER_ROW = 1024


def dot_products(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(shorter, longer, dot)`` for the pairs that share at least one term.

    ``pairs`` holds distinct ``(shorter, longer)`` rows, and each entry must include its item's term
    count in ``terms``. The shorter vector's terms are looked up in the longer one, which avoids
    replicating a large vector for every pair.
    """
    chunk_id = pmod(xxhash64("term"), ceil(col("terms") / _TERMS_PER_ROW))
    chunks = entries.groupBy(
        col("item").alias("shorter"), chunk_id.alias("stretch")
    ).agg(collect_list(struct("term", col("weight").alias("x"))).alias("entries"))
    probes = lookup(pairs, chunks, "shorter").select(
        "shorter", "longer", inline("entries")
    )
    targets = entries.select(
        col("item").alias("longer"), "term", col("weight").alias("y")
    )
    # A sort-merge join sorts faster when its leading key is numeric and has high cardinality.
    sort_key = xxhash64("longer", "term")
    return (
        probes.withColumn("sort_key", sort_key)
        .join(targets.withColumn("sort_key", sort_key), ["sort_key", "longer", "term"])
        .groupBy("shorter", "longer")
        .agg(F.sum(col("x") * col("y")).alias("dot"))
    )
