"""Bounded, deterministic samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, struct, xxhash64

from starlex.operators.joins import lookup

_HASH_RANGE = 1 << 52


def bounded_sample(
    labels: DataFrame, max_rows: int, balance: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows from the narrow table ``labels`` by hashing ``doc_id``.

    If ``balance`` is set, stratify by that column: each class gets about the same number of rows,
    or all of its rows if it has fewer. Unlikely candidates are filtered out before the global sort.
    """
    columns = labels.columns
    labels = labels.filter(col("doc_id").isNotNull())
    if balance:
        class_counts = labels.groupBy(balance).agg(count("*").alias("_size"))
        labels = lookup(labels, class_counts, balance)
    else:
        labels = labels.withColumn("_size", lit(labels.count()))
    approx_rank = (
        pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE * col("_size")
    )
    candidates = labels.filter(approx_rank <= 2 * max_rows + 100)
    return candidates.orderBy(approx_rank, *columns).limit(max_rows).select(*columns)


def join_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Broadcast-join a bounded sample to its documents, keeping the maximum row per ``doc_id``."""
    joined = docs.join(broadcast(sample), "doc_id")
    payload = struct(*(name for name in joined.columns if name != "doc_id"))
    return (
        joined.groupBy("doc_id")
        .agg(F.max(payload).alias("row"))
        .select("doc_id", "row.*")
    )
