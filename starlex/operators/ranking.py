"""Top-k selection, ranking and row numbering that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starlex.operators.joins import lookup
from starlex.scratch import materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024


def top_k(df: DataFrame, k: int, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows per group under a total ``order``, numbered from 1 in ``pos``.

    Each task limits a group to ``k`` rows before the final shuffle. Spark does this automatically
    for a global top-k or a small ``k``; otherwise a salted pass applies the partial limit.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        pos = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("pos", pos).filter(col("pos") <= k)

    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(df, *by, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    return limit_per_group(df, *by)


def best_with_ties(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's top-scoring rows, with its count of scored rows in ``contenders``.

    The grouping key must have bounded cardinality, like the report's categories, because one row
    per group is broadcast. The input is materialized so both join sides see bit-identical scores.
    """
    return best_with_ties_materialized(
        materialize(df.filter(col(score_col).isNotNull())), score_col, by
    )


def best_with_ties_materialized(
    df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Like ``best_with_ties``, for scores read from a checkpoint or stored table."""
    df = df.filter(col(score_col).isNotNull())
    max_scores = df.groupBy(*by).agg(
        F.max(score_col).alias(score_col), count("*").alias("contenders")
    )
    return df.join(broadcast(max_scores), [*by, score_col])


def top_k_with_ties(
    df: DataFrame, k: int, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Return rows whose ``place`` (SQL ``RANK`` by descending score per group) is at most ``k``.

    Ranks distinct scores instead of rows, so even very large ties stay distributed across tasks.
    """
    df = materialize(df.filter(col(score_col).isNotNull()))
    score_counts = df.groupBy(*by, score_col).agg(count("*").alias("_tied"))
    running_count = F.sum("_tied").over(
        Window.partitionBy(*by).orderBy(desc(score_col))
    )
    ranks = (
        top_k(score_counts, k, [desc(score_col)], by)
        .select(*by, score_col, (running_count - col("_tied") + 1).alias("place"))
        .filter(col("place") <= k)
        .withColumn("place", col("place").cast("int"))
    )
    return lookup(df, ranks, *by, score_col)


def number_rows(
    df: DataFrame, order: Order, by: Sequence[str] = (), running: Sequence[str] = ()
) -> DataFrame:
    """Add a row number ``pos`` and cumulative sums of the ``running`` columns within each group.

    Grouping keys must be non-null. The inclusive cumulative sum of ``x`` is named ``running_x``.
    Rows are range-partitioned and numbered within each partition, then offset by the totals of
    preceding partitions, which are aggregated to one row per partition and group.
    """
    increments = {"pos": lit(1), **{f"running_{name}": col(name) for name in running}}
    # Range boundaries are sampled, so materialize to give both plans the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.partitionBy(*by).orderBy("_range")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*(F.sum(increment).alias(name) for name, increment in increments.items()))
        .select(
            *by,
            "_range",
            struct(
                *(
                    (F.sum(name).over(offset_window) - col(name)).alias(name)
                    for name in increments
                )
            ).alias("_earlier"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = (
        (zeroifnull(f"_earlier.{name}") + F.sum(increment).over(running_window)).alias(
            name
        )
        for name, increment in increments.items()
    )
    # At most one row per partition is broadcast: only its first group can have a nonzero offset.
    nonzero_offsets = broadcast(offsets.filter(col("_earlier.pos") > 0))
    return partitioned.join(nonzero_offsets, [*by, "_range"], "left").select(
        *df.columns, *running_totals
    )
