"""Co-locate each group's texts in one partition to count their words without a further shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, zeroifnull

from starlex.operators.joins import lookup, materialize_and_measure
from starlex.operators.sizing import estimate_num_partitions
from starlex.scratch import materialize_with_metrics
from starlex.session import TASK_ROWS

# A group above this fraction of a task's capacity, or of the whole input, would cause skew.
_MOST_OF_TASK, _MOST_OF_INPUT = 0.5, 0.01


class PartitionedTexts(NamedTuple):
    """Texts split by group size.

    Each ``ordinary`` group is in a single partition. ``large`` groups are not repartitioned by key;
    ``large_tasks`` is the estimated number of tasks needed for their words.
    """

    ordinary: DataFrame
    large: DataFrame
    large_tasks: int


def partition_texts_by_group(
    texts: DataFrame, text_col: str, by: Sequence[str], rows_per_word: int = 1
) -> PartitionedTexts:
    """Split off oversized groups and repartition the rest by group key.

    Partition counts are based on word counts, which take one pass to estimate. A text is much
    smaller to shuffle than its exploded word rows, each of which repeats the group key.
    ``rows_per_word`` is the number of rows the caller's task holds per word.
    """
    spark = texts.sparkSession
    load = zeroifnull(F.sum("_load"))
    num_spaces = octet_length(text_col) - octet_length(replace(text_col, lit(" ")))
    with_load = texts.withColumn("_load", (zeroifnull(num_spaces) + 1) * rows_per_word)
    group_loads, metrics = materialize_with_metrics(
        with_load.groupBy(*by).agg(load.alias("_load")), load=load
    )
    threshold = min(
        _MOST_OF_TASK * TASK_ROWS.get(spark), _MOST_OF_INPUT * metrics["load"]
    )
    large_groups, large_metrics = materialize_with_metrics(
        group_loads.filter(col("_load") > threshold), load=load
    )
    hot_keys = materialize_and_measure(large_groups.select(*by))
    ordinary = lookup(texts, hot_keys, *by, how="left_anti", key_counts=group_loads)
    return PartitionedTexts(
        ordinary.repartition(
            estimate_num_partitions(spark, metrics["load"] - large_metrics["load"]), *by
        ),
        lookup(texts, hot_keys, *by, how="left_semi", key_counts=group_loads),
        estimate_num_partitions(spark, large_metrics["load"]),
    )
