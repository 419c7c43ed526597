"""Partition counts that scale with data volume to keep per-task memory bounded."""

import math

from pyspark.sql import SparkSession

from starlex.session import TASK_ROWS


def estimate_num_partitions(spark: SparkSession, num_rows: float | None) -> int:
    """Estimate the partitions needed to sort or count ``num_rows`` rows, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((num_rows or 0) / TASK_ROWS.get(spark)),
    )
