"""Partitioning helpers for inputs that Spark cannot split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def count_splits(df: DataFrame) -> int:
    """Return the number of input splits in a scan without reading any data."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a scan that has far fewer splits than cores, such as a few gzip files.

    The shuffle is much cheaper than tokenising. Inputs with enough splits are returned unchanged.
    Hash partitioning on the row identifiers ``id_cols`` avoids the sort that round-robin requires.
    """
    return _repartition_if_few_splits(df, count_splits(df), id_cols)


def ensure_parquet_parallelism(df: DataFrame, *id_cols: str) -> DataFrame:
    """Like ``ensure_parallelism``, but account for empty Parquet splits.

    These occur when a row group spans several splits. They only matter when the split count is
    close to the core count, and can be detected from the file footers alone.
    """
    num_splits = count_splits(df)
    if _default_parallelism(df) / 2 < num_splits <= 2 * _default_parallelism(df):
        num_splits = df.select(spark_partition_id()).distinct().count()
    return _repartition_if_few_splits(df, num_splits, id_cols)


def coalesce_splits(df: DataFrame, factor: int) -> DataFrame:
    """Coalesce up to ``factor`` splits per partition without going below the core count."""
    return df.coalesce(max(_default_parallelism(df), -(-count_splits(df) // factor)))


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _repartition_if_few_splits(
    df: DataFrame, num_splits: int, id_cols: tuple[str, ...]
) -> DataFrame:
    return (
        df
        if num_splits > _default_parallelism(df) / 2
        else df.repartition(_default_parallelism(df), *id_cols)
    )
