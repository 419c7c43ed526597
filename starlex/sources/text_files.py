"""Read plain or compressed text files. A path may be a file, a directory or a glob pattern."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
    when,
    xxhash64,
)

from starlex.filesystem import FileSystem
from starlex.operators.joins import broadcast_if_small
from starlex.operators.parallelism import count_splits, ensure_parallelism
from starlex.operators.stop_list import StopList
from starlex.session import ARCHIVE_BYTES
from starlex.sinks.line_files import FILE_NAMES_PATH

_UNSPLITTABLE_FILE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"
_NAMES_SCHEMA = "file string, file_name string"


class MissingInputError(ValueError):
    """Raised when an input path is not provided or does not exist."""


def require_input(spark: SparkSession, path: str | None, input_name: str) -> str:
    """Return ``path``, failing fast if it is not provided or does not exist."""
    if not path:
        raise MissingInputError(f"the {input_name} path is required")
    if not FileSystem(spark, path).matches_any(path):
        raise MissingInputError(f"the {input_name} path does not exist: {path}")
    return path


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line into the ``value`` column, splitting on CR, LF or CRLF.

    Bytes pass through unchanged, so lines with invalid UTF-8 are kept. A large unsplittable file is
    decompressed by one task, so its lines are repartitioned before the much costlier tokenization.
    """
    lines = spark.read.text(
        require_input(spark, path, "corpus"), recursiveFileLookup=True
    )
    is_large = col("_metadata.file_size") > ARCHIVE_BYTES.get(spark)
    is_large_unsplittable = is_large & col("_metadata.file_name").rlike(
        _UNSPLITTABLE_FILE_PATTERN
    )
    unsplittable_df = lines.filter(is_large_unsplittable)
    if not count_splits(unsplittable_df):
        return ensure_parallelism(lines)
    repartitioned = unsplittable_df.repartition(spark.sparkContext.defaultParallelism)
    return lines.filter(~is_large_unsplittable).union(repartitioned)


def read_stop_file(spark: SparkSession, path: str) -> StopList:
    """Read a stop list with one entry per LF-terminated line."""
    lines = spark.read.text(require_input(spark, path, "stop file"), lineSep="\n")
    return StopList(lines.select(col("value").alias("entry")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-terminated line as ``(file_name, line_no, line)``, including blank lines.

    Large files are still read in parallel: lines are numbered within each split, then offset by the
    line counts of the file's preceding splits. For files written by ``write_numbered_lines``, the
    original file names and line numbers are restored.
    """
    fs = FileSystem(spark, require_input(spark, path, "input"))
    names_path = f"{path}/{FILE_NAMES_PATH}"
    is_partitioned = fs.matches_any(f"{path}/file=*") and fs.exists(names_path)
    if is_partitioned:
        reader = spark.read.schema("value string, file string, first_line bigint")
        file = col("file")
        first_line = col("first_line")
    else:
        reader = spark.read
        file = col("_metadata.file_name")
        first_line = lit(1)

    lines = reader.text(path, lineSep="\n").select(
        file.alias("file"),
        first_line.alias("first_line"),
        xxhash64("_metadata.file_path").alias("path_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line"),
    )
    splits = _line_number_offsets(lines)
    if is_partitioned:
        splits = splits.join(
            spark.read.schema(_NAMES_SCHEMA).parquet(names_path), "file"
        )
    else:
        # Spark reports URI-encoded file names, where "+" is literal and must not decode to a space.
        decoded_name = url_decode(replace("file", lit("+"), lit("%2B")))
        splits = splits.withColumn("file_name", decoded_name)
    # Row IDs depend on how splits are assigned to tasks, which must not change after the count.
    row_id_in_range = (col("row_id") - col("first_row_id")).between(0, col("lines") - 1)
    line_no = when(row_id_in_range, col("row_id") + col("shift")).otherwise(
        raise_error(
            f"the files or splits of {path} changed after their lines were counted"
        )
    )
    joined = lines.join(broadcast_if_small(splits), ["path_id", "split_start"])
    return joined.select("file_name", line_no.alias("line_no"), "line")


def _line_number_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) that maps each split's consecutive row IDs to line numbers."""
    splits = lines.groupBy("file", "first_line", "path_id", "split_start").agg(
        count("*").alias("lines"), F.min("row_id").alias("first_row_id")
    )
    cumulative_window = Window.partitionBy("path_id").orderBy("split_start")
    lines_before = F.sum("lines").over(cumulative_window) - col("lines")
    return splits.withColumn(
        "shift", col("first_line") + lines_before - col("first_row_id")
    )
