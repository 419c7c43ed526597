"""Write DataFrames with one row per line back to text files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lag,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import BinaryType

LINES_PER_PART = 1_000_000
FILE_NAMES_PATH = "_names/table"
_BYTE_ORDER_MARK = "\ufeff"
_ROW_IDS_PER_TASK = 1 << 33


def _replace_line_feeds(lines: DataFrame, column: str) -> Column:
    """Replace embedded LFs with CRs so each row stays one record. Binary values are unchanged."""
    if isinstance(lines.schema[column].dataType, BinaryType):
        return col(column).cast("string")
    return replace(column, lit("\n"), lit("\r"))


def _escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Double a leading byte order mark on a file's first line, since readers strip the first one."""
    needs_escape = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def write_lines(
    lines: DataFrame, column: str, folder: str, compression: str | None = None
) -> str:
    """Append the lines to ``folder`` in no particular order, one file per task; return ``folder``."""
    is_first_line = monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
    writer = lines.select(
        _escape_leading_bom(_replace_line_feeds(lines, column), is_first_line)
    ).write
    writer.option("maxRecordsPerFile", 0).mode("append").text(folder, compression)
    return folder


def write_numbered_lines(
    lines: DataFrame, column: str, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write lines so that their ``file_name`` and ``line_no`` can be read back; return ``folder``.

    Each run of consecutive lines is written to ``file=<file name hash>/first_line=<number>``. Runs
    are capped at ``lines_per_part`` lines, so a large file is written in parallel. The original file
    names may not be valid directory names, so they are stored in a small sidecar table.
    """
    part_window = Window.partitionBy("file_name", "_part").orderBy("line_no")
    is_consecutive = col("line_no").eqNullSafe(lag("line_no").over(part_window) + 1)
    lines = lines.withColumn("file", md5("file_name"))
    line = _escape_leading_bom(
        _replace_line_feeds(lines, column), col("_run_start").isNotNull()
    )
    (
        lines.withColumn("_part", floor(col("line_no") / lines_per_part))
        .withColumn("_run_start", when(~is_consecutive, col("line_no")))
        .withColumn("first_line", F.max("_run_start").over(part_window))
        .sortWithinPartitions("file", "first_line", "line_no")
        .select("file", "first_line", line.alias("line"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file", "first_line")
        .text(folder)
    )
    lines.select("file", "file_name").distinct().write.parquet(
        f"{folder}/{FILE_NAMES_PATH}"
    )
    return folder
