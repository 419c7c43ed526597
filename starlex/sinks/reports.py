"""Headerless UTF-8 text reports. Reading a report's files in name order preserves row order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starlex.filesystem import FileSystem, RunDirectory
from starlex.operators.ranking import Order, number_rows, top_k
from starlex.scratch import materialize_with_metrics
from starlex.sinks.output import VersionedOutput

MAX_SINGLE_FILE_LINES = 10_000


@dataclass(frozen=True)
class Report:
    """A published report's path, file and line counts, and underlying rows."""

    path: str
    files: int
    lines: int
    rows: DataFrame

    def __str__(self) -> str:
        return f"{self.lines} lines in {self.files} files at {self.path}"


def number_report_rows(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Materialize ``df``, add row numbers in ``pos``, and return it with its row count."""
    df, metrics = materialize_with_metrics(df, lines=count("*"))
    line_count = metrics["lines"]
    if line_count <= MAX_SINGLE_FILE_LINES:
        return top_k(df, MAX_SINGLE_FILE_LINES, order), line_count
    return number_rows(df, order), line_count


def write_report(
    df: DataFrame,
    output: VersionedOutput,
    label: str | None = None,
    line_count: int | None = None,
) -> Report:
    """Publish the ``line`` column sorted by ``pos``, splitting a large report across files.

    If ``line_count`` is given, ``df`` is assumed to be materialized already.
    """
    if line_count is None:
        df, metrics = materialize_with_metrics(df, lines=count("*"))
        line_count = metrics["lines"]
    if line_count <= MAX_SINGLE_FILE_LINES:
        sorted_df = df.coalesce(1).sortWithinPartitions("pos")
    else:
        sorted_df = df.orderBy("pos")
    with output.publishing(label) as path:
        sorted_df.select("line").write.text(path)
    return Report(path, len(FileSystem(output.spark, path).names(path)), line_count, df)


def rating_report_path(path: str, rating: int) -> str:
    return f"{path}/rating={rating}"


def write_rating_reports(
    df: DataFrame,
    ratings: Sequence[int],
    output: VersionedOutput,
    label: str | None = None,
) -> Report:
    """Publish one top-k report file per rating. Ratings with no rows get an empty file."""
    df, line_counts = materialize_with_metrics(
        df,
        **{f"rating_{rating}": count_if(col("rating") == rating) for rating in ratings},
    )
    with output.publishing(label) as path:
        sorted_df = df.repartition("rating").sortWithinPartitions("rating", "pos")
        sorted_df.select("rating", "line").write.partitionBy("rating").text(path)
        fs = FileSystem(output.spark, path)
        folders = [rating_report_path(path, rating) for rating in ratings]
        for folder in folders:
            if not fs.exists(folder):
                fs.make_empty_file(f"{folder}/part-00000.txt")
    file_count = sum(len(fs.names(folder)) for folder in folders)
    return Report(path, file_count, sum(line_counts.values()), df)


def write_named_reports(
    df: DataFrame, file_names: Sequence[str], folder: str
) -> Report:
    """Write each ``file`` group under that name in ``folder``. Names with no rows get empty files.

    All reports are written to a staging directory first, so each file is replaced atomically.
    Each report is a single file and is therefore written by a single task.
    """
    df, metrics = materialize_with_metrics(df, lines=count("*"))
    staging_dir = RunDirectory(df.sparkSession, folder, "_draft")
    try:
        sorted_df = df.repartition("file").sortWithinPartitions("file", "pos")
        writer = sorted_df.select("file", "line").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("file").text(staging_dir.path)
        for name in file_names:
            partition_path = f"{staging_dir.path}/file={name}"
            if not staging_dir.exists(partition_path):
                staging_dir.make_empty_file(f"{partition_path}/empty")
            (part_file,) = staging_dir.names(partition_path)
            staging_dir.move_into_place(
                f"{partition_path}/{part_file}", f"{folder}/{name}"
            )
    finally:
        staging_dir.remove()
    return Report(folder, len(file_names), metrics["lines"], df)
