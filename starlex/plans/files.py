"""Write a data folder's line tables to scratch folders as input files for the jobs."""

from pyspark.sql import DataFrame

from starlex.scratch import create_scratch_folder
from starlex.sinks.line_files import write_lines, write_numbered_lines
from starlex.sources.tables import Tables


def book_files(tables: Tables) -> str:
    """Write the prose corpus as plain text files and return the path."""
    return write_lines(
        tables.book_lines(), "line_text", create_scratch_folder(tables.spark, "books")
    )


def dialogue_files(tables: Tables) -> str:
    """Write the dialogue corpus as gzip files, preserving its raw bytes, and return the path."""
    output_dir = create_scratch_folder(tables.spark, "dialogue")
    return write_lines(
        tables.quote_lines(), "line_bytes", output_dir, compression="gzip"
    )


def stop_file(tables: Tables) -> str:
    """Write the stop list with one entry per line and return the path."""
    return write_lines(
        tables.stop_list().entries, "entry", create_scratch_folder(tables.spark, "stop")
    )


def export_files(lines: DataFrame) -> str:
    """Write an export as JSON Lines files and return the path."""
    output_dir = create_scratch_folder(lines.sparkSession, "export")
    return write_numbered_lines(lines, "doc", f"{output_dir}/files")
