"""Replay a stored table in batches to backfill an incremental or streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from starlex.sinks.line_files import write_lines
from starlex.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
# Small row groups let all cores read a batch in parallel even if it has only a few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into roughly equal, ascending ranges of ``order_col``, which must be non-null."""
    if num_batches == 1:
        return [df]
    fractions = [i / num_batches for i in range(1, num_batches)]
    bounds = df.agg(percentile_approx(order_col, fractions, 100)).first()[0] or []
    batches = []
    for bound in sorted(set(bounds)):
        batches.append(df.filter(col(order_col) <= bound))
        df = df.filter(col(order_col) > bound)
    return [*batches, df]


def replay_reviews(
    reviews: DataFrame,
    input_dir: str,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write reviews to ``input_dir`` in arrival order, running the job after each batch."""
    for batch in split_into_batches(reviews, "review_id", num_batches):
        batch.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(input_dir)
        job.catch_up()


def replay_lines(
    lines: DataFrame,
    column: str,
    input_dir: str,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write lines to ``input_dir`` as text files, running the job after each batch."""
    for batch in split_into_batches(lines, "line_no", num_batches):
        write_lines(batch, column, input_dir)
        job.catch_up()
