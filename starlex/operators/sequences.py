"""Order-dependent operations on the lines of files too large for a single task.

Rows are identified by ``file_name`` and ``line_no``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from starlex.scratch import materialize

Fold = Callable[[str], Column]
Combine = Callable[[Column, Column], Column]

BLOCK_BITS = 12
PASSAGE_TOKENS = 4096
_BLOCK_LEVELS = 2


def with_prefix_sum(
    lines: DataFrame, value: Column, output_col: str, bits: int = BLOCK_BITS
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the preceding lines of the same file."""

    def add(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return _exclusive_prefix_scan(
        lines.withColumn("_value", value), output_col, F.sum, add, bits, _BLOCK_LEVELS
    )


def with_previous_non_null(
    lines: DataFrame, value: Column, output_col: str, bits: int = BLOCK_BITS
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` in the preceding lines of the same file."""
    indexed_value = when(value.isNotNull(), struct("line_no", value.alias("value")))
    df = lines.withColumn("_value", indexed_value)
    scanned = _exclusive_prefix_scan(
        df, output_col, F.max, greatest, bits, _BLOCK_LEVELS
    )
    return scanned.withColumn(output_col, col(output_col)["value"])


def _exclusive_prefix_scan(
    df: DataFrame,
    output_col: str,
    aggregate: Fold,
    combine: Combine,
    bits: int,
    levels: int,
) -> DataFrame:
    """Compute an exclusive prefix scan of ``_value`` in blocks of ``2 ** bits`` lines.

    Each block's prefix is computed by recursively scanning one aggregate row per block. Two levels
    reduce a file of a trillion lines to about 60,000 rows.
    """

    def aggregate_preceding(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("line_no")
        return aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if levels == 0:
        return df.withColumn(output_col, aggregate_preceding("file_name")).drop(
            "_value"
        )
    df = df.withColumn("_block", shiftright("line_no", bits))
    blocks = df.groupBy("file_name", col("_block").alias("line_no")).agg(
        aggregate("_value").alias("_value")
    )
    if levels > 1:
        blocks = materialize(blocks)
    block_prefixes = _exclusive_prefix_scan(
        blocks, "_carried", aggregate, combine, bits, levels - 1
    )
    # The window below already provides the partitioning and ordering for a sort-merge join.
    block_prefixes = block_prefixes.withColumnRenamed("line_no", "_block").hint("merge")
    input_cols = [column for column in df.columns if column not in ("_value", "_block")]
    return (
        df.withColumn("_within", aggregate_preceding("file_name", "_block"))
        .join(block_prefixes, ["file_name", "_block"])
        .select(*input_cols, combine(col("_carried"), col("_within")).alias(output_col))
    )


def split_into_passages(
    lines: DataFrame, margin: int, length: int = PASSAGE_TOKENS
) -> DataFrame:
    """Split each file's ``tokens`` into passages with ``margin`` tokens of overlap on each side.

    Returns ``(file_name, offset, tokens, line_nos, own_from, own_until)``. ``offset`` is the
    passage's token offset in the file and ``line_nos`` holds each token's line number. Every token
    falls within the array index range ``[own_from, own_until)`` of exactly one passage.
    """
    indexed_lines = with_prefix_sum(lines, size("tokens"), "_start").filter(
        size("tokens") > 0
    )
    start = col("_start")
    end = col("_start") + size("tokens")
    first_passage = floor(greatest(start - margin, lit(0)) / length)
    last_passage = floor((end - 1 + margin) / length)
    own_start = col("_passage") * length
    slice_start = greatest(start, own_start - margin)
    slice_end = least(end, own_start + length + margin)
    token_slice = F.slice(
        "tokens",
        (slice_start - start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    segment = struct(
        slice_start.alias("offset"), "line_no", token_slice.alias("tokens")
    )
    passages = (
        indexed_lines.withColumn(
            "_passage", explode(sequence(first_passage, last_passage))
        )
        .groupBy("file_name", "_passage")
        .agg(
            sort_array(collect_list(segment)).alias("pieces"),
            F.min(slice_start).alias("offset"),
        )
    )
    line_nos = transform(
        "pieces", lambda p: array_repeat(p["line_no"], size(p["tokens"]))
    )
    return passages.select(
        "file_name",
        "offset",
        flatten("pieces.tokens").alias("tokens"),
        flatten(line_nos).alias("line_nos"),
        (own_start - col("offset")).cast("int").alias("own_from"),
        (own_start - col("offset") + length).cast("int").alias("own_until"),
    )
