"""Utilities for running vectorized functions on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, struct
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 19


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes or list elements each, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start_rows = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*start_rows.tolist(), len(values)])
    )


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the ``output_ddl`` columns to ``df`` without a shuffle, replacing any of the same name.

    ``func`` receives one Arrow array per input, sliced by the size of the first input, and returns
    one array per output column. It is broadcast to each Python worker once and reused by all tasks
    of the job. Only the input columns leave the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    output_names = schema.names
    broadcast_func = broadcast_model(df.sparkSession, func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], slice_size):
                results = broadcast_func.value(
                    *(column[row_slice] for column in columns)
                )
                yield pa.StructArray.from_arrays(results, output_names)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # A generator stops Spark from duplicating the UDF call in each filter and column that uses it.
    results = inline(F.array(arrow_udf(process_batches, schema)(input_struct)))
    replaced_cols = [df[name] for name in df.columns if name.lower() in output_names]
    return df.select("*", results).drop(*replaced_cols)


class _PickledPayload:
    """Wrapper that unpickles to its content, using cloudpickle to include code as tasks do."""

    def __init__(self, content: Any):
        self.content = content

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model whose size is fixed by its parameters."""
    return spark.sparkContext.broadcast(_PickledPayload(model))


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(values, offsets)``, inverting ``to_lists``. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_bounds(
        lengths
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array of ``values``, one element per adjacent ``offsets`` pair."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    array: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary`` for a binary or string array without nulls."""
    array = array.cast(pa.binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
