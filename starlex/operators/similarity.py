"""All-pairs cosine similarity of sparse vectors using block matrix multiplication.

At a low threshold, almost every pair of long vectors shares terms that cannot be pruned, so a join
on terms produces several rows per pair. Instead, vectors are packed into blocks of bounded size,
and each task multiplies two blocks and returns only the pairs that meet the threshold. Each entry
is shuffled once; computation is quadratic in the number of blocks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from starlex.scratch import materialize

BLOCK_ITEMS = 1536
_BLOCK_ENTRIES = 3 << 19
_CELLS_PER_BATCH = 1 << 21
# Dense multiplication is cheaper for terms shared by more than this fraction of pairs.
_DENSITY_THRESHOLD = 1 / 500


class _Block(NamedTuple):
    """Unit vectors stored as an inverted index.

    ``users`` holds each term's entry count. A term's entries are contiguous in ``owners`` (item
    indices) and ``weights``.
    """

    terms: np.ndarray
    users: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    def only(self, term_idx: np.ndarray) -> "_Block":
        entry_idx = _concat_ranges(
            (np.cumsum(self.users) - self.users)[term_idx], self.users[term_idx]
        )
        return _Block(
            self.terms[term_idx],
            self.users[term_idx],
            self.owners[entry_idx],
            self.weights[entry_idx],
        )

    def dense(self, num_items: int) -> np.ndarray:
        matrix = np.zeros((len(self.terms), num_items))
        matrix[np.repeat(np.arange(len(self.terms)), self.users), self.owners] = (
            self.weights
        )
        return matrix


def similar_pairs(
    vectors: DataFrame, min_cosine: float, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return ``(item_a, item_b, cosine)`` for all pairs with similarity at least ``min_cosine``.

    ``vectors`` holds non-negative vectors as ``(item, term, weight)`` rows, and ``min_cosine`` must
    be positive. The search is exact, with terms identified by a 64-bit hash.
    """

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in (pair for batch in batches for pair in zip(*batch.columns)):
            left_items = left["items"].values
            right_items = right["items"].values
            cosines = _cosine_similarities(
                _unpack_block(left),
                _unpack_block(right),
                len(left_items),
                len(right_items),
            )
            is_similar = cosines >= min_cosine
            a, b = np.nonzero(
                np.triu(is_similar, 1)
                if left["block"] == right["block"]
                else is_similar
            )
            yield pa.record_batch(
                {
                    "a": left_items.take(a),
                    "b": right_items.take(b),
                    "dot": cosines[a, b],
                }
            )

    item_type = vectors.schema["item"].dataType.simpleString()
    blocks = materialize(_build_blocks(vectors, item_type, block_items))
    left, right = (blocks.select(struct("*").alias(side)) for side in ("left", "right"))
    block_pairs = left.hint("shuffle_replicate_nl").join(
        right, expr("left.block <= right.block")
    )
    return block_pairs.mapInArrow(
        multiply_blocks, f"a {item_type}, b {item_type}, dot double"
    ).select(
        least("a", "b").alias("item_a"),
        greatest("a", "b").alias("item_b"),
        col("dot").alias("cosine"),
    )


def _build_blocks(vectors: DataFrame, item_type: str, block_items: int) -> DataFrame:
    """Pack vectors into one row per partition with its ``block`` ID, ``items`` and unit vectors."""
    entries = vectors.filter(
        "weight > 0 AND item IS NOT NULL AND term IS NOT NULL"
    ).select("item", xxhash64("term").alias("term"), col("weight").cast("double"))
    num_entries, num_items = entries.agg(
        count("*"), approx_count_distinct("item")
    ).first()
    num_blocks = math.ceil(
        max(1, num_entries / _BLOCK_ENTRIES, num_items / block_items)
    )
    block_schema = "terms array<bigint>, users array<bigint>, owners array<int>, weights array<double>"
    partitioned = entries.repartitionById(
        num_blocks, pmod(F.hash("item"), lit(num_blocks))
    )
    packed = partitioned.mapInArrow(
        _pack_block, f"items array<{item_type}>, {block_schema}"
    )
    return packed.withColumn("block", spark_partition_id())


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    entries = pa.concat_batches(buffered_batches)
    items = entries["item"].dictionary_encode()
    item_idx = items.indices.to_numpy()
    terms = entries["term"].to_numpy()
    weights = entries["weight"].to_numpy()
    weights = weights / np.sqrt(np.bincount(item_idx, weights**2))[item_idx]
    order = np.argsort(terms)
    block = _Block(
        *np.unique(terms, return_counts=True), item_idx[order], weights[order]
    )
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in (items.dictionary, *block)
    ]
    yield pa.record_batch(columns, ["items", *_Block._fields])


def _unpack_block(row: pa.StructScalar) -> _Block:
    return _Block(*(row[name].values.to_numpy() for name in _Block._fields))


def _cosine_similarities(
    left: _Block, right: _Block, num_rows: int, num_cols: int
) -> np.ndarray:
    """Multiply two blocks, using dense products for frequent terms and sparse ones for the rest."""
    _, left_idx, right_idx = np.intersect1d(
        left.terms, right.terms, True, return_indices=True
    )
    pair_counts = left.users[left_idx] * right.users[right_idx]
    is_dense = pair_counts > _DENSITY_THRESHOLD * num_rows * num_cols
    dense_terms = np.flatnonzero(is_dense)
    sparse_terms = np.flatnonzero(~is_dense)
    cosines = np.zeros((num_rows, num_cols))
    for terms in _batch_terms(
        dense_terms, np.full(len(dense_terms), max(num_rows, num_cols))
    ):
        cosines += left.only(left_idx[terms]).dense(num_rows).T @ right.only(
            right_idx[terms]
        ).dense(num_cols)
    for terms in _batch_terms(sparse_terms, pair_counts[sparse_terms]):
        a = left.only(left_idx[terms])
        b = right.only(right_idx[terms])
        match_counts = np.repeat(b.users, a.users)
        match_idx = _concat_ranges(
            np.repeat(np.cumsum(b.users) - b.users, a.users), match_counts
        )
        flat_idx = (
            np.repeat(a.owners.astype(np.int64) * num_cols, match_counts)
            + b.owners[match_idx]
        )
        np.add.at(
            cosines.ravel(),
            flat_idx,
            np.repeat(a.weights, match_counts) * b.weights[match_idx],
        )
    return cosines


def _batch_terms(terms: np.ndarray, cell_counts: np.ndarray) -> list[np.ndarray]:
    return np.split(
        terms, np.flatnonzero(np.diff(np.cumsum(cell_counts) // _CELLS_PER_BATCH)) + 1
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
