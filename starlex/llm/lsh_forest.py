"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a string of MinHash digits. Sorted by label, a tree is a prefix trie in
which every subtree is a contiguous range. Two texts with Jaccard similarity s match on a digit with
probability at least s, so shorter prefixes improve recall at the cost of more candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, shiftright, xxhash64

from starlex.llm.batches import (
    with_arrow_columns,
    lengths_to_bounds,
    concat_ranges,
    to_lists,
)
from starlex.llm.characters import GOLDEN_RATIO_64, WordHasher, is_visible, mix64
from starlex.llm.columns import text_or_empty


def shingle_columns(
    words: np.ndarray, bounds: np.ndarray, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array per word position in the shingles, and the offsets of each text's shingles.

    A text with fewer than ``shingle_size`` words produces one zero-padded shingle, or none if it is
    empty.
    """
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    padded = np.insert(words, np.repeat(bounds[1:], shingle_size - 1), 0)
    starts = concat_ranges(
        bounds[:-1] + (shingle_size - 1) * np.arange(len(lengths)), counts
    )
    return [
        padded[offset:].take(starts) for offset in range(shingle_size)
    ], lengths_to_bounds(counts)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``trees`` prefix tries, each with ``depth`` levels.

    Shingles are built from lowercased, whitespace-separated words.
    """

    trees: int = 40
    depth: int = 7
    shingle_words: int = 5

    @property
    def digit_bits(self) -> int:
        return 63 // self.depth

    def miss_probability(
        self, similarity: float | np.ndarray, prefix: int
    ) -> float | np.ndarray:
        """Return the probability that no tree gives two texts the same first ``prefix`` digits."""
        return (1 - similarity**prefix) ** self.trees

    def sure_prefix(self, similarity: float, recall: float) -> int:
        """Return the longest prefix length that achieves ``recall`` for pairs at ``similarity``."""
        for prefix in range(self.depth, 0, -1):
            if self.miss_probability(similarity, prefix) <= 1 - recall:
                return prefix
        raise ValueError(
            f"{self.trees} trees cannot reach recall {recall} at {similarity}"
        )

    def with_labels(self, docs: DataFrame) -> DataFrame:
        """Add a ``labels`` array with one label per tree, empty for texts without words."""
        hasher = WordHasher(is_visible)
        output_schema = "labels array<bigint>"
        return with_arrow_columns(
            docs,
            lambda texts: [self._labels(*hasher(texts))],
            output_schema,
            text_or_empty(),
        )

    def leaves(
        self, labelled_nodes: DataFrame, prefix: int, num_partitions: int
    ) -> DataFrame:
        """Return sorted ``(node, tree, label)`` rows, dropping most singletons at depth ``prefix``.

        Range partitioning splits large subtrees across tasks to avoid skew.
        """
        shift = self._shift(prefix)

        def drop_singletons(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                trees = batch["tree"].to_numpy()
                prefixes = batch["label"].to_numpy() >> shift
                # Keep the first and last leaves, whose subtrees may extend into an adjacent batch.
                same_subtree = np.ones(len(batch) + 1, bool)
                same_subtree[1:-1] = (trees[1:] == trees[:-1]) & (
                    prefixes[1:] == prefixes[:-1]
                )
                yield batch.filter(same_subtree[:-1] | same_subtree[1:])

        leaves = labelled_nodes.select(
            "node", posexplode("labels").alias("tree", "label")
        )
        partitioned = leaves.repartitionByRange(num_partitions, "tree", "label", "node")
        return partitioned.sortWithinPartitions("tree", "label").mapInArrow(
            drop_singletons, leaves.schema
        )

    def subtree(self, prefix: int) -> Column:
        """Return a hash key identifying each leaf's subtree at depth ``prefix``."""
        return xxhash64("tree", shiftright("label", self._shift(prefix)))

    def _shift(self, prefix: int) -> int:
        return (self.depth - prefix) * self.digit_bits

    def _labels(self, word_hashes: np.ndarray, word_bounds: np.ndarray) -> pa.ListArray:
        (hashes, *remaining_columns), bounds = shingle_columns(
            word_hashes, word_bounds, self.shingle_words
        )
        for column in remaining_columns:
            hashes = hashes * GOLDEN_RATIO_64 + column
        hashes = mix64(hashes).astype(np.uint32) | 1
        has_words = np.diff(bounds) > 0
        starts = bounds[:-1][has_words]
        permuted = np.empty_like(hashes)
        # Multiplying by an odd number permutes the odd 32-bit hashes.
        seeds = (
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in mix64(seeds).astype(np.uint32) | 1
        ]
        digits = mix64(np.stack(minhashes, axis=1).astype(np.uint64)) >> (
            64 - self.digit_bits
        )
        shifts = np.array(
            [self._shift(level + 1) for level in range(self.depth)], np.uint64
        )
        labels = (digits.reshape(-1, self.depth) << shifts).sum(axis=1)
        return to_lists(
            labels.view(np.int64), lengths_to_bounds(has_words * self.trees)
        )
