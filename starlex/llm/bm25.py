"""BM25 term weights from corpus-wide statistics, and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.llm.batches import owners, concat_ranges, iter_slices
from starlex.llm.characters import WordHasher, WordHashes
from starlex.llm.columns import text_or_empty

K1, B = 1.2, 0.75
TERM_HASH_SLOTS = 1 << 18
# Indices of the three corpus totals, stored after the term slots in the counts array.
_DOCUMENTS, _WORDS, _BYTES = -3, -2, -1
# A term is common if it appears in more than this fraction of a shard's documents.
_COMMON_TERM_FRACTION = 1 / 5


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus totals and document frequencies, indexed by term hash slot."""

    frequencies: np.ndarray
    documents: int
    words: int
    bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, num_slots: int = TERM_HASH_SLOTS
    ) -> "CorpusStatistics":
        """Compute corpus statistics. Each task counts into one array, so the result size is fixed."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            counts = np.zeros(num_slots + 3, np.int64)
            for batch in batches:
                for batch_slice in iter_slices(batch["text"]):
                    texts = batch["text"][batch_slice]
                    words = hasher(texts)
                    np.add.at(counts, words.counted()[0] % num_slots, 1)
                    counts[_DOCUMENTS] += len(texts)
                    counts[_WORDS] += len(words.hashes)
                    counts[_BYTES] += pc.sum(pc.binary_length(texts)).as_py()
            nonzero_slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {"slot": nonzero_slots, "count": counts[nonzero_slots]}
            )

        partial_counts = docs.select(text_or_empty()).mapInArrow(
            count_partition, "slot bigint, count bigint"
        )
        table = (
            partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(num_slots + 3, np.int64)
        counts[table["slot"].to_numpy()] = table["count"].to_numpy()
        return cls(counts[:num_slots], *counts[num_slots:].tolist())

    @cached_property
    def _rarities(self) -> np.ndarray:
        return np.log1p(
            (self.documents - self.frequencies + 0.5) / (self.frequencies + 0.5)
        )

    def weigh(self, words: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's distinct terms, their BM25 weights, and the document offsets."""
        terms, term_freqs, offsets = words.counted()
        idf = self._rarities.take(terms % len(self.frequencies))
        relative_length = np.diff(words.bounds) * self.documents / max(self.words, 1)
        length_norm = np.repeat(K1 * (1 - B + B * relative_length), np.diff(offsets))
        return terms, idf * term_freqs * (K1 + 1) / (term_freqs + length_norm), offsets


class InvertedIndex:
    """Maps each term in a shard to a posting list of documents and weights.

    A few common terms account for most of the postings a query reads. These are also stored as
    dense rows with one weight per document, which are much faster to sum.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        entries = np.sort(
            terms.astype(np.uint64) << 32 | np.arange(len(terms), dtype=np.uint64)
        )
        sort_order = (entries & 0xFFFF_FFFF).view(np.int64)
        term_deltas = np.diff(
            (entries >> 32).view(np.int64), prepend=-1, append=1 << 32
        )
        posting_offsets = np.flatnonzero(term_deltas != 0)
        self._documents = owners(offsets).take(sort_order)
        self._weights = weights.take(sort_order).astype(np.float64)
        self._starts = posting_offsets[:-1]
        self._lengths = np.diff(posting_offsets)
        self._postings_of = np.empty(len(terms), np.int64)
        self._postings_of[sort_order] = owners(posting_offsets)
        self._bounds = offsets

        self._is_common = self._lengths > _COMMON_TERM_FRACTION * (len(offsets) - 1)
        self._common = np.flatnonzero(self._is_common)
        lengths = self._lengths[self._common]
        positions = concat_ranges(self._starts[self._common], lengths)
        row_indices = np.arange(len(lengths)).repeat(lengths)
        self._rows = np.zeros((len(lengths), len(offsets) - 1))
        self._rows[row_indices, self._documents[positions]] = self._weights[positions]

    def scores(self, doc_index: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of ``doc_index`` as the query."""
        term_ids = self._postings_of[
            self._bounds[doc_index] : self._bounds[doc_index + 1]
        ]
        is_common = self._is_common.take(term_ids)
        rare_term_ids = term_ids[~is_common]
        lengths = self._lengths.take(rare_term_ids)
        positions = (
            self._starts.take(rare_term_ids) + lengths - lengths.cumsum()
        ).repeat(lengths)
        positions += np.arange(len(positions))
        documents = self._documents.take(positions)
        weights = self._weights.take(positions)
        scores = self._rows.take(
            self._common.searchsorted(term_ids[is_common]), axis=0
        ).sum(axis=0)
        return scores + np.bincount(documents, weights, len(scores))
