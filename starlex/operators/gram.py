"""Gram matrices over a fixed vocabulary, computed blockwise within each partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_CELLS = 1 << 21


def gram_matrix(df: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Return the non-zero entries ``(term_a, term_b, value)`` of the upper triangle of ``X'X``.

    Each row of ``df`` is a row of ``X``, given as a ``terms`` array and an optional ``weights``
    array (all 1 by default). Terms outside ``vocab`` are ignored and duplicates count once. Each
    task accumulates one square matrix, so its memory and output are bounded by the vocabulary size.
    """
    vocab = list(vocab)
    has_weights = "weights" in df.columns
    block_rows = max(1, _BLOCK_CELLS // max(1, len(vocab)))
    # float32 is exact for unweighted counts within a block, and is twice as fast.
    dtype = np.float64 if has_weights else np.float32

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab_array = pa.array(vocab, pa.string())
        gram = np.zeros((len(vocab), len(vocab)))
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows)
                row_idx = pc.list_parent_indices(block["terms"]).to_numpy()
                col_idx = (
                    pc.index_in(block["terms"].flatten(), vocab_array)
                    .fill_null(-1)
                    .to_numpy()
                )
                in_vocab = col_idx >= 0
                dense = np.zeros((block.num_rows, len(vocab)), dtype)
                values = (
                    block["weights"].flatten().to_numpy()[in_vocab]
                    if has_weights
                    else 1
                )
                dense[row_idx[in_vocab], col_idx[in_vocab]] = values
                gram += dense.T @ dense
        a, b = np.nonzero(np.triu(gram))
        yield pa.record_batch(
            {
                "term_a": vocab_array.take(a),
                "term_b": vocab_array.take(b),
                "value": gram[a, b],
            }
        )

    inputs = df.select("terms", *(["weights"] if has_weights else []))
    partials = inputs.mapInArrow(
        compute_partial_gram, "term_a string, term_b string, value double"
    )
    return partials.groupBy("term_a", "term_b").agg(F.sum("value").alias("value"))
