"""Vectorized byte-level BPE merges over batches of short pre-tokens."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from starlex.llm.batches import lengths_to_bounds, from_binary, concat_ranges, to_binary

# The cost is quadratic in pre-token length, so longer pre-tokens are better encoded individually.
_POSITION_BITS = 5
_MAX_UNIT_BYTES = 1 << _POSITION_BITS


class MergeTable:
    """Encodes pre-tokens of up to ``longest`` bytes with a tokenizer's BPE model.

    ``symbols`` holds the vocabulary symbol for each of the 256 byte values. ``longest`` is 0 if
    the model is missing any of them, or uses a subword prefix or an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer, symbols: str):
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        has_affix = model["continuing_subword_prefix"] or model["end_of_word_suffix"]
        self.longest = (
            0 if has_affix or not all(s in vocab for s in symbols) else _MAX_UNIT_BYTES
        )
        merges = model["merges"] if self.longest else []
        self._bytes = np.array([vocab.get(symbol, 0) for symbol in symbols], np.int32)
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._byte_ranks = self._ranks(
            self._bytes.repeat(256), np.tile(self._bytes, 256)
        )

    def encode(self, pre_tokens: pa.Array, dtype: np.dtype) -> pa.BinaryArray:
        """Return the packed token ids of each pre-token.

        Pre-tokens with the same token count form the columns of one matrix. Each step applies the
        lowest-rank merge in every column (leftmost on ties), which moves that column into the
        matrix with one token fewer.
        """
        data, bounds = from_binary(pre_tokens, np.uint8)
        starts, lengths = bounds[:-1], np.diff(bounds)
        ids = self._bytes.take(data)
        counts = lengths.copy()
        initial_ranks = self._byte_ranks.take(data[:-1].astype(np.intp) << 8 | data[1:])
        max_length = lengths.max(initial=1)
        active = np.empty(0, np.intp)
        tokens, ranks = np.empty((max_length, 0), np.int32), np.empty(
            (max_length - 1, 0), np.int32
        )
        for size in range(max_length, 0, -1):
            positions = np.arange(size, dtype=np.int32)[:, None]
            new = np.flatnonzero(lengths == size)
            byte_indices = starts[new] + positions
            active = np.concatenate([active, new])
            tokens = np.hstack([tokens, ids.take(byte_indices)])
            ranks = np.hstack([ranks, initial_ranks.take(byte_indices[:-1])])

            no_merge = len(self._merged) << _POSITION_BITS
            best = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=no_merge
            )
            done, pending = np.flatnonzero(best == no_merge), np.flatnonzero(
                best < no_merge
            )
            ids[starts[active[done]] + positions] = tokens.take(done, axis=1)
            counts[active[done]] = size
            if size > 1:
                active, tokens, ranks = (
                    x.take(pending, axis=-1) for x in (active, tokens, ranks)
                )
                tokens, ranks = self._merge(
                    tokens, ranks, *np.divmod(best[pending], _MAX_UNIT_BYTES)
                )
        return to_binary(
            ids.take(concat_ranges(starts, counts)).astype(dtype),
            lengths_to_bounds(counts),
        )

    def _merge(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        merge_rank: np.ndarray,
        pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per column and return the updated tokens and pair ranks."""
        before_merge = np.arange(len(ranks), dtype=np.int32)[:, None] < pos
        tokens = np.where(before_merge, tokens[:-1], tokens[1:])
        ranks = np.where(before_merge[:-1], ranks[:-1], ranks[1:])
        tokens[pos, np.arange(len(pos))] = self._merged.take(merge_rank)
        left = np.flatnonzero(pos > 0)
        right = np.flatnonzero(pos < len(ranks))
        rows = np.concatenate([pos[left] - 1, pos[right]])
        columns = np.concatenate([left, right])
        indices = rows * len(pos) + columns
        ranks.put(
            indices, self._ranks(tokens.take(indices), tokens.take(indices + len(pos)))
        )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair never merges."""
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, len(self._merged), ranks).astype(np.int32)
