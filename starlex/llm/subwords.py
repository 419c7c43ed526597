"""Shared subword tokenizer utilities: file paths, bounded caches and token adjacency checks."""

import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise
from math import inf
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlex.llm.batches import from_binary
from starlex.llm.characters import GOLDEN_RATIO_64, mix64

# Larger slices of text deduplicate better, as a smaller fraction of their units is distinct.
UNIT_SLICE_SIZE = 1 << 20
_MEMO_BYTES = 24 << 20
_MEMO_PAIRS = 1 << 20
_MEMO_SLOTS = 1 << 21
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the submitting machine reads the file; executors receive the compiled tables.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _BinaryBuffer:
    """A growable buffer of binary values that supports in-place appends."""

    def __init__(self):
        self._data = np.empty(0, np.uint8)
        self._bounds = np.zeros(1, np.int32)
        self.count = 0

    @property
    def nbytes(self) -> int:
        return int(self._bounds[self.count]) + 4 * self.count

    def extend(self, values: pa.Array) -> None:
        data, offsets = from_binary(values, np.uint8)
        end = int(self._bounds[self.count])
        self._data = _written(self._data, end, data)
        self._bounds = _written(self._bounds, self.count, offsets + end)
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating only when it fills up."""
    end = start + len(values)
    if end >= len(buffer):
        return np.concatenate(
            [buffer[:start], values, buffer[: end // 4]], dtype=buffer.dtype
        )
    buffer[start:end] = values
    return buffer


def _hash_slots(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each unit's length and its first and last eight bytes to two candidate slots."""
    data, offsets = from_binary(units, np.uint8)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    head = windows[starts] & masks
    tail = windows[np.maximum(starts, offsets[1:] - 8)] & masks
    hashes = mix64(mix64(head) + tail * GOLDEN_RATIO_64 + lengths.view(np.uint64)).view(
        np.int64
    )
    return hashes % _MEMO_SLOTS, (hashes >> 32) % _MEMO_SLOTS


def each_unit(compute: Callable[[bytes], bytes], units: pa.Array) -> pa.BinaryArray:
    return pa.array(
        list(map(compute, units.to_numpy(zero_copy_only=False))), pa.binary()
    )


class UnitCache:
    """Memoizes a function that maps a unit's bytes to a packed array.

    Lookup cost depends on the batch size, not the cache size. Each unit has two candidate slots in
    a fixed-size hash table, and hits are verified by comparing bytes. A unit whose slot was
    overwritten is recomputed. When the cache is full, the newest half is evicted, since those units
    tend to be rare. With ``batched``, ``compute`` takes all cache misses as one array and returns
    an array of results.
    """

    def __init__(
        self, compute: Callable, dtype: np.dtype | type, batched: bool = False
    ):
        self._compute = compute if batched else partial(each_unit, compute)
        self._dtype = dtype
        self._units = _BinaryBuffer()
        self._results = _BinaryBuffer()

    @cached_property
    def _table(self) -> np.ndarray:
        return np.full(_MEMO_SLOTS, -1, np.int32)

    def __call__(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for ``units`` and their offsets."""
        while self._units.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._units.count = self._results.count = self._units.count // 2
            self._table[self._table >= self._units.count] = -1
        # Arrow's allocator would otherwise retain memory from earlier batches.
        pa.default_memory_pool().release_unused()
        encoded = units.dictionary_encode()
        results = self._results.take(self._places(encoded.dictionary))
        return from_binary(results.take(encoded.indices), self._dtype)

    def _places(self, units: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``units``, computing and inserting any misses."""
        primary, secondary = _hash_slots(units)
        indices = np.full(len(units), -1)
        for cached_indices in (self._table[primary], self._table[secondary]):
            candidates = np.flatnonzero((indices < 0) & (cached_indices >= 0))
            is_match = pc.equal(
                self._units.take(cached_indices[candidates]), units.take(candidates)
            )
            hits = candidates[is_match.to_numpy(zero_copy_only=False)]
            indices[hits] = cached_indices[hits]

        misses = np.flatnonzero(indices < 0)
        indices[misses] = self._units.count + np.arange(len(misses))
        new_units = units.take(misses)
        results = self._compute(new_units)
        self._units.extend(new_units)
        self._results.extend(results)
        primary = primary[misses]
        secondary = secondary[misses]
        self._table[np.where(self._table[primary] < 0, primary, secondary)] = indices[
            misses
        ]
        return indices


class TokenPairCache:
    """Memoizes a function of two adjacent tokens, using one small table per second token."""

    def __init__(self, compute: Callable[[str, str], Any]):
        self._compute = compute
        self._tables: dict[str, dict] = {}
        self._entries = 0

    def table(self, token: str) -> dict:
        """Return the cache for ``token``, keyed by previous token. Call ``learn`` on a miss."""
        return self._tables.setdefault(token, {})

    def learn(self, previous: str, token: str) -> Any:
        self._entries += 1
        if self._entries % _MEMO_PAIRS == 0:
            for table in self._tables.values():
                table.clear()
        result = self.table(token)[previous] = self._compute(previous, token)
        return result


class MergeOrder:
    """Checks which tokens can be adjacent in a byte-pair encoding.

    A token sequence is the encoding of its text if and only if each adjacent pair is the encoding
    of its own text (Berglund and van der Merwe, 2023). ``rank(left, right)`` returns the merge rank
    of two symbols, or infinity if they never merge. On ties, the leftmost pair merges first.
    """

    def __init__(self, rank: Callable[[str, str], float]):
        self._rank = rank
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def may_follow(self, previous: str, token: str) -> bool:
        """Return whether ``token`` can follow ``previous``, which is empty at the start of text."""
        right = self._history(token)
        if right[-1][0] != token:
            return False
        if not previous:
            return True
        left, i, j = self._history(previous), 0, 0
        while True:
            (_, last, left_rank), (first, _, right_rank) = left[i], right[j]
            boundary_rank = self._rank(last, first)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge rank at each BPE step of a token."""
        history = self._histories.get(token)
        if history is None:
            history = self._histories[token] = []
            symbols = list(token)
            while True:
                ranks = [self._rank(*pair) for pair in pairwise(symbols)]
                min_rank = min(ranks, default=inf)
                history.append((symbols[0], symbols[-1], min_rank))
                if min_rank == inf:
                    break
                i = ranks.index(min_rank)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return history
