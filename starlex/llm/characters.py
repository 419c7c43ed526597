"""Flat code point arrays and vectorized word hashing for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlex.llm.batches import (
    lengths_to_bounds,
    from_binary,
    owners,
    iter_slices,
    to_binary,
)

# The golden ratio in 64 and 32 bits, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
# Bytes of text per batch, sized so that intermediate arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 17
_SENTINEL_CODE_POINT = 0x110000

CharacterPredicate = Callable[[np.ndarray], np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_visible(alphabet: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(alphabet)


class Characters:
    """Concatenated texts as code points; text ``n`` starts at offset ``bounds[n]`` in ``codes``."""

    def __init__(self, texts: pa.Array):
        self.utf8, _ = from_binary(texts, np.uint8)
        self.joined = str(self.utf8.data, "utf-8")
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Characters":
        """Pad each text with a space on both sides so that texts are non-empty and separated."""
        return cls(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))

    def classify(self, predicate: CharacterPredicate) -> np.ndarray:
        """Apply a NumPy string predicate to every character using a code point lookup table."""
        alphabet = np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
        return predicate(alphabet).take(self.codes)

    def cut(self, offsets: np.ndarray) -> pa.BinaryArray:
        """Return the UTF-8 bytes between consecutive character offsets."""
        if len(self.utf8) > len(self.codes):
            offsets = np.flatnonzero(np.append(self.utf8 & 0xC0 != 0x80, True)).take(
                offsets
            )
        return to_binary(self.utf8, offsets)


class WordHashes(NamedTuple):
    """64-bit hashes of lowercased words; text ``n`` starts at offset ``bounds[n]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct words as sorted 32-bit hashes, with counts and offsets."""
        keys = (owners(self.bounds) << 32) | (self.hashes >> 32).view(np.int64)
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(self.bounds)) << 32)
        return keys.astype(np.uint32), counts, offsets


class WordHasher:
    """Finds and hashes words, defined as maximal runs of characters that match a predicate."""

    def __init__(self, is_word_char: CharacterPredicate = np.strings.isalnum):
        self._in_word = is_word_char
        self._powers = self._inverses = np.empty(0, np.uint64)
        self._folded = np.empty(0, np.uint64)

    def __call__(self, texts: pa.Array) -> WordHashes:
        results = [
            self._hash(texts[batch_slice])
            for batch_slice in iter_slices(texts, _HASH_BATCH_SIZE)
        ]
        hashes, offsets = zip(*results or [self._hash(texts)])
        return WordHashes(
            np.concatenate(hashes),
            lengths_to_bounds(np.concatenate([*map(np.diff, offsets)])),
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase word characters and map all others to ``_SENTINEL_CODE_POINT``."""
        uncached = np.arange(
            len(self._folded), int(code_points.max(initial=0)) + 1, dtype="<u4"
        )
        if len(uncached):
            # Surrogates never occur in the input; their table entries are only placeholders.
            decoded = pa.array([uncached.tobytes().decode("utf-32-le", "replace")])
            lowercase = Characters(pc.utf8_lower(decoded)).codes
            folded = np.where(
                self._in_word(lowercase.view("U1")), lowercase, _SENTINEL_CODE_POINT
            )
            self._folded = np.concatenate([self._folded, folded])
        return self._folded.take(code_points)

    def _hash(self, texts: pa.Array) -> WordHashes:
        characters = Characters.spaced(texts)
        size = len(characters.codes)
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
            self._inverses = np.cumprod(np.full(size, _GOLDEN_RATIO_64_INVERSE))
        code_points = self._fold(characters.codes)
        in_word = code_points != _SENTINEL_CODE_POINT
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        before_word = boundaries[::2]
        last_char = boundaries[1::2]
        # Compute polynomial prefix hashes over the batch, then shift each word's hash to offset 0.
        prefix_hashes = np.multiply(code_points, self._powers[:size], out=code_points)
        np.cumsum(prefix_hashes, out=prefix_hashes)
        hashes = (
            prefix_hashes.take(last_char) - prefix_hashes.take(before_word)
        ) * self._inverses.take(before_word)
        hashes += (last_char - before_word).view(np.uint64)
        return WordHashes(
            mix64(hashes), np.searchsorted(before_word, characters.bounds)
        )
