"""Batched byte-level BPE that produces the same token IDs as the ``tokenizers`` library.

Tokens never span pre-tokens: a word with its leading space, a number, or a run of punctuation or
whitespace. Pre-token boundaries are found with vectorized operations, and each distinct pre-token
is encoded once: short ones in bulk using the merge table, and long ones by the library's model.
"""

import re
from array import array
from codecs import charmap_decode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from starlex.llm.characters import Characters
from starlex.llm.merges import MergeTable
from starlex.llm.subwords import UnitCache, each_unit

# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_SYMBOLS = "".join(
    chr(n if n in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(n))
    for n in range(256)
)
# Contraction suffixes that byte-level BPE splits into separate pre-tokens.
_CONTRACTIONS = re.compile("'(?:s|t|re|ve|m|ll|d)")
_UNKNOWN, _LETTER, _NUMBER, _PUNCTUATION, _BLANK = range(5)


def bytes_to_symbols(data: bytes) -> str:
    """Map each byte to its character in the byte-level vocabulary."""
    return charmap_decode(data, "strict", _BYTE_SYMBOLS)[0]


class PreTokenizedBatch(NamedTuple):
    """A batch split into pre-tokens at ``edges``.

    Truncating a text at an ``unsettled`` position changes how the remaining prefix is split.
    """

    characters: Characters
    edges: np.ndarray
    unsettled: np.ndarray

    def cells(self) -> pa.BinaryArray:
        return self.characters.cut(self.edges)


class BytePairEncoder:
    """Encoder for a byte-level BPE tokenizer file. Recognizes special tokens in the input text."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        if not (
            isinstance(tokenizer.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not (tokenizer.model.dropout or tokenizer.model.ignore_merges)
            and not any(
                t.lstrip or t.rstrip or t.single_word for t in added_tokens.values()
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.specials = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(
            (token.content for token in added_tokens.values()), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")
        self.dtype = np.dtype(
            np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._merges = MergeTable(tokenizer, _BYTE_SYMBOLS)
        self._ids = UnitCache(self._encode_units, self.dtype, batched=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        batch = self.split(texts)
        ids, offsets = self._ids(batch.cells())
        return ids, offsets[np.searchsorted(batch.edges, batch.characters.bounds)]

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        characters = Characters(texts)
        code_points = characters.codes
        categories = self._classify(characters.codes)
        special_spans = self._find_specials(characters)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[characters.bounds] = True
        is_hard_boundary[[offset for span in special_spans for offset in span]] = True

        # Split off the last whitespace character before a word; a space attaches to that word.
        is_whitespace = categories == _BLANK
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (categories[1:] != categories[:-1]) & ~(
            is_last_whitespace & (code_points[:-1] == ord(" "))
        )
        whitespace_splits = np.flatnonzero(is_last_whitespace & ~is_boundary[:-2])
        is_boundary[whitespace_splits] = True
        unstable_positions = (whitespace_splits + 1).tolist()

        for start, end in map(re.Match.span, _CONTRACTIONS.finditer(characters.joined)):
            if is_boundary[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
                unstable_positions.extend(range(start + 2, end))
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
            unstable_positions.extend(range(start + 1, end))
        return PreTokenizedBatch(
            characters,
            np.flatnonzero(is_boundary),
            np.array(unstable_positions, np.int64),
        )

    def _find_specials(self, characters: Characters) -> list[tuple[int, int]]:
        if not self._special.search(characters.joined):
            return []
        return [
            match.span()
            for start, end in zip(characters.bounds, characters.bounds[1:])
            for match in self._special.finditer(characters.joined, start, end)
        ]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Categorize code points, probing the library for new ones to match its Unicode version."""
        categories = self._kinds.take(code_points)
        if categories.all():
            return categories
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {"a": _LETTER, "1": _NUMBER, "!": _PUNCTUATION}
        for code in np.unique(code_points[categories == _UNKNOWN]):
            matches = (
                category
                for probe, category in probes.items()
                if len(pre_tokenize(probe + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _BLANK)
        return self._kinds.take(code_points)

    def _encode_units(self, pre_tokens: pa.Array) -> pa.Array:
        is_special = pc.is_in(pre_tokens, pa.array(list(self.specials), pa.binary()))
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(pre_tokens), self._merges.longest)
        )
        bulk_encoded = self._merges.encode(
            pre_tokens.filter(pc.invert(needs_fallback)), self.dtype
        )
        results = pa.concat_arrays(
            [
                bulk_encoded,
                each_unit(self._encode_unit, pre_tokens.filter(needs_fallback)),
            ]
        )
        return results.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def _encode_unit(self, pre_token: bytes) -> bytes:
        if pre_token in self.specials:
            ids = [self.specials[pre_token]]
        else:
            ids = [
                token.id
                for token in self.tokenizer.model.tokenize(bytes_to_symbols(pre_token))
            ]
        return array(self.dtype.char, ids).tobytes()
