"""SentencePiece normalisation, implemented as two chained deterministic transducers.

The first applies the model's character rewrite rules, and the second collapses and escapes spaces.
A deterministic transducer has one path per input, so composing with it is a plain string rewrite.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc

from starlex.llm.piece_model import PieceModel

SPACE_MARK = "▁"
_NEVER_MATCH_PATTERN = "(?!)"


class Normaliser:
    """Applies a model's normalisation rules to texts before they are split into pieces."""

    def __init__(self, model: PieceModel):
        self._rewrite = (
            CharacterMap(model.rewrites, model.user_defined) if model.rewrites else None
        )
        self._squeezes = [("^ +", ""), (f"[ {SPACE_MARK}]+$", ""), ("  +", " ")]
        self._squeezes *= model.squeeze_spaces
        self._prefix = SPACE_MARK * model.dummy_prefix

    def __call__(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self._rewrite:
            texts = pa.array(map(self._rewrite, texts.to_pylist()), pa.string())
        for pattern, replacement in self._squeezes:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
            is_empty = pc.equal(texts, "")
        escaped = pc.replace_substring(texts, " ", SPACE_MARK)
        return pc.if_else(
            is_empty, escaped, pc.binary_replace_slice(escaped, 0, 0, self._prefix)
        )


class CharacterMap:
    """Applies the longest matching rule at each position, unless a ``protected`` string starts there."""

    def __init__(self, rewrites: dict[str, str], protected: Iterable[str]):
        self._rewrites = rewrites
        self._longest = max(map(len, rewrites))
        single_char = _character_class(
            source for source in rewrites if len(source) == 1
        )
        continuation = _character_class(
            character for source in rewrites for character in source[1:]
        )
        # All other characters are copied unchanged, so the transducer can skip them.
        self._stops = re.compile(
            f"(?s)({longest_match_pattern(protected)})|.(?={continuation})|{single_char}"
        )

    def __call__(self, text: str) -> str:
        parts, cursor = [], 0
        while match := self._stops.search(text, cursor):
            source = match[1] or self._source_at(text, match.start())
            parts += [
                text[cursor : match.start()],
                match[1] or self._rewrites.get(source, source),
            ]
            cursor = match.start() + len(source)
        return "".join([*parts, text[cursor:]])

    def _source_at(self, text: str, start: int) -> str:
        candidates = (
            text[start : start + length] for length in range(self._longest, 1, -1)
        )
        return next(
            (source for source in candidates if source in self._rewrites), text[start]
        )


def longest_match_pattern(strings: Iterable[str]) -> str:
    """Build a regex that matches the longest of ``strings`` starting at a given position."""
    return (
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        or _NEVER_MATCH_PATTERN
    )


def _character_class(characters: Iterable[str]) -> str:
    """Build a regex character class, using ranges to avoid a linear scan over rare characters."""
    codes = set(map(ord, characters))
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = "".join(rf"\U{start:08x}-\U{end:08x}" for start, end in zip(starts, ends))
    return f"[{ranges}]" if ranges else _NEVER_MATCH_PATTERN
