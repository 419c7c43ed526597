"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

A model is compiled into three transducers, which are composed with each input on the fly:

- the normaliser, a deterministic transducer that rewrites characters and escapes spaces;
- the lexicon, a trie that maps a piece's characters to its id, with fallback arcs that map any
  other character to its byte ids, or to the unknown id if the model has no byte fallback;
- the grammar, which weights pieces in the tropical semiring: weights are summed along a path, and
  the lowest-cost path is chosen. For a unigram model it has one state, and each piece costs its
  negated score. BPE scores are merge ranks, which cannot be meaningfully summed, so the state is
  the previous piece, and any piece that merging could not produce after it has infinite weight.

For both model types, the ids match those of the ``sentencepiece`` library. The only exception is an
exact tie in a unigram model, such as two orderings of the same pieces, where the library's result
depends on floating-point rounding.
"""

import re
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starlex.llm.batches import (
    with_arrow_columns,
    lengths_to_bounds,
    from_binary,
    from_lists,
    concat_ranges,
    to_binary,
    to_lists,
)
from starlex.llm.characters import GOLDEN_RATIO_32, Characters
from starlex.llm.columns import text_or_empty
from starlex.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
)
from starlex.llm.piece_normaliser import SPACE_MARK, Normaliser, longest_match_pattern
from starlex.llm.subwords import UNIT_SLICE_SIZE, MergeOrder, TokenPairCache, UnitCache

_START_STATE = ""
# In SentencePiece, an unknown character costs this much more than the rarest piece.
_FALLBACK_PENALTY = 10.0
# In a unigram model, each byte after the first lowers a user-defined piece's cost by this much.
_USER_DEFINED_BONUS = 0.1
_JOINT_BITS = 20
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")

# Maps (state, piece) to (next state, weight), or to None if the weight is infinite.
Grammar = Callable[[str, str], tuple[str, float] | None]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the piece ids of the full text without BOS or EOS tokens.

    A null or empty text gives an empty array. Each row is encoded independently, without
    deduplication. Ties between equal-cost paths are broken in favour of the longest final piece.
    """
    transducer = PieceTransducer(PieceModel.read(model_path))
    return with_arrow_columns(
        docs,
        lambda texts: [transducer.encode(texts)],
        "ids array<int>",
        text_or_empty(),
        slice_size=UNIT_SLICE_SIZE,
    )


def decode_pieces(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from the piece ids in ``ids_column``.

    A null or empty array gives an empty string. Control pieces produce no output, null or
    out-of-range ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    Text round-trips through encoding and decoding, except for normaliser changes, characters the
    model cannot represent, and a literal U+2581, which decodes as a space.
    """
    decoder = PieceDecoder(PieceModel.read(model_path))
    return with_arrow_columns(
        df, lambda ids: [decoder.decode(ids)], "decoded string", col(ids_column)
    )


class PieceTransducer:
    """Encodes texts by composing a model's normaliser, lexicon and grammar."""

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model)
        costs = {
            piece.text: -piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        # BPE splits out user-defined pieces before merging; a unigram model assigns them a cost.
        self._frozen = frozenset(model.user_defined if model.kind == BPE else ())
        if model.kind != BPE:
            costs |= {
                text: _USER_DEFINED_BONUS * (1 - len(text.encode()))
                for text in model.user_defined
            }
        self._byte_fallback = model.byte_fallback
        self._unknown = model.unknown_id
        self._outputs = {
            piece.text: array("i", [piece_id]).tobytes()
            for piece_id, piece in enumerate(model.pieces)
        }
        self._pieces = list(costs)
        self._alphabet = frozenset(text for text in costs if len(text) == 1)
        bigrams = Characters(
            pa.array([a + b for text in costs for a, b in pairwise(text)])
        )
        self._joined = np.zeros(1 << _JOINT_BITS, bool)
        self._joined[_joints(bigrams.codes)[::2]] = True
        self._grammar = TokenPairCache(
            (_merge_grammar if model.kind == BPE else _unigram_grammar)(costs)
        )
        self._paths = UnitCache(self._shortest_path, np.int32)

    @cached_property
    def _lexicon(self) -> ahocorasick.Automaton:
        """An automaton that maps each piece to ``(piece, length, output, cached grammar transitions)``."""
        lexicon = ahocorasick.Automaton()
        for text in self._pieces:
            lexicon.add_word(text, self._arc(text, self._outputs[text]))
        lexicon.make_automaton()
        return lexicon

    def _arc(self, piece: str, output: bytes) -> tuple:
        return piece, len(piece), output, self._grammar.table(piece)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can span and encode each segment independently."""
        characters = Characters(self._normalise(texts))
        is_boundary = np.ones(len(characters.codes) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(_joints(characters.codes))
        is_boundary[characters.bounds] = True
        if self._frozen:
            self._set_frozen_apart(characters, is_boundary)
        segment_bounds = np.flatnonzero(is_boundary)
        ids, bounds = self._paths(characters.cut(segment_bounds))
        bounds = bounds[np.searchsorted(segment_bounds, characters.bounds)]
        if not self._byte_fallback:
            ids, bounds = _collapse_runs(ids, bounds, self._unknown)
        return to_lists(ids, bounds)

    def _set_frozen_apart(
        self, characters: Characters, is_boundary: np.ndarray
    ) -> None:
        pattern = re.compile(longest_match_pattern(self._frozen))
        for text_start, text_end in pairwise(characters.bounds):
            for start, end in map(
                re.Match.span, pattern.finditer(characters.joined, text_start, text_end)
            ):
                is_boundary[start:end] = False
                is_boundary[[start, end]] = True

    def _shortest_path(self, segment: bytes) -> bytes:
        """Find the shortest path by relaxing the acyclic composed transducer's arcs by end position."""
        text = segment.decode()
        if text in self._frozen:
            return self._outputs[text]
        arcs = self._lexicon.iter(text)
        if not self._alphabet.issuperset(text):
            arcs = sorted([*arcs, *self._fallback_arcs(text)], key=lambda arc: arc[0])
        # Best path per position and grammar state, as (weight, last output, backpointer).
        best_paths = [{_START_STATE: (0.0, b"", None)}] + [{} for _ in text]
        for end, (piece, length, output, transitions) in arcs:
            source_paths = best_paths[end + 1 - length]
            for state in source_paths:
                try:
                    transition = transitions[state]
                except KeyError:
                    transition = self._grammar.learn(state, piece)
                if transition:
                    path = source_paths[state]
                    target_paths = best_paths[end + 1]
                    target = transition[0]
                    weight = path[0] + transition[1]
                    if target not in target_paths or weight < target_paths[target][0]:
                        target_paths[target] = weight, output, path
        path, outputs = min(best_paths[-1].values()), []
        while path:
            _, output, path = path
            outputs.append(output)
        return b"".join(reversed(outputs))

    def _fallback_arcs(self, text: str) -> list[tuple]:
        def encode_fallback(character: str) -> bytes:
            if not self._byte_fallback:
                return array("i", [self._unknown]).tobytes()
            return b"".join(
                self._outputs[f"<0x{byte:02X}>"] for byte in character.encode()
            )

        return [
            (pos, self._arc(character, encode_fallback(character)))
            for pos, character in enumerate(text)
            if character not in self._alphabet
        ]


def _unigram_grammar(costs: dict[str, float]) -> Grammar:
    fallback_cost = max(costs.values()) + _FALLBACK_PENALTY
    return lambda state, piece: (state, costs.get(piece, fallback_cost))


def _merge_grammar(costs: dict[str, float]) -> Grammar:
    order = MergeOrder(lambda left, right: costs.get(left + right, inf))
    return lambda state, piece: (piece, 1.0) if order.may_follow(state, piece) else None


def _collapse_runs(
    ids: np.ndarray, bounds: np.ndarray, value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``value`` into one within each text."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != value) | (ids[:-1] != value)
    keep_mask[bounds] = True
    return ids[keep_mask[:-1]], lengths_to_bounds(keep_mask[:-1])[bounds]


def _joints(codes: np.ndarray) -> np.ndarray:
    """Hash each character bigram. Collisions are harmless: they only make a segment longer."""
    hashes = (codes[:-1] * GOLDEN_RATIO_32 + codes[1:]) * GOLDEN_RATIO_32
    return hashes >> (32 - _JOINT_BITS)


class PieceDecoder:
    """Inverts the lexicon and the normaliser. Decoding is deterministic, so it needs no weights."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        surfaces = [_surface_form(piece, model) for piece in pieces]
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.text.startswith(SPACE_MARK)
                else surface
            )
            for piece, surface in zip(pieces, surfaces)
        ]
        # Pieces at the start of a text are looked up in the second half, which omits the added space.
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._kinds = np.array([piece.kind for piece in pieces], np.uint8)
        self._unknown = model.unknown_id
        self._opens = self._kinds != CONTROL
        if model.squeeze_spaces:
            self._opens &= np.array([bool(surface) for surface in leading_surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = from_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._unknown
        ).astype(np.intp)
        start_candidates = np.flatnonzero(np.append(self._opens.take(ids), True))
        starts = start_candidates[np.searchsorted(start_candidates, bounds[:-1])]
        # Bytes on either side of a control piece must not combine into one character.
        splits = np.union1d(bounds, np.flatnonzero(self._kinds.take(ids) == CONTROL))
        leading_indices = concat_ranges(
            bounds[:-1], np.minimum(starts + 1, bounds[1:]) - bounds[:-1]
        )
        ids[leading_indices] += len(self._kinds)
        utf8, offsets = from_binary(self._surfaces.take(ids), np.uint8)
        parts = list(map(_text, to_binary(utf8, offsets[splits]).to_pylist()))
        texts = [
            "".join(parts[a:b]) for a, b in pairwise(np.searchsorted(splits, bounds))
        ]
        return pa.array(texts, pa.string())


def _surface_form(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:-1])
    special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
    return special_surfaces.get(
        piece.kind, piece.text.replace(SPACE_MARK, " ")
    ).encode()


def _text(utf8: bytes) -> str:
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", utf8.decode(errors="surrogateescape"))
