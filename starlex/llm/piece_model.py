"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import NamedTuple

# Enum values for piece types and model types in the protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf field numbers of the model, piece, trainer and normaliser messages.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by piece id, and its normaliser settings."""

    pieces: tuple[Piece, ...]
    kind: int
    byte_fallback: bool
    rewrites: dict[str, str]
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @property
    def user_defined(self) -> list[str]:
        """User-defined pieces such as ``<mask>``, which should not be split."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a unigram or BPE model that uses the default word-prefix space marker."""
        model = _fields(Path(path).read_bytes())
        trainer = _parse_settings(b"".join(model[_TRAINER]))
        normaliser = _parse_settings(b"".join(model[_NORMALISER]))
        pieces = tuple(
            Piece(
                piece[_TEXT].decode(),
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
                piece.get(_KIND, NORMAL),
            )
            for piece in map(_parse_settings, model[_PIECES])
        )
        kind = trainer.get(_MODEL_TYPE, UNIGRAM)
        unsupported = {
            "a word or character model": kind not in (UNIGRAM, BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "rules for decoding": _parse_settings(b"".join(model[_DENORMALISER])).get(
                _CHARACTER_MAP
            ),
            "unused pieces": any(piece.kind == UNUSED for piece in pieces),
        }
        if reasons := [name for name, present in unsupported.items() if present]:
            raise ValueError(f"{path} is not supported: {', '.join(reasons)}")
        return cls(
            pieces,
            kind,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            rewrites=_rewrites(normaliser.get(_CHARACTER_MAP, b"")),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _rewrites(character_map: bytes) -> dict[str, str]:
    """Extract the rewrite rules from a precompiled character map.

    The map is a byte-level double-array trie followed by the output strings. Each trie entry is
    either an arc, stored at index ``state XOR label``, or the offset of an output string.
    """
    if not character_map:
        return {}
    (trie_size,) = struct.unpack_from("<I", character_map)
    trie = struct.unpack_from(f"<{trie_size // 4}I", character_map, 4)
    outputs = character_map[4 + trie_size :]
    output_flag, final_flag = 1 << 31, 1 << 8
    arcs = defaultdict(list)
    for index, entry in enumerate(trie):
        if entry & 0xFF and not entry & output_flag:
            arcs[index ^ entry & 0xFF].append(index)

    @cache
    def collect_rules(index: int) -> list[tuple[bytes, str]]:
        state = index ^ (trie[index] >> 10 << (8 if trie[index] & 1 << 9 else 0))
        rules = [
            (bytes([arc ^ state]) + suffix, output)
            for arc in arcs[state]
            for suffix, output in collect_rules(arc)
        ]
        if trie[index] & final_flag:
            start = trie[state] - output_flag
            rules.append((b"", outputs[start : outputs.index(0, start)].decode()))
        return rules

    return {source.decode(): output for source, output in collect_rules(0)}


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        shift, pos = shift + 7, pos + 1
    return value | message[pos] << shift, pos + 1
