"""Candidate segment generation and segment-level feature extraction for batches of texts."""

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa

from starlex.llm.characters import Characters
from starlex.llm.personal_patterns import extract_digits, fits_byte, passes_luhn

NUM_FEATURE_BUCKETS = 1 << 16
# An alphanumeric token's shape is the bitwise OR of these flags. Any other ASCII character has its
# own shape, offset by _MARKS, and all remaining characters share the last shape.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_CASELESS = 8
_MARKS = 16
_NUM_SHAPES = _MARKS + 129
# Types of gap between adjacent tokens.
_NOTHING, _SPACE, _BREAK, _NEW_TEXT = range(4)
_CONTEXT_SIZE = 3
_NUMBER_PATTERN = re.compile("[0-9]+")

# A half-open range of token indices: [start, end).
Segment = tuple[int, int]


def _character_shapes(alphabet: np.ndarray) -> np.ndarray:
    shapes = np.minimum(np.arange(len(alphabet)), 128) + _MARKS
    alphanumeric = np.strings.isalnum(alphabet)
    masks = [
        check(alphabet)
        for check in (np.strings.islower, np.strings.isupper, np.strings.isdigit)
    ]
    shapes[alphanumeric] = np.select(masks, [_LOWER, _UPPER, _DIGIT], _CASELESS)[
        alphanumeric
    ]
    return np.where(np.strings.isspace(alphabet), 0, shapes).astype(np.uint8)


class TokenBatch:
    """Texts tokenised into alphanumeric runs and single symbols, indexed across the whole batch."""

    def __init__(self, texts: pa.Array):
        characters = Characters.spaced(texts)
        shapes = characters.classify(_character_shapes)
        non_space = shapes > 0
        alphanumeric = (shapes > 0) & (shapes < _MARKS)
        is_boundary = ~(alphanumeric[1:] & alphanumeric[:-1])
        self.joined = characters.joined
        self.origins = characters.bounds[:-1] + 1
        self.starts = np.flatnonzero(is_boundary & non_space[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & non_space[:-1]) + 1
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.shapes = np.bitwise_or.reduceat(shapes, self.starts)
        distance = self.starts - np.append(0, self.ends)[:-1]
        is_space = (distance == 1) & (
            characters.codes.take(self.starts - 1) == ord(" ")
        )
        # The gap type before each token, plus a sentinel after the last token.
        self.gaps = np.append(
            np.select([distance == 0, is_space], [_NOTHING, _SPACE], _BREAK), 0
        )
        self.gaps[self.bounds] = _NEW_TEXT

    def segment(self, row: int, start: int, end: int) -> Segment:
        """Return the range of tokens that overlap a character range in the given row."""
        first = np.searchsorted(self.ends, self.origins[row] + start, "right")
        stop = np.searchsorted(self.starts, self.origins[row] + end)
        return int(max(first, self.bounds[row])), int(min(stop, self.bounds[row + 1]))

    def locate(self, segment: Segment) -> tuple[int, int, int]:
        """Return a segment's row index and its start and end character offsets in that row."""
        row = int(np.searchsorted(self.bounds, segment[0], "right")) - 1
        origin = self.origins[row]
        return (
            row,
            int(self.starts[segment[0]] - origin),
            int(self.ends[segment[1] - 1] - origin),
        )

    def features(self, segment: Segment) -> list[int]:
        """Return a fixed-length list of hashed features for the segment and its context."""
        start, end = segment
        content = self.joined[self.starts[start] : self.ends[end - 1]]
        shapes = self.shapes[start:end].tolist()
        gaps = self.gaps[start + 1 : end].tolist()
        digits = extract_digits(content)
        numbers = _NUMBER_PATTERN.findall(content)
        unique_shapes = sorted(set(shapes))
        n_digits = min(len(digits), 24)
        before = self._context(start, -1)
        after = self._context(end, 1)
        raw_features = [
            "",
            (shapes, gaps),
            (shapes, all(map(fits_byte, numbers))),
            (unique_shapes, len(shapes)),
            (unique_shapes, any(gaps)),
            (unique_shapes, len(content).bit_length()),
            (unique_shapes, [len(number) for number in numbers]),
            (unique_shapes, n_digits),
            (n_digits // 4, passes_luhn(digits)),
            self._word(start),
            self._word(end - 1),
            (shapes[0], before[0][:2]),
            (shapes[-1], after[0][:2]),
            [gap for gap, _, _ in before[:2]],
            [gap for gap, _, _ in after[:2]],
            *(word for _, _, word in [*before, after[0]]),
        ]
        return [
            crc32(f"{n} {value}".encode()) % NUM_FEATURE_BUCKETS
            for n, value in enumerate(raw_features)
        ]

    def _word(self, token: int) -> str:
        return self.joined[self.starts[token] : self.ends[token]].lower()

    def _context(self, boundary: int, direction: int) -> list[tuple[int, int, str]]:
        """Return ``(gap, shape, word)`` for the nearest tokens past a boundary in the same text."""
        context = []
        while len(context) < _CONTEXT_SIZE and self.gaps[boundary] != _NEW_TEXT:
            token = min(boundary, boundary + direction)
            context.append(
                (int(self.gaps[boundary]), int(self.shapes[token]), self._word(token))
            )
            boundary += direction
        return context + [(_BREAK, 0, "")] * (_CONTEXT_SIZE - len(context))


class SegmentFilter:
    """Generates candidate segments whose token shapes match those of the training entities.

    A candidate is either one token shaped like a single-token entity, or a span whose first, inner
    and last shape bigrams were seen in those positions in entities. Very few spans in prose match.
    """

    def __init__(self, max_tokens: int):
        self._max_tokens = max_tokens
        self._alone = np.zeros(_NUM_SHAPES, bool)
        self._opening, self._inner, self._closing = np.zeros(
            (3, _NUM_SHAPES * 4 * _NUM_SHAPES), bool
        )

    def learn(self, tokens: TokenBatch, entities: Iterable[Segment]) -> None:
        bigrams = self._joints(tokens)
        for start, end in entities:
            if end - start == 1:
                self._alone[tokens.shapes[start]] = True
            else:
                self._inner[bigrams[start : end - 1]] = True
                self._opening[bigrams[start]] = self._closing[bigrams[end - 2]] = True

    def propose(self, tokens: TokenBatch) -> list[Segment]:
        """Return the sorted candidate segments of at most ``max_tokens`` tokens."""
        bigrams = self._joints(tokens)
        candidates = [
            (i, i + 1) for i in np.flatnonzero(self._alone.take(tokens.shapes)).tolist()
        ]
        starts = np.flatnonzero(self._opening.take(bigrams))
        for width in range(2, self._max_tokens + 1):
            starts = starts[self._inner[bigrams[starts + width - 2]]]
            matched_starts = starts[self._closing[bigrams[starts + width - 2]]]
            candidates += [(start, start + width) for start in matched_starts.tolist()]
        return sorted(candidates)

    @staticmethod
    def _joints(tokens: TokenBatch) -> np.ndarray:
        """Encode each token's shape, the following gap and the next shape as one bigram id."""
        next_shapes = np.append(tokens.shapes, 0)[1:]
        return (
            tokens.shapes.astype(np.intp) * 4 + tokens.gaps[1:]
        ) * _NUM_SHAPES + next_shapes
