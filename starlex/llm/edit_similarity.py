"""An exact edit similarity check that runs in linear time for texts that differ by a few edits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    encode,
    exists,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    octet_length,
    repeat,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from starlex.llm.columns import indices, let

_LOOKAHEAD_WORDS = 32
# Up to this many edits, the exact distance is cheaper than the character count filter.
_NARROW_BAND = 128
# Up to this many edits, it is also cheaper than trying edit scripts on texts with similar prefixes.
_DIRECT_BAND = 16
# Up to this many edits, the prefix filter is the cheapest way to reject dissimilar texts.
_OPENING_BAND = 256
# Up to this many edits, the q-gram filter is cheaper than the edit scripts, so it runs first.
_PIECES_BAND = 2048
_QGRAM_SIZE = 4
_ROUNDING_TOLERANCE = 1e-6


def max_edit_distance(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    return floor(
        greatest(length, other_length) * (1 - min_similarity) + _ROUNDING_TOLERANCE
    )


def passes_length_filter(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    return F.abs(length - other_length) <= max_edit_distance(
        length, other_length, min_similarity
    )


def is_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether ``1 - levenshtein(a, b) / max(len(a), len(b))`` is at least ``min_similarity``.

    Common leading and trailing words are stripped, which preserves the distance. Any edit script
    then gives an upper bound, while character counts and missing q-grams give lower bounds, so the
    exact distance is needed only near the threshold.
    """

    def verify_with_bounds(case: Column) -> Column:
        x = case["x"]
        y = case["y"]
        max_edits = case["limit"]
        left, right = (array_join(array_append(words, ""), " ") for words in (x, y))
        lower_bound = greatest(
            _char_multiset_difference_size(left, right),
            _char_multiset_difference_size(right, left),
        )
        is_candidate = (max_edits <= _NARROW_BAND) | (lower_bound <= max_edits)
        is_candidate &= (max_edits <= _PIECES_BAND) | passes_qgram_filter(
            left, right, max_edits
        )
        exact_check = call_function("levenshtein", left, right, max_edits) >= 0
        upper_bound_check = (_word_substitution_cost(x, y) <= max_edits) | (
            _greedy_alignment_cost(x, y, max_edits) <= max_edits
        )
        return upper_bound_check | (is_candidate & exact_check)

    def is_within_distance(max_edits: Column) -> Column:
        words = split(a, " ").alias("x"), split(b, " ").alias("y")
        case = struct(*words, max_edits.alias("limit"))
        exact_check = call_function("levenshtein", a, b, max_edits) >= 0
        bounded_check = let(
            let(
                let(case, _strip_common_prefix_and_reverse),
                _strip_common_prefix_and_reverse,
            ),
            verify_with_bounds,
        )
        qgram_check = (max_edits > _PIECES_BAND) | passes_qgram_filter(a, b, max_edits)
        is_candidate = when(
            max_edits <= _OPENING_BAND, _passes_prefix_filter(a, b, max_edits)
        ).otherwise(qgram_check)
        return is_candidate & when(max_edits <= _DIRECT_BAND, exact_check).otherwise(
            bounded_check
        )

    return let(
        max_edit_distance(F.length(a), F.length(b), min_similarity).cast("int"),
        is_within_distance,
    )


def passes_qgram_filter(a: Column, b: Column, max_edits: Column) -> Column:
    """Apply a positional q-gram filter that rejects only texts more than ``max_edits`` apart.

    ``a`` is split into non-overlapping 4-grams. Each edit changes at most one, and the rest must
    occur in ``b``, shifted no further than the edit budget and the length difference allow.
    """
    # Pad b so that each q-gram's search window starts at the q-gram's offset in a.
    padding = repeat(lit(" "), shiftright(max_edits + F.length(a) - F.length(b), 1))
    # UTF-32 is fixed-width, so a q-gram can be accessed without scanning the preceding text.
    encoded = encode(a, "UTF-32").alias("x"), encode(
        concat(padding, b), "UTF-32"
    ).alias("y")
    # Start each search at a character's last byte, since the other bytes are usually zero.
    last_start = 4 * (F.length(a) - _QGRAM_SIZE + 1)
    starts = sequence(lit(4), last_start, lit(4 * _QGRAM_SIZE))

    def count_remaining_edits(x: Column, y: Column, window_bytes: Column) -> Column:
        def step(budget: Column, start: Column) -> Column:
            qgram = substring(x, start, 4 * _QGRAM_SIZE - 3).cast("string")
            found = substring(y, start, window_bytes).cast("string").contains(qgram)
            return when((budget < 0) | found, budget).otherwise(budget - 1)

        return aggregate(starts, max_edits, step)

    inputs = struct(*encoded, (4 * (max_edits + _QGRAM_SIZE) - 3).alias("reach"))
    remaining_edits = let(
        inputs, lambda args: count_remaining_edits(args["x"], args["y"], args["reach"])
    )
    return when(last_start > 0, remaining_edits >= 0).otherwise(True)


def _passes_prefix_filter(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the texts' prefixes are within ``max_edits`` of each other.

    Removing equal-length suffixes never increases the distance. Unrelated texts need about seven
    edits per ten characters, so short prefixes are enough to exceed the threshold.
    """
    prefix_length = max_edits + shiftright(max_edits, 1) + 6
    suffix_length = greatest(least(F.length(a), F.length(b)) - prefix_length, lit(0))
    prefixes = (F.left(text, F.length(text) - suffix_length) for text in (a, b))
    return call_function("levenshtein", *prefixes, max_edits) >= 0


def _strip_common_prefix_and_reverse(case: Column) -> Column:
    """Drop the common prefix of both word arrays and reverse the remaining words."""

    def reverse_suffix(field: str, start: Column) -> Column:
        return reverse(F.slice(case[field], start, size(case[field]))).alias(field)

    word_matches = zip_with(
        case["x"], case["y"], lambda left, right: left.eqNullSafe(right)
    )
    return let(
        array_position(array_append(word_matches, False), False).cast("int"),
        lambda start: struct(
            reverse_suffix("x", start),
            reverse_suffix("y", start),
            case["limit"].alias("limit"),
        ),
    )


def _char_multiset_difference_size(a: Column, b: Column) -> Column:
    """Return the size of the character multiset difference ``a - b``."""

    def count_excess_chars(texts: Column) -> Column:
        def count_occurrences(text_index: int, char: Column) -> Column:
            removed_bytes = octet_length(texts[text_index]) - octet_length(
                replace(texts[text_index], char)
            )
            return removed_bytes / greatest(octet_length(char), lit(1))

        return aggregate(
            array_distinct(split(texts[0], "")),
            lit(0.0),
            lambda acc, char: acc
            + greatest(
                count_occurrences(0, char) - count_occurrences(1, char), lit(0.0)
            ),
        )

    return let(array(a, b), count_excess_chars)


def _word_substitution_cost(x: Column, y: Column) -> Column:
    """Return the total character edit cost of aligning two word arrays by position."""

    def word_cost(left: Column, right: Column) -> Column:
        deletion_cost = F.length(coalesce(left, right)) + 1
        return when(left == right, 0).otherwise(
            coalesce(levenshtein(left, right), deletion_cost)
        )

    return aggregate(zip_with(x, y, word_cost), lit(0), lambda acc, cost: acc + cost)


def _greedy_alignment_cost(x: Column, y: Column, max_edits: Column) -> Column:
    """Return the character edit cost of a greedy word alignment, stopping once over ``max_edits``.

    Matching words cost nothing. On a mismatch, a word is deleted if its array realigns with the
    other within the lookahead window; otherwise it is substituted.
    """

    def make_state(i: Column, j: Column, cost: Column) -> Column:
        return struct(i.alias("i"), j.alias("j"), cost.alias("cost"))

    def can_realign(
        words: Column, index: Column, other_words: Column, other_index: Column
    ) -> Column:
        return exists(
            sequence(index + 1, index + _LOOKAHEAD_WORDS),
            lambda n: get(words, n).eqNullSafe(other_words[other_index])
            & get(words, n + 1).eqNullSafe(get(other_words, other_index + 1)),
        )

    def step(state: Column, _: Column) -> Column:
        i, j, cost = state["i"], state["j"], state["cost"]
        left, right = get(x, i), get(y, j)
        delete_left = make_state(i + 1, j, cost + F.length(left) + 1)
        delete_right = make_state(i, j + 1, cost + F.length(right) + 1)
        return (
            when(cost > max_edits, state)
            .when(left.isNull(), when(right.isNull(), state).otherwise(delete_right))
            .when(left == right, make_state(i + 1, j + 1, cost))
            .when(right.isNull() | can_realign(x, i, y, j), delete_left)
            .when(can_realign(y, j, x, i), delete_right)
            .otherwise(make_state(i + 1, j + 1, cost + levenshtein(left, right)))
        )

    return aggregate(indices(size(x) + size(y)), make_state(*[lit(0)] * 3), step)[
        "cost"
    ]
