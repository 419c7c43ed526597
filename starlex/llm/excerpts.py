"""Blocking keys that tolerate many word edits, using only built-in Spark functions.

Each key is the hash of a character shingle, and shingles that fall between edits are unchanged.
Texts are treated as circular, so the suffix and prefix form one contiguous span.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

# (min length, exclusive max length, shingle width, shingles per text). The first three are in units
# of characters per allowed edit. The shortest texts emit every shingle; at least one stays intact.
_TIERS = ((1, 5, 1, 64), (5, 15, 1.6, 32), (15, float("inf"), 2, 32))
# Shingles sized for this similarity threshold are also valid for any higher threshold.
_MAX_SIMILARITY = 0.9
_ROUNDING_TOLERANCE = 1e-6


def excerpt_hashes(text: Column, min_similarity: float) -> Column:
    """Return distinct shingle hashes of ``text``, whose words must be separated by single spaces.

    Longer texts have longer unedited spans, so they use wider shingles to reduce false positives.
    A text also emits the next tier's shingles if it could be similar to a text in that tier.
    """
    similarity = min(min_similarity, _MAX_SIMILARITY)
    chars_per_edit = 1 / (1 - similarity)
    length = F.length(text) + _ROUNDING_TOLERANCE
    tier_hashes = (
        when(
            (length >= min_length * chars_per_edit * similarity)
            & (length < max_length * chars_per_edit),
            _smallest_hashes(
                text, int(width * chars_per_edit + _ROUNDING_TOLERANCE), max_hashes
            ),
        ).otherwise(_empty_hash_array())
        for min_length, max_length, width, max_hashes in _TIERS
    )
    return concat(*tier_hashes)


def _smallest_hashes(text: Column, width: int, max_hashes: int) -> Column:
    """Return up to ``max_hashes`` of the smallest shingle hashes.

    Shingles that start at a word boundary take priority, so long texts can skip hashing the rest.
    """
    circular_text = concat(lit(" "), text, lit(" "), substring(text, 1, width - 2))

    def hash_shingles(pattern: str) -> Column:
        shingles = regexp_extract_all(circular_text, lit(pattern), 1)
        return sort_array(transform(shingles, lambda shingle: xxhash64(shingle)))

    # Outside a lambda, Spark sorts and merges the hashes as primitives in generated code.
    word_aligned = hash_shingles(f" (?=(.{{{width - 1}}}))")
    unaligned = hash_shingles(f"(?=([^ ].{{{width - 1}}})).")
    has_few_words = substring_index(text, " ", max_hashes - 1) == text
    fallback_hashes = when(has_few_words, unaligned).otherwise(_empty_hash_array())
    return array_distinct(F.slice(concat(word_aligned, fallback_hashes), 1, max_hashes))


def _empty_hash_array() -> Column:
    return array().cast("array<bigint>")
