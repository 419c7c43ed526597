"""Text normalization and tokenization functions.

All characters except ASCII letters and spaces are removed rather than replaced, so the surrounding
characters are joined: ``Blu-ray`` becomes ``bluray`` and ``don't`` becomes ``dont``.
"""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    decode,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    translate,
)

# List the characters explicitly: Java compiles them into one table lookup, whereas ranges such as
# a-z become a chain of calls. This makes cleaning, which dominates most jobs, about 7x as fast.
_ALLOWED_CHARS = string.ascii_letters + " "
STRIP_NON_LETTERS_PATTERN = f"([{_ALLOWED_CHARS}]*)[^{_ALLOWED_CHARS}]*"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_non_letters(text: Column | str) -> Column:
    """Remove all characters except ASCII letters and spaces."""
    return regexp_replace(text, STRIP_NON_LETTERS_PATTERN, "$1")


def clean_text(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII letters and spaces.

    Stripping runs first because Unicode lowercasing maps U+0130 and U+212A to ASCII letters.
    """
    return lower(strip_non_letters(text))


def split_words(text: Column | str) -> Column:
    """Split on single spaces, keeping empty strings."""
    return split(text, " ")


def tokens(text: Column | str) -> Column:
    """Return the non-empty tokens of the cleaned text in order, or an empty array for null."""
    return array_remove(split_words(clean_text(coalesce(text, lit("")))), "")


def sliding_windows(items: Column | str, *names: str) -> Column:
    """Return the sliding window starting at each array element, as a struct with fields ``names``.

    Fields past the end of the array are null.
    """
    shifted = (
        F.slice(items, i + 1, size(items)).alias(name) for i, name in enumerate(names)
    )
    return arrays_zip(*shifted)


def _validate_words(words: Iterable[str]) -> list[str]:
    words = list(words)
    for word in words:
        if not re.fullmatch("[a-z]+", word):
            raise ValueError(f"not a cleaned word: {word!r}")
    return words


def word_set_sql(words: Iterable[str]) -> str:
    """Format cleaned words as the value list of a SQL ``IN`` predicate.

    Parsing one expression is much faster than making a JVM call for each of hundreds of words.
    """
    return "('" + "', '".join(_validate_words(words)) + "')"


def is_one_of(column: str, words: Iterable[str]) -> Column:
    """Check whether the token in ``column`` is in the cleaned ``words``, using a hash set."""
    return expr(f"`{column}` IN {word_set_sql(words)}")


def word_array(words: Iterable[str]) -> Column:
    """Build a constant array column from cleaned words."""
    return array_remove(split_words(lit(" ".join(_validate_words(words)))), "")


def strip_whitespace(text: Column | str) -> Column:
    """Trim ASCII whitespace, including tabs and carriage returns, from both ends."""
    return btrim(text, lit(string.whitespace))


def unwrap_lines(text: Column | str) -> Column:
    """Replace line breaks with spaces so that cleaning does not join words across lines."""
    return replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def decode_latin1(data: Column | str) -> Column:
    """Decode bytes as Latin-1, which accepts every byte sequence."""
    return decode(data, "ISO-8859-1")
