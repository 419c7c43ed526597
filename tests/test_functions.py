"""Test column expressions against plain Python reference implementations."""

import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from starlex.functions import calendar, text
from starlex.functions.documents import parse_json_object
from starlex.functions.formatting import format_mean, tsv_line
from starlex.functions.ratings import finite, star_rating
from tests.awkward import MALFORMED_JSON
from tests.support import create_dataframe, tokenize_text


@pytest.fixture
def evaluate(spark):
    def run(function, data_type, values):
        df = create_dataframe(spark, f"id int, value {data_type}", enumerate(values))
        return [
            value
            for _, value in sorted(df.select("id", function(F.col("value"))).collect())
        ]

    return run


def test_clean_text_removes_characters_without_inserting_spaces(evaluate):
    cases = {
        "The cat, the CAT!": "the cat the cat",
        "Blu-ray PS3 80's": "bluray ps s",
        "red\tfox\nden\N{NO-BREAK SPACE}x": "redfoxdenx",
        "Café İstanbul 5\N{KELVIN SIGN}": "caf stanbul ",
        "  cat &amp; d\U0001f600og $1": "  cat amp dog ",
        "123": "",
        None: None,
    }
    assert evaluate(text.clean_text, "string", cases) == list(cases.values())


def test_tokens_preserves_letters_next_to_invalid_utf8(evaluate):
    # Synthetic byte strings with many truncated and overlong sequences.
    rng = random.Random(1)
    alphabet = b"aB \x80\xbf\xc0\xc3\xe0\xe9\xed\xf0\xf4\xff\x9f\xa0"
    lines = [bytes(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(5000)]
    actual = evaluate(lambda col: text.tokens(col.cast("string")), "binary", lines)
    assert actual == [tokenize_text(line.decode("latin-1")) for line in lines]


def test_ascii_lower_preserves_non_ascii_letters(evaluate):
    assert evaluate(text.ascii_lower, "string", ["AbÉİ"]) == ["abÉİ"]


def test_strip_whitespace_removes_only_ascii_whitespace(evaluate):
    entries = ["\t a b\r\r", "\N{NO-BREAK SPACE}a\x0b\x0c", " \n"]
    assert evaluate(text.strip_whitespace, "string", entries) == [
        "a b",
        "\N{NO-BREAK SPACE}a",
        "",
    ]


def test_sliding_windows_are_padded_with_nulls(evaluate):
    actual = evaluate(
        lambda items: text.sliding_windows(items, "x", "y"),
        "array<string>",
        [["a", "b"], []],
    )
    assert actual == [[("a", "b"), ("b", None)], []]


def test_word_set_sql_rejects_uncleaned_words():
    with pytest.raises(ValueError, match="not a cleaned word"):
        text.word_set_sql(["fine", "it's"])


def test_finite_replaces_nan_and_infinities_with_null(evaluate):
    values = [4.5, -1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(finite, "double", values) == [4.5, -1.0, None, None, None, None]


@pytest.mark.parametrize(
    "kind, values",
    [
        ("double", [5.0, 1.0, 4.5, 0.0, 1e300, math.nan]),
        ("int", [5, 1, 6, 0, -1, None]),
        ("string", ["5.0", "1", "4.5", "five", "", None]),
    ],
)
def test_star_rating_accepts_only_whole_numbers_in_range(evaluate, kind, values):
    assert evaluate(star_rating, kind, values) == [5, 1, None, None, None, None]


def test_calendar_fields_are_utc(evaluate):
    timestamps = [
        datetime(2023, 12, 31, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]

    def extract_fields(timestamp):
        extractors = (
            calendar.utc_day,
            calendar.utc_week,
            calendar.utc_month,
            calendar.utc_year,
        )
        return struct(*(extract(timestamp) for extract in extractors))

    assert evaluate(extract_fields, "timestamp", timestamps) == [
        (date(2023, 12, 31), date(2023, 12, 25), date(2023, 12, 1), 2023),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1), 1969),
    ]


def test_format_mean_uses_twelve_significant_digits(evaluate):
    means = [
        total / n for n in (3, 100, 114, 228, 4096) for total in range(n, 5 * n + 1)
    ]
    means += [0.0, -2.5, 1 / 30, 100.0, 1200.0, 1e3 / 7, 1e-5, 1.5e-7, 1e12, 1.25e20]

    def format_expected(mean):
        digits = f"{mean:.12g}"
        return digits if "." in digits or "e" in digits else digits + ".0"

    assert evaluate(format_mean, "double", [*means, None]) == [
        *map(format_expected, means),
        None,
    ]


def test_tsv_line_does_not_quote_fields(evaluate):
    lines = evaluate(lambda title: tsv_line(title, lit(7)), "string", [' 12" \t', None])
    assert lines == [' 12" \t\t7', "None\t7"]


def test_parse_json_object_accepts_same_lines_as_python(evaluate):
    # Fuzz the parser with randomly corrupted copies of a synthetic document.
    rng = random.Random(2)
    document = '{"asin": "A\\"1", "overall": -4.5e0, "x": [1, {"y": null}], "z": true}'
    lines = [
        *MALFORMED_JSON,
        '{"overall": NaN}',
        '{"asin": "A",}',
        '{"_checksum": "own"}',
        "{} /**/",
    ]
    for _ in range(6000):
        start = rng.randrange(len(document) + 1)
        inserted = "".join(rng.choices('{}[]",:\\ 0e', k=rng.randint(0, 2)))
        lines.append(
            document[:start] + inserted + document[start + rng.choice([0, 1, 3, 99]) :]
        )

    def is_json_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=int), dict)
        except ValueError:
            return False

    accepted = evaluate(
        lambda col: parse_json_object(col, "asin", "overall").isNotNull(),
        "string",
        lines,
    )
    assert [
        line for line, ok in zip(lines, accepted) if ok != is_json_object(line)
    ] == []
