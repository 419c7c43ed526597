"""Generate a small dataset that covers edge cases.

All content, including the malformed JSON and invalid UTF-8, is synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from starlex.defaults import CATEGORIES
from tests.support import made_up_word

MUSIC, FILM, GAMES, TOYS = CATEGORIES

STOP_WORD_ENTRIES = [
    "the",
    " of\t",
    "and\r\r",
    "and",
    "",
    " ",
    "Cat",
    "it's",
    "so so",
    "dont",
    "unused",
]
_COMMON_WORDS = [
    "the",
    "of",
    "and",
    "cat",
    "planet",
    "planet",
    "planet",
    "Planet!",
    "garden",
    "don't",
]
_EDGE_CASE_WORDS = [
    *(
        "planes",
        "planes",
        "planes",
        "plane",
        "planets",
        "gardan",
        "garrden",
        "Blu-ray",
        "&amp;",
    ),
    *("Café", "İstanbul", "a\tb", "c\nd", "e\rf", "\U0001f600", ""),
    *(
        "z" * 300,
        "cat\U0001f600",
        "cat！",
        "123",
        "5\N{KELVIN SIGN}",
        "g\N{NO-BREAK SPACE}h",
    ),
]
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, 6.0, 4.5, -1.0]
_START_TIME = datetime(2021, 11, 1, tzinfo=UTC)

# (ASIN, review count, ratings to sample from). Several products tie or are at the threshold.
_REVIEW_SPECS = [
    ("HOT", 900, [1, 2, 3, 4, 5, 5, 5] * 8 + _EDGE_CASE_RATINGS),
    ("TIE1", 100, [5]),
    ("TIE2", 130, [5, 5, 5, None, math.nan]),
    ("ÉLSEWHERE", 101, [5]),
    ("SHORT", 99, [5]),
    ("UNLISTED", 120, [5]),
    ("UNRATED", 110, [None, math.nan, math.inf]),
    ("TWICE", 140, [3, 4, 5]),
    ("twice", 100, [1, 2]),
    ("NOLIST", 105, [5]),
    ("", 100, [1, 2, 3]),
    (None, 120, [1, 3, 5]),
    *((f"P{i}", 1 + i % 35, [1, 2, 3, 4, 5]) for i in range(30)),
]
_CATALOG_PRODUCTS = [
    ("HOT", ' Tab\there "quoted" &amp; ü ', [GAMES, MUSIC, GAMES, None, ""]),
    ("TIE1", None, [FILM, "Drama"]),
    ("TIE2", "Two\nlines", [FILM, FILM]),
    ("ÉLSEWHERE", "", ["Books", "movies & tv", "Movies &amp; TV"]),
    ("SHORT", "One review short", [MUSIC]),
    ("UNRATED", "Never rated", [TOYS, "Lonely"]),
    ("TWICE", "First listing", [TOYS]),
    ("TWICE", "Second listing", [TOYS, MUSIC]),
    ("TWICE", None, []),
    ("twice", "Lower case", [TOYS, "all", "other"]),
    ("NOLIST", "No categories", None),
    ("", "Empty code", [GAMES]),
    (None, "No code", [MUSIC]),
    ("UNREVIEWED", "No reviews", [GAMES]),
    ("P1", "Only a null label", [None]),
    *(
        (f"P{i}", f"Title {i}", [CATEGORIES[i % 4], f"Label {i % 3}"])
        for i in range(3, 30)
    ),
]

MALFORMED_JSON = [
    *("", "  ", "null", "17", '"text"', "[]", '[{"asin": "A"}]', "export interrupted"),
    *(
        '{"asin": "A"',
        '{"asin": "A',
        '{"asin": "A"} junk',
        '{"asin": "A"}{"asin": "B"}',
    ),
    *('{"asin": "A"},{"asin": "B"}', '{"asin": "A"}]', "{'asin': 'A'}", '{asin: "A"}'),
    *('{"overall": 04}', '{"asin": "raw\ttab"}', '{"asin": "bad \\q escape"}'),
]
_RATING_VALUES = [
    *(
        5,
        4.0,
        4.5,
        -1,
        0,
        1e2,
        10**30,
        "4",
        "4.0",
        "04",
        "4.",
        ".5",
        "-4",
        " 4",
        "4\n",
        "4,0",
        "",
    ),
    *("1e0", "٤", "NaN", None, True, [4], {"$numberDouble": "4"}),
]
_STRING_VALUES = [
    "A",
    " café &amp; \U0001f600\n",
    "",
    None,
    17,
    False,
    ["A"],
    {"title": "A"},
]
_CATEGORY_VALUES = [
    *(
        ["a", "b", "a"],
        [["a", "b"], None, ["a"]],
        [[]],
        [],
        "a",
        '["a"]',
        None,
        7,
        {"a": ["b"]},
    ),
    *(["", None, 3, True, {"a": "b"}, ["c", 4, None, ["too deep"]], '["d"]'],),
]


def _text(rng, max_words):
    def sample_word():
        draw = rng.random()
        if draw < 0.5:
            return rng.choice(_COMMON_WORDS)
        return (
            rng.choice(_EDGE_CASE_WORDS)
            if draw < 0.53
            else made_up_word(int(rng.paretovariate(0.5)) % 900)
        )

    return " ".join(sample_word() for _ in range(rng.randint(0, max_words)))


def _generate_review_fields(rng, asin, ratings):
    """Generate ``(asin, overall, review_text, reviewer_id, reviewed_at)``.

    Reviewer IDs are skewed: one reviewer accounts for about a third of the reviews.
    """
    reviewed_at = rng.choices(
        [
            _START_TIME + timedelta(minutes=rng.randrange(120 * 24 * 60)),
            datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC),
            datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
            None,
        ],
        [85, 10, 2, 3],
    )[0]
    reviewer_id = rng.choices([-7, rng.randrange(900), None], [33, 62, 5])[0]
    text = None if rng.random() < 0.03 else f"{_text(rng, 14)} {rng.choice([asin, 1])}"
    return asin, rng.choice(ratings), text, reviewer_id, reviewed_at


def _generate_reviews(rng):
    rows = [
        _generate_review_fields(rng, asin, ratings)
        for asin, n, ratings in _REVIEW_SPECS
        for _ in range(n)
    ]
    rng.shuffle(rows)
    week = timedelta(hours=168)
    delays = [timedelta(minutes=1), -week, week, week + timedelta(microseconds=1)]
    return [
        (
            3 * i - 100,
            *row,
            None if i % 9 == 0 else (row[-1] or _START_TIME) + rng.choice(delays),
        )
        for i, row in enumerate(rows)
    ]


def _generate_review_changes(rng, reviews):
    existing_ids = [row[0] for row in rng.sample(reviews, 120)]
    rows = []
    for change_id in range(-20, 380):
        op = rng.choice(["insert", "update", "delete"])
        asin, _, ratings = rng.choice([*_REVIEW_SPECS[:12], ("NEW", 0, [0.1, 0.7])])
        fields = (
            (None,) * 5
            if op == "delete"
            else _generate_review_fields(rng, asin, ratings)
        )
        review_id = (
            rng.choice(existing_ids)
            if rng.random() < 0.7
            else 10**6 + rng.randrange(60)
        )
        rows.append((change_id, op, review_id, *fields, _START_TIME))
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _distribute_lines_to_files(rng, lines):
    """Assign lines to files with edge-case names. Line numbers have gaps and cross block boundaries."""
    next_line_no = {
        "a b/c+d%20=.txt": 4090,
        "007": 1,
        "7": 1,
        "über": (1 << 24) - 9,
        "": 1,
    }
    rows = []
    for line in lines:
        file_name = rng.choices(list(next_line_no), [10, 3, 1, 4, 1])[0]
        rows.append((file_name, next_line_no[file_name], line))
        next_line_no[file_name] += rng.choices([1, 2, 5000], [90, 5, 5])[0]
    rng.shuffle(rows)
    return rows


def _generate_dialogue_line(rng):
    words = _text(rng, 8).encode(rng.choice(["utf-8", "latin-1"]), "replace")
    heading = b"# " + rng.choice([b"One (1999)", b"One (1999) ", b"Caf\xe9: Two", b""])
    line_variants = [
        heading,
        b"Sp\xe9aker: " + words,
        b"  " + words,
        b"[aside: " + words + b"]",
        words,
    ]
    edge_cases = [
        b"",
        b"#hash: tag",
        b"a: b: c\xe2\x82d \xf0\x9fe \xc3",
        b":\xed\xa0\x80x",
    ]
    return rng.choices([*line_variants, rng.choice(edge_cases)], [1, 8, 4, 2, 1, 2])[0]


def _generate_export_lines(rng, field_values):
    lines = list(MALFORMED_JSON) + [
        "{}",
        ' {"ASIN": "A"} \r',
        '{"asin": "A", "asin": "A"}',
    ]
    for _ in range(200):
        document = {name: rng.choice(values) for name, values in field_values.items()}
        document["maker"] = {"title": "nested", "asin": "nested", "overall": 1}
        selected_keys = rng.sample(sorted(document), rng.choice([3, 4, 4]))
        lines.append(
            json.dumps(
                {k: document[k] for k in selected_keys}, ensure_ascii=rng.random() < 0.5
            )
        )
    return _distribute_lines_to_files(rng, lines)


def generate_edge_case_tables():
    rng = random.Random(7)
    reviews = _generate_reviews(rng)
    strings = _STRING_VALUES
    return {
        "reviews": reviews,
        "review_changes": _generate_review_changes(rng, reviews),
        "products": [(10 - 3 * i, *row) for i, row in enumerate(_CATALOG_PRODUCTS)],
        "book_lines": _distribute_lines_to_files(
            rng, [_text(rng, rng.choice([0, 1, 9])) for _ in range(600)]
        )
        + [("long", 1, " ".join(_text(rng, 20) for _ in range(1000)))],
        "quote_lines": _distribute_lines_to_files(
            rng, [_generate_dialogue_line(rng) for _ in range(500)]
        ),
        "review_dump": _generate_export_lines(
            rng, {"asin": strings, "overall": _RATING_VALUES, "reviewText": strings}
        ),
        "product_dump": _generate_export_lines(
            rng, {"asin": strings, "title": strings, "categories": _CATEGORY_VALUES}
        ),
        "stop_lines": [(entry,) for entry in STOP_WORD_ENTRIES],
        "documents": [
            (i, rng.choice([None, _text(rng, 60)]), rng.choice(["en", "EN", "", None]))
            for i in range(80)
        ],
    }
