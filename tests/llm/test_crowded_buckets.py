"""Test skewed-bucket matching, which limits disk usage while still comparing all pairs of lines."""

import random
from itertools import combinations

import duckdb
import pytest
from pyspark.sql.functions import greatest, least

from starlex.llm import crowded_buckets
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, create_dataframe


@pytest.mark.parametrize(
    "strip_bytes", [1 << 20, 8000], ids=["one turn", "several turns"]
)
def test_similar_pairs_match_brute_force(big_spark, monkeypatch, strip_bytes):
    monkeypatch.setattr(crowded_buckets, "_STRIP_BYTES", strip_bytes)
    # Synthetic lines, truncated or corrupted to fall on both sides of the 10% edit distance threshold.
    rng, texts = random.Random(2), []
    for line in (
        generate_text(num_words, num_words) for num_words in (3, 18, 20, 22, 50, 95)
    ):
        for edit_rate in (0, 0.04, 0.1, 0.11, 0.19):
            num_edits = int(edit_rate * len(line))
            edit_positions = set(rng.sample(range(len(line)), num_edits))
            texts += [
                line[num_edits:],
                "".join("😀" if n in edit_positions else c for n, c in enumerate(line)),
            ]

    def is_match(a, b):
        pair = [texts[n].replace("😀", "#") for n in (a, b)]
        (distance,) = duckdb.execute("SELECT levenshtein(?, ?)", pair).fetchone()
        return 10 * distance <= max(map(len, pair))

    rows = [(n, len(text), text) for n, text in enumerate(texts)]
    forms = create_dataframe(big_spark, "form bigint, length int, text string", rows)
    members = forms.selectExpr(
        "explode(array(1, 2)) AS bucket", "form", "length", "form AS group"
    )
    edges = crowded_buckets.match_skewed_buckets(members, forms, 0.9)
    assert_same_rows(
        edges.select(least("a", "b"), greatest("a", "b")).collect(),
        [pair for pair in combinations(range(len(texts)), 2) if is_match(*pair)],
    )
