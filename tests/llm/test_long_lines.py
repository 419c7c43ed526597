"""Test that edit distance prefilters prune long dissimilar lines without false negatives."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, levenshtein

from starlex.llm import edit_similarity
from starlex.llm.outlines import may_be_similar, build_signatures
from tests.support import create_dataframe


def generate_random_string(seed, length, alphabet="abcdefghijklmné中😀 "):
    """Return a seeded random string for use as synthetic test data."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_variants_at_threshold(line):
    """Return variants with 10% of the line edited by substitution, deletion or shifting."""
    n_edits = len(line) // 10
    chunks = [line[i : i + 9] for i in range(0, len(line), 10)]
    shifted = line[n_edits // 2 :] + "#" * (n_edits // 2)
    return [
        "#".join(chunks) + "#",
        "".join(chunks),
        line[n_edits:],
        line[:-n_edits],
        shifted,
    ]


def compute_pair_similarity(spark, lengths):
    """Return a DataFrame of labelled ``(a, b, similar)`` pairs, each in both orders."""
    rows = []
    for length in lengths:
        line = generate_random_string(length, length)
        rows += [(line, variant, True) for variant in make_variants_at_threshold(line)]
        rows.append((line, generate_random_string(length + 1, length - 20), False))
    swapped_rows = [(b, a, is_similar) for a, b, is_similar in rows]
    return create_dataframe(
        spark, "a string, b string, similar boolean", rows + swapped_rows
    )


def test_signatures_prune_long_dissimilar_lines(spark):
    pairs_df = compute_pair_similarity(spark, [900, 950, 1400, 1600, 2000, 2500])
    lines_df = pairs_df.selectExpr(
        "a AS key", "a AS text", "length(a) AS length"
    ).distinct()
    signatures_df = build_signatures(lines_df, "key").localCheckpoint()
    pairs_df = pairs_df.join(signatures_df.toDF("a", "x"), "a").join(
        signatures_df.toDF("b", "y"), "b"
    )
    results = pairs_df.select("similar", may_be_similar("x", "y", 0.9)).collect()
    assert sorted(results) == [(False, False)] * 12 + [(True, True)] * 60


def test_qgram_filter_prunes_very_long_dissimilar_lines(spark):
    a, b = col("a"), col("b")
    max_distance = edit_similarity.max_edit_distance(
        F.length(a), F.length(b), 0.9
    ).cast("int")
    result = compute_pair_similarity(spark, [3000, 6000]).select(
        "similar",
        edit_similarity.passes_qgram_filter(a, b, max_distance),
        edit_similarity.is_similar(a, b, 0.9),
    )
    assert sorted(result.collect()) == [(False,) * 3] * 4 + [(True,) * 3] * 20


def test_unmatched_qgram_count_never_exceeds_edit_distance(spark, monkeypatch):
    for band in ("_DIRECT_BAND", "_OPENING_BAND", "_PIECES_BAND"):
        monkeypatch.setattr(edit_similarity, band, -1)
    # Synthetic texts, deliberately corrupted at random positions.
    rng, rows = random.Random(4), []
    for seed in range(3000):
        variant = text = generate_random_string(seed, rng.randrange(60))
        for _ in range(rng.randrange(9)):
            pos = rng.randint(0, len(variant))
            variant = (
                variant[:pos]
                + rng.choice(["", "#", "😀"])
                + variant[pos + rng.randrange(2) :]
            )
        rows.append((text, variant))
    a = col("a")
    b = col("b")
    distance = levenshtein("a", "b")
    result = create_dataframe(spark, "a string, b string", rows).select(
        edit_similarity.passes_qgram_filter(a, b, distance),
        edit_similarity.is_similar(a, b, 0.9),
        10 * distance <= greatest(F.length(a), F.length(b)),
    )
    assert set(result.collect()) == {(True, True, True), (True, False, False)}
