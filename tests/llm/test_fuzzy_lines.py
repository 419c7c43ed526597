"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import duckdb
import pytest
from pyspark.sql.functions import col, explode, expr, split, xxhash64

from starlex.llm import edit_similarity
from starlex.llm.edit_similarity import is_similar
from starlex.llm.fuzzy_lines import (
    LineMatchConfig,
    deduplicate_lines,
    fingerprint_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
    find_connected_components,
)
from tests.support import assert_same_rows, create_dataframe

pytestmark = pytest.mark.usefixtures("no_python_tasks")

BLOCK = 0x1111_1111_1111_1111


def generate_near_duplicate_chains():
    """Generate chains of lines that each differ from the previous by one word, then shuffle them."""
    rng, lines = random.Random(5), []
    for chain_id in range(6):
        words = generate_text(chain_id, 20 + 10 * chain_id).split()
        for _ in range(20):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            lines.append(" ".join(words))
    return rng.sample(lines, len(lines))


def add_typos(line, num_typos, seed):
    """Return ``line`` with one synthetic typo in each of ``num_typos`` randomly chosen words."""
    rng, words = random.Random(seed), line.split()
    for n in rng.sample(range(len(words)), num_typos):
        word, pos = words[n], rng.randrange(len(words[n]))
        words[n] = word[:pos] + rng.choice(["", "x", "x" + word[pos]]) + word[pos + 1 :]
    return " ".join(words)


def get_removed_ids(spark, lines):
    result = deduplicate_lines(create_numbered_documents(spark, lines)).filter(
        "n_removed = 1"
    )
    return sorted(row.doc_id for row in result.collect())


def test_duplicate_clusters_match_brute_force(big_spark):
    lines = generate_near_duplicate_chains()
    config = LineMatchConfig(min_similarity=0.93)
    docs = create_numbered_documents(big_spark, lines)
    ids = range(len(lines))

    def is_match(a, b):
        (distance,) = duckdb.execute(
            "SELECT levenshtein(?, ?)", [lines[a], lines[b]]
        ).fetchone()
        return 100 * distance <= 7 * max(len(lines[a]), len(lines[b]))

    components = find_connected_components(
        ids, (pair for pair in combinations(ids, 2) if is_match(*pair))
    )
    retained_ids = {
        row.doc_id for row in deduplicate_lines(docs, config).collect() if row.text
    }
    assert (
        retained_ids == set(components.values())
        and 6 <= len(retained_ids) < len(lines) / 2
    )


def test_fingerprint_bits_are_majority_votes_of_distinct_word_hashes(spark):
    docs = create_numbered_documents(spark, [generate_text(1, 31) + " ka ka ka"])
    words = docs.select(explode(split("text", " ")).alias("word"))
    hashes = words.select(xxhash64("word")).distinct().collect()
    expected = [0, 0]
    for part, block, bit in product(range(2), range(3), range(0, 64, 4)):
        shifted_hashes = [row[0] >> 2 * part for row in hashes]
        votes = [
            word_hash >> bit & 1
            for word_hash in shifted_hashes
            if (word_hash >> 1 & BLOCK) % 3 == block
        ]
        expected[part] |= (2 * sum(votes) > len(votes)) << bit + block
    assert list(fingerprint_lines(docs).first().fingerprint[:2]) == expected


@pytest.mark.parametrize("parts", [2, 3])
def test_detects_duplicates_with_one_typo(spark, parts):
    lines = [generate_text(n, 14 + n // 4) for n in range(200)]
    docs = create_numbered_documents(
        spark, [*lines, *(line.replace(" ", "x ", 1) for line in lines)]
    )
    result = deduplicate_lines(docs, LineMatchConfig(parts=parts)).filter(
        "n_removed = 1"
    )
    assert sorted(row.doc_id for row in result.collect()) == list(range(200, 400))


def test_detects_duplicates_with_multiple_typos(spark):
    line_specs = [(5, 2), (9, 2), (12, 3), (20, 4), (40, 8), (120, 25)] * 20
    lines = [generate_text(n, num_words) for n, (num_words, _) in enumerate(line_specs)]
    variants = [
        add_typos(lines[n], num_typos, n) for n, (_, num_typos) in enumerate(line_specs)
    ]
    assert get_removed_ids(spark, [*lines, *variants]) == list(range(120, 240))


def test_detects_duplicates_among_lines_with_shared_boilerplate(spark):
    lines = [
        f"{generate_text('phrase', 10)} {generate_text(n, 10)}" for n in range(150)
    ]
    variants = [add_typos(line, 4, n) for n, line in enumerate(lines)]
    assert get_removed_ids(spark, [*lines, *variants]) == list(range(150, 300))


@pytest.mark.parametrize("direct_band", [-1, 64])
def test_similarity_fast_path_matches_levenshtein(spark, monkeypatch, direct_band):
    monkeypatch.setattr(edit_similarity, "_DIRECT_BAND", direct_band)
    rng = random.Random(9)
    texts = [
        " ".join(rng.choices(["a", "ab", "bcd"], k=rng.randint(1, 7)))
        for _ in range(60)
    ]
    pairs = create_dataframe(spark, "a string, b string", combinations(texts, 2))
    reference_expr = expr(
        "10 * levenshtein(a, b) <= 3 * greatest(length(a), length(b))"
    )
    results = (
        pairs.select(is_similar(col("a"), col("b"), 0.7), reference_expr)
        .distinct()
        .collect()
    )
    assert sorted(results) == [(False, False), (True, True)]


@pytest.mark.parametrize(("changed", "similar"), [(300, True), (301, False)])
def test_long_line_similarity_is_exact_at_threshold(spark, changed, similar):
    # Merging two words misaligns the fast-path edit scripts but costs only one edit.
    line = " ".join(["abcd"] * 600) + "e"
    edited_line = line.replace(" ", "", 1).replace("c", "é", changed - 1)
    pair = create_dataframe(spark, "a string, b string", [(line, edited_line)])
    assert pair.select(is_similar(col("a"), col("b"), 0.9)).first()[0] == similar


def test_preserves_first_occurrences_and_unmatched_lines(spark):
    line = generate_text(1, 12)
    long_line = generate_text(2, 400)
    reordered = " ".join(reversed(line.split()))
    texts = [
        f"{line}\n\n---\n{long_line}\n{line}",
        f"---\n{line.upper().replace(' ', ',  ')}!\r\n{reordered}\n",
        re.sub("ka", "kk", long_line, count=1),
    ]
    assert_same_rows(
        deduplicate_lines(create_numbered_documents(spark, texts)).collect(),
        [
            (0, f"{line}\n\n---\n{long_line}", 5, 1),
            (1, f"---\n{reordered}\n", 4, 1),
            (2, "", 1, 1),
        ],
    )


def test_edge_case_rows_are_unchanged(spark):
    result = deduplicate_lines(create_edge_case_documents(spark)).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(result.collect(), [(*row[:2], 0) for row in EDGE_CASE_ROWS])
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_deduplicates_lines_whose_word_count_exceeds_counter_capacity(spark):
    line = " ".join(f"w{n}" for n in range(70_000))
    result = deduplicate_lines(
        create_numbered_documents(spark, [line, line.replace("w50 ", "x50 "), line])
    )
    assert sorted(result.select("doc_id", "n_removed").collect()) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
