"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starlex.llm.jaccard_join import jaccard_join
from starlex.llm.lsh_forest import LSHForest
from starlex.llm.queries import near_copies
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
    find_connected_components,
)
from tests.support import assert_same_rows, read_rows


def get_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 9 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in find_connected_components(shingles, edges).items()
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert_same_rows(
        near_copies(spark, sample_dir).collect(), brute_force_clusters(texts)
    )


def test_finds_dense_and_chained_clusters_across_blocks(big_spark):
    rng = random.Random(6)
    words = generate_text(1, 400).split()
    base_words = generate_text(2, 90).split()
    texts = [" ".join(words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        " ".join([*base_words[: n % 90], f"new{n}", *base_words[n % 90 + 1 :]])
        for n in range(150)
    ]
    texts += [texts[60]] * 20 + [
        "a b",
        "A\n B",
        "a b c",
        "",
        " ",
        None,
        generate_text(3),
    ]
    rng.shuffle(texts)
    result = jaccard_join(
        create_numbered_documents(big_spark, texts), block_bytes=40_000
    )
    assert_same_rows(result.collect(), brute_force_clusters(dict(enumerate(texts))))


@pytest.mark.parametrize(("shift", "prefixes"), [(1, [12]), (10, [12, 11, 10])])
def test_shortens_prefixes_only_until_target_recall_is_met(
    spark, monkeypatch, shift, prefixes
):
    used_prefixes = []
    original_subtree = LSHForest.subtree
    monkeypatch.setattr(
        LSHForest,
        "subtree",
        lambda *args: used_prefixes.append(args[1]) or original_subtree(*args),
    )
    sources = [generate_text(seed, 94 + shift).split() for seed in range(100)]
    texts = [
        " ".join(part) for words in sources for part in (words[:94], words[shift:])
    ]
    result = jaccard_join(
        create_numbered_documents(spark, texts),
        target_recall=0.98,
        forest=LSHForest(depth=12),
    )
    assert result.filter("n_links = 1").count() >= 190 and used_prefixes == prefixes


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="recall"):
        LSHForest(trees=2).sure_prefix(0.5, 0.99)


def test_handles_edge_cases_and_empty_input(spark):
    expected = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 5, 6, -9)]
    assert_same_rows(
        jaccard_join(create_edge_case_documents(spark)).collect(), expected
    )
    assert jaccard_join(documents(spark, [])).collect() == []
