"""Test the cost of computing line blocking keys and the signature filter that prunes pairs."""

import random
from itertools import combinations

from pyspark.sql.functions import col, expr

from starlex.llm.fuzzy_lines import recurring_lines
from starlex.llm.outlines import may_be_similar, build_signatures
from starlex.session import BROADCAST_BYTES
from tests.llm.corpus import create_numbered_documents, generate_text
from tests.support import create_dataframe


def test_extracts_substrings_once_and_restores_session_config(spark):
    lines = [generate_text(seed, 20) for seed in range(20)]
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription("recurring lines")
    try:
        duplicates = recurring_lines(
            create_numbered_documents(spark, [*lines, lines[0] + "x"])
        ).collect()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList()
    tagged_executions = (
        e
        for e in map(executions.apply, range(executions.size()))
        if "recurring" in e.description()
    )
    assert sum("(?=(" in e.physicalPlanDescription() for e in tagged_executions) == 1
    assert [row.place.doc_id for row in duplicates] == [20]
    assert BROADCAST_BYTES.get(spark) == BROADCAST_BYTES.default


def test_signatures_prune_dissimilar_lines_without_false_negatives(spark):
    # Synthetic lines with characters deliberately replaced, up to the 10% edit threshold.
    rng, texts = random.Random(3), []
    for line in (
        generate_text(n_words, n_words)
        for n_words in (1, 2, 5, 12, 25, 38, 39, 40, 41, 60)
    ):
        for _ in range(4):
            edit_positions = set(rng.sample(range(len(line)), len(line) // 10))
            edited = (
                rng.choice("é中x") if i in edit_positions else c
                for i, c in enumerate(line)
            )
            texts.append("".join(edited))
        texts += [line, line[len(line) // 10 :]]
    lines_df = create_dataframe(
        spark, "text string, length int", [(text, len(text)) for text in set(texts)]
    )
    signatures_df = build_signatures(lines_df.withColumn("key", col("text")), "key")
    pairs_df = create_dataframe(spark, "a string, b string", combinations(texts, 2))
    pairs_df = pairs_df.join(signatures_df.toDF("a", "x"), "a").join(
        signatures_df.toDF("b", "y"), "b"
    )
    is_similar = expr("10 * levenshtein(a, b) <= greatest(length(a), length(b))")
    results = set(
        pairs_df.select(is_similar, may_be_similar("x", "y", 0.9)).distinct().collect()
    )
    assert {(True, True), (False, False)} <= results and (True, False) not in results
