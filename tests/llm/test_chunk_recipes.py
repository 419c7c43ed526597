"""Test exact deduplication based on content-defined chunking."""

import pytest
from pyspark.sql.functions import lit

from starlex.llm import chunk_recipes
from starlex.llm.chunk_recipes import content_defined_chunks, find_exact_duplicates
from starlex.llm.queries import exact_copies
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_doc_id,
    documents,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, assert_same_tables, run_duckdb_query

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def collect_dedup_results(result):
    return result.select("doc_id", "keep_id", "group_size", "kept").collect()


def test_sample_documents_match_reference_sql(either_spark, sample_dir):
    result = exact_copies(either_spark, sample_dir).toArrow()
    assert_same_tables(result, run_duckdb_query(exact_copies, sample_dir))


def test_chunks_reconstruct_text_and_are_stable_after_edit(spark):
    texts = [
        generate_text(1, 3000),
        f"new start {generate_text(1, 3000)}",
        "",
        "  a  b ",
        "é" * 70_000,
        LONG_TEXT,
    ]
    chunks_by_doc = collect_by_doc_id(
        content_defined_chunks(create_numbered_documents(spark, texts), chunk_words=16)
    )
    assert [
        b"".join(row.chunk for row in chunks_by_doc[n]).decode() for n in range(6)
    ] == texts
    assert (
        max(len(row.chunk) for row in chunks_by_doc[4]) == chunk_recipes.MAX_CHUNK_BYTES
    )
    original_hashes, edited_hashes = (
        {row.hash for row in chunks_by_doc[n]} for n in (0, 1)
    )
    assert len(original_hashes) > 100 and len(original_hashes - edited_hashes) <= 1


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["a b", "b a", "a b", "a b ", "A b"]
    chunks = content_defined_chunks(
        create_numbered_documents(spark, texts), 1
    ).withColumn("hash", lit(7))
    result = chunk_recipes.group_recipes(
        chunk_recipes.build_recipes(chunk_recipes.assign_chunk_ids(chunks))
    )
    assert {row.doc_id: row.keep_id for row in result.collect()} == {
        0: 2,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_heavily_duplicated_row_is_kept_once(spark):
    result = collect_dedup_results(
        find_exact_duplicates(documents(spark, [(1, "same")] * 2500 + [(0, "same")]))
    )
    assert_same_rows(
        result, [(0, 1, 2501, False), (1, 1, 2501, True), *[(1, 1, 2501, False)] * 2499]
    )


def test_handles_edge_case_rows(spark):
    singletons = [(n, n, 1, True) for n in (3, 4, 6, 6, None, -9)]
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (5, 5, 2, True),
        (5, 5, 2, False),
        *singletons,
    ]
    assert_same_rows(
        collect_dedup_results(find_exact_duplicates(create_edge_case_documents(spark))),
        expected,
    )
    assert collect_dedup_results(find_exact_duplicates(documents(spark, []))) == []
