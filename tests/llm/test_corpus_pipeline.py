"""Test that each pipeline stage applies its filtering or masking and handles edge-case input."""

import pytest

import corpus_pipeline
from starlex.scratch import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)


def create_test_documents(spark):
    # The email address is synthetic.
    stage_cases = [
        "12 34 !!",
        generate_text(0, 200),
        generate_text(1, 200) + " kaki",
        f"{generate_text(99)} kito@mail.example",
    ]
    texts = [*(generate_text(n, 200) for n in range(30)), *stage_cases]
    return documents(
        spark, [(n, text, "aa", "s", len(text)) for n, text in enumerate(texts)]
    )


def test_each_stage_affects_only_its_target_document(spark):
    docs, dropped_ids = create_test_documents(spark), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_docs = store(stage(spark, docs, ""))
        assert output_docs.dtypes == docs.dtypes
        dropped_ids.append(
            {row[0] for row in docs.collect()}
            - {row[0] for row in output_docs.collect()}
        )
        docs = output_docs
    assert dropped_ids == [{30}, {0}, {32}, set()]
    masked_text = f"{generate_text(99)} [EMAIL]"
    assert docs.subtract(create_test_documents(spark)).collect() == [
        (33, masked_text, "aa", "s", len(masked_text))
    ]


def test_full_pipeline_packs_remaining_documents(spark, tmp_path):
    create_test_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed_rows} == set(range(34)) - {0, 30, 32}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2}),
        ("exact_dedup", {0, 4}),
        ("near_dedup", {4}),
        ("pii", set()),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, name, dropped):
    docs = create_edge_case_documents(spark)
    result = STAGES[name](spark, docs, "")
    extra_values = ["extra"] * (len(docs.columns) - len(EDGE_CASE_ROWS[0]))
    assert result.columns == docs.columns
    assert_same_rows(
        result.collect(),
        [
            (*row, *extra_values)
            for n, row in enumerate(EDGE_CASE_ROWS)
            if n not in dropped
        ],
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, documents(spark, []), "").collect() == []
