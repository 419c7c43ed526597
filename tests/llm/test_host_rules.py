"""Test host-level filtering and check rule counts against the reference SQL."""

import numpy as np
import pytest

from starlex.llm.host_rules import BetaPrior, apply_host_rules, rule_counts
from starlex.llm.queries import rule_verdicts
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_same_tables,
    create_dataframe,
    run_duckdb_query,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def test_sample_documents_match_reference_sql(spark, sample_dir):
    result = rule_verdicts(spark, sample_dir).toArrow()
    expected = run_duckdb_query(rule_counts, sample_dir)
    assert_same_tables(result.select(expected.column_names), expected)
    assert result["kept"].to_pylist() == [
        not failed for failed in result["base_failed"].to_pylist()
    ]


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    phrase = generate_text(1, 8)
    texts = [
        None,
        "",
        "a " * 8,
        "a " * 9,
        f"{phrase} x {phrase}\v{phrase}",
        "a\xa0b\n \n \na\xa0b\n#<|",
    ]
    expected = run_duckdb_query(
        rule_counts, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert_same_tables(
        rule_counts(create_numbered_documents(spark, texts)).drop("host").toArrow(),
        expected,
    )


def test_drops_passing_pages_from_spam_host_but_not_from_small_host(either_spark):
    host_counts = {"https://www.Spam.example/a": (45, 50), "tiny.example": (2, 3)}
    host_counts |= {f"site{n}.example": (n % 3, 20) for n in range(20)}
    pages = [
        (host, n < num_failed)
        for host, (num_failed, total) in host_counts.items()
        for n in range(total)
    ]
    rows = [
        (n, "short" if should_fail else generate_text(n), None, host)
        for n, (host, should_fail) in enumerate(pages)
    ]
    result = (
        apply_host_rules(documents(either_spark, rows))
        .filter("NOT base_failed")
        .collect()
    )
    assert {row.host for row in result if not row.kept} == {"spam.example"}
    assert not any(row.kept for row in result if row.host == "spam.example")


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 5000)
    rows = zip(doc_counts, rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))))
    prior = BetaPrior.fit(
        create_dataframe(spark, "documents bigint, failures bigint", rows)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_handles_edge_case_rows(spark):
    rows_by_id = collect_by_doc_id(apply_host_rules(create_edge_case_documents(spark)))
    kept_flags = {
        doc_id: [row.kept for row in rows]
        for doc_id, rows in rows_by_id.items()
        if rows[0].n_words >= 20
    }
    assert kept_flags == {4: [True], 5: [True, True], 6: [True, True], None: [True]}
    assert {
        (rows_by_id[doc_id][0].n_words, rows_by_id[doc_id][0].kept)
        for doc_id in (1, 2, 3)
    } == {(0, False)}
    assert (
        rows_by_id[4][0].n_words == 40_001
        and rows_by_id[6][0].host_failure_rate is None
    )
    assert apply_host_rules(documents(spark, [])).collect() == []
