"""Test language identification: held-out accuracy and rejection of unknown languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starlex.llm.language import fit_language_model, identify_language
from starlex.llm.queries import document_languages
from starlex.llm.samples import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    return fit_language_model(documents(spark, rows), steps=2000)


def test_held_out_documents_are_classified_and_not_rejected(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = [
        row for row in document_languages(spark, sample_dir).collect() if row.held_out
    ]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in rows])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_unknown_languages_get_known_label_but_are_rejected(model):
    texts = [
        "это совсем другой язык",
        "完全不同的语言",
        "why fly by dry wyvfjx",
        generate_text(999, 4, "bb"),
    ]
    predictions, _, rejected = model.predict(pa.array(texts))
    assert (
        set(predictions.to_pylist()) <= set(SYLLABLES)
        and predictions[3].as_py() == "bb"
    )
    assert list(rejected) == [True, True, True, False]


def test_predictions_are_independent_of_batching(model):
    texts = ["ka", "", "sch", "é", generate_text(1, 3, "cc")]
    unbatched_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    assert model.predict(pa.array(texts))[1] == pytest.approx(
        unbatched_scores, abs=1e-9
    )


def test_bounded_sample_caps_size_and_keeps_rare_languages(spark):
    labels_df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 20, 'rare', 'common') AS lang"
    )
    sample = bounded_sample(labels_df, 100, balance="lang").collect()
    assert Counter(row.lang for row in sample) == {"rare": 20, "common": 80}
    assert (
        sample
        == bounded_sample(labels_df.repartition(5), 100, balance="lang").collect()
    )


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    rows_by_id = collect_by_doc_id(
        identify_language(docs, fit_language_model(docs, steps=500))
    )
    assert sum(map(len, rows_by_id.values())) == len(EDGE_CASE_ROWS)
    assert {rows_by_id[doc_id][0][-3:] for doc_id in (1, 2, 3)} == {("und", 0.0, True)}
    predictions = [
        row.lang_pred for doc_id in (4, 5, 6, None) for row in rows_by_id[doc_id]
    ]
    assert predictions == ["aa", "aa", "aa", "bb", "bb", "aa"]


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df)
    assert identify_language(empty_df, empty_model).collect() == []
    assert identify_language(documents(spark, [(1, "ka")]), empty_model).first()[
        -3:
    ] == ("und", 0, False)
