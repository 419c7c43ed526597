"""Test PII patterns against reference regexes, and the CRF by brute force and on held-out text."""

import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from starlex.llm.personal_data import (
    SPANS_TYPE,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from starlex.llm.personal_patterns import BASE_KINDS, find_base_spans
from starlex.llm.queries import personal_data_spans
from starlex.llm.semi_crf import OUTSIDE, Lattice, SemiCrf
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_dataframe, read_rows

# All names, addresses, numbers and secrets below are synthetic test data.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(d << i % 2, 10)) for i, d in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])),
        key=lambda span: span[1],
    )


def labelled_letter(seed):
    """Return a labelled row with a 1-3 word name after a title, plus capitalised non-name words."""
    rng = random.Random(seed)
    prefix = f"{generate_text(seed, 2).title()} {generate_text(seed + 0.1, 4)} {rng.choice(['dr', 'mx'])} "
    name = generate_text(seed + 0.2, rng.randint(1, 3)).title()
    text = f"{prefix}{name} {generate_text(seed + 0.3, 3)} in "
    town = generate_text(seed + 0.4, rng.randint(1, 2)).title()
    spans = [
        ("name", len(prefix), len(prefix + name)),
        ("town", len(text), len(text + town)),
    ]
    return seed, text + town, spans


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(7)
    fragments = [
        *"@@..+- (é",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "4111 1111",
        "+44 20 7946",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert [find_base_spans(text) for text in texts] == [
        find_reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_base_spans(text)} == set(
        BASE_KINDS
    )
    assert find_base_spans("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1") == []


def test_crf_best_path_and_gradient_match_brute_force():
    rng = np.random.default_rng(8)
    lattice = Lattice(
        0, [(0, 1), (0, 2), (1, 3), (2, 3), (2, 4)], np.arange(5)[:, None]
    )
    crf = SemiCrf(rng.normal(size=(5, 2)), rng.normal(size=(3, 3)))

    def enumerate_paths(pos):
        if pos == lattice.length:
            yield []
        for arc, (start, end) in enumerate(lattice.arcs()):
            for label in ((1, 2) if arc < 5 else (OUTSIDE,)) * (start == pos):
                yield from ([(arc, label), *suffix] for suffix in enumerate_paths(end))

    def count_features(path):
        segment_counts = np.zeros((9, 3))
        transition_counts = np.zeros((3, 3))
        np.add.at(segment_counts, tuple(zip(*path)), 1)
        for transition in pairwise([OUTSIDE, *(label for _, label in path), OUTSIDE]):
            transition_counts[transition] += 1
        return np.append(segment_counts[:5, 1:], transition_counts)

    all_paths = list(enumerate_paths(0))
    counts = np.array([count_features(path) for path in all_paths])
    potentials = np.exp(counts @ np.append(crf.weights, crf.transitions))
    assert crf.best_path(lattice) == all_paths[potentials.argmax()]
    expected = counts[3] - potentials @ counts / potentials.sum()
    assert np.append(*crf.gradient(lattice, all_paths[3])) == pytest.approx(expected)


def test_learns_span_boundaries_and_types_from_gold_labels(spark):
    train_df = create_dataframe(
        spark,
        f"doc_id bigint, text string, gold {SPANS_TYPE}",
        map(labelled_letter, range(200)),
    )
    model = fit_span_model(train_df, spans="gold", steps=1500)
    _, texts, expected = zip(*map(labelled_letter, range(1000, 1100)))
    assert (
        np.mean([a == b for a, b in zip(model.predict(pa.array(texts)), expected)])
        >= 0.95
    )


def test_detects_base_spans_and_secrets_in_sample_documents(spark, sample_dir):
    rows_by_id = collect_by_doc_id(personal_data_spans(spark, sample_dir))
    for document in read_rows(sample_dir, "documents"):
        (row,), spans = rows_by_id[document["doc_id"]], find_reference_spans(
            document["text"]
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
        assert ("secret" in row.spans) == ('token = "' in document["text"].lower())
        assert span_strings or "secret" in row.spans or not row.spans


def test_masks_replace_spans_and_merge_overlaps(spark):
    texts = [
        "é a@b.example, 10.0.0.1@c.example!",
        "key = abcdef0123456789abcd",
        "version 4.0",
        None,
    ]
    docs = create_numbered_documents(spark, texts)
    masked = sorted(mask_personal_data(docs, fit_span_model(docs, steps=200)).collect())
    assert [row.masked for row in masked] == [
        "é [EMAIL], [EMAIL]!",
        "key = [SECRET]",
        *texts[2:],
    ]


def test_edge_case_rows_have_no_spans(spark):
    def collect_spans(docs):
        return (
            find_personal_data(docs, fit_span_model(docs))
            .select("doc_id", "spans")
            .collect()
        )

    assert_same_rows(
        collect_spans(create_edge_case_documents(spark)),
        [(row[0], []) for row in EDGE_CASE_ROWS],
    )
    assert collect_spans(documents(spark, [])) == []
