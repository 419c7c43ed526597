"""Test pairwise cosine similarity when nearly all vectors share terms."""

import numpy as np
import pytest

from starlex.operators.similarity import similar_pairs
from tests.support import assert_same_rows, create_dataframe
from tests.usage import usage_of


@pytest.mark.parametrize("options", [{}, {"block_items": 130}])
def test_pairs_are_exact_and_never_shuffled(spark, options):
    rng = np.random.default_rng(4)
    matrix = rng.random((400, 900)) * (rng.random((400, 900)) < 6 / np.arange(9, 909))
    rows = [(i, f"t{j}", matrix[i, j]) for i, j in zip(*np.nonzero(matrix))]
    weights_df = create_dataframe(spark, "item int, term string, weight double", rows)
    with usage_of(spark) as usage:
        actual = similar_pairs(weights_df, 0.3, **options).collect()
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = np.triu(matrix @ matrix.T, 1)
    expected_pairs = np.argwhere(similarities >= 0.3).tolist()
    assert_same_rows(actual, [(a, b, similarities[a, b]) for a, b in expected_pairs])
    assert actual and usage.shuffled_rows < 4 * len(rows)
