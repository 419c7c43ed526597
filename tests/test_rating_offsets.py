"""Test shuffle volume across ridge regression iterations."""

import pytest

from starlex.models.rating_offsets import RatingOffsets
from tests.usage import usage_of


def test_single_product_reviewers_are_excluded_from_iterations(spark):
    ratings_df = spark.range(10_000).selectExpr(
        "concat('P', id % 7) AS asin",
        "if(id < 200, id div 4, id) AS reviewer_id",
        "1D + pmod(hash(id), 5) AS overall",
    )
    with usage_of(spark) as usage:
        model = RatingOffsets.fit(ratings_df)
    assert usage.shuffled_rows < 5 * 10_000
    pdf = (
        ratings_df.join(model.products, "asin")
        .join(model.authors, "reviewer_id")
        .toPandas()
    )
    pdf["error"] = pdf.overall - model.mean - pdf.product_offset - pdf.author_offset
    for key_col, offset_col in (
        ("asin", "product_offset"),
        ("reviewer_id", "author_offset"),
    ):
        grouped = pdf.groupby(key_col)
        assert list(grouped.error.sum()) == pytest.approx(
            list(10 * grouped[offset_col].first()), abs=1e-6
        )
