"""Fixtures for the training-data operators."""

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def no_python_tasks(spark, monkeypatch):
    """Fail the test if it uses a UDF or a pandas/Arrow API that runs Python on the executors."""

    def fail_on_call(*_, **__):
        raise AssertionError("only built-in functions are expected")

    for name in ("udf", "pandas_udf", "arrow_udf"):
        monkeypatch.setattr(F, name, fail_on_call)
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), name, fail_on_call)
    for name in ("applyInArrow", "applyInPandas"):
        monkeypatch.setattr(type(spark.range(0).groupBy()), name, fail_on_call)
