"""Registry of predefined queries, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlex.plans.approximate import queries as approximate
from starlex.plans.corpus import queries as corpus
from starlex.plans.learned import queries as learned
from starlex.plans.live import queries as live
from starlex.plans.products import queries as products
from starlex.plans.reports import queries as reports
from starlex.plans.review_words import queries as review_words
from starlex.plans.steps import inputs_outputs, ratings, text

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (reports, corpus, review_words, products, live, approximate, learned)
_STEP_MODULES = (text, ratings, inputs_outputs)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (*_QUERY_MODULES, *_STEP_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
