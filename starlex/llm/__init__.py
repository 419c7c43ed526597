"""Operators that turn a corpus into training data for language models.

Operators take a DataFrame with a ``text`` column and, where document identity matters, an integer
``doc_id``. Unless documented otherwise, null text is treated as empty, text is never truncated,
and empty input produces an empty result with the usual schema. Extra columns do not affect an
operator; pass-through columns are overwritten by output columns of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
