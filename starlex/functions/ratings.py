"""Parse the ``overall`` field, which may contain half stars, out-of-range values, NaN or null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from starlex.defaults import RATINGS


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_rating_in(overall: Column, ratings: Sequence[int] = RATINGS) -> Column:
    """Check whether a number or numeric string equals one of ``ratings``; 4.5 does not match."""
    return overall.try_cast("double").isin([float(rating) for rating in ratings])


def star_rating(overall: Column, ratings: Sequence[int] = RATINGS) -> Column:
    """Return the value as an integer if it exactly matches one of ``ratings``, otherwise null."""
    return when(
        is_rating_in(overall, ratings), overall.try_cast("double").try_cast("int")
    )
