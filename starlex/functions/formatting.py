"""Text formatting for report lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    when,
)

MISSING = "None"


def tsv_line(*fields: Column | str) -> Column:
    """Join the fields with tabs, unquoted, writing ``None`` for a null."""
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    return concat_ws("\t", *(coalesce(c.cast("string"), lit(MISSING)) for c in columns))


def format_mean(mean: Column) -> Column:
    """Format to 12 significant digits, trimming zeros: ``5.0``, ``4.75``, ``4.66666666667``."""
    # Java's %g rounds half up, but the reports round half to even.
    has_one_int_digit = (F.abs(mean) >= 1) & (F.abs(mean) < 10)
    padded = format_string(
        "%.12g", when(has_one_int_digit, bround(mean, 11)).otherwise(mean)
    )
    trimmed = regexp_replace(padded, r"(?:(\.\d*[1-9])|\.)0*(?=e|$)", "$1")
    return when(mean.isNotNull(), regexp_replace(trimmed, r"^-?\d+$", "$0.0"))
