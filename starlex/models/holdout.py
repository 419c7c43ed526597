"""Deterministic train/holdout split shared by all models."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out(id_col: str = "review_id") -> Column:
    """Flag one in five ids as held out. Unlike a random split, this is stable as the data grows."""
    return col(id_col) % HOLDOUT_MODULUS == 0
