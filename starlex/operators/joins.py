"""Skew-aware joins that broadcast based on measured size and handle hot keys separately."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from starlex.scratch import is_materialized, materialize_with_metrics
from starlex.session import BROADCAST_BYTES, HOT_KEY_ROWS

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_FIELD_BYTES = 16
TILE_SIZE = 1024


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return row_bytes


class Measured(NamedTuple):
    """A DataFrame that is cheap to re-read, and whether it is small enough to broadcast."""

    rows: DataFrame
    small: bool

    def renamed(self, *names: str) -> "Measured":
        return Measured(self.rows.toDF(*names), self.small)


def _classify_by_size(table: DataFrame, size_bytes: int | None) -> Measured:
    return Measured(table, (size_bytes or 0) <= BROADCAST_BYTES.get(table.sparkSession))


def materialize_and_measure(table: DataFrame) -> Measured:
    """Materialize a table if needed, measuring its size in the same pass."""
    if is_materialized(table):
        return measure_stored(table)
    table, metrics = materialize_with_metrics(
        table, size=F.sum(_estimate_row_bytes(table.schema))
    )
    return _classify_by_size(table, metrics["size"])


def measure_stored(table: DataFrame) -> Measured:
    """Measure the size of all or part of a checkpoint or stored table without copying it."""
    return _classify_by_size(
        table, table.agg(F.sum(_estimate_row_bytes(table.schema))).first()[0]
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is within the broadcast threshold."""
    table, is_small = materialize_and_measure(table)
    return broadcast(table) if is_small else table


@dataclass(frozen=True)
class HotKeySplit:
    """A DataFrame split into hot and cold rows by join key frequency."""

    on: list[str]
    cold_rows: DataFrame
    hot_rows: DataFrame | None = None
    hot_keys: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, on: Sequence[str], key_counts: DataFrame | None = None
    ) -> "HotKeySplit":
        """Split ``rows`` on hot keys, including null, computing ``key_counts`` if not provided."""
        on = list(on)
        if key_counts is None:
            key_counts = rows.groupBy(*on).agg(count("*"))
        hot_key_counts = (
            key_counts.toDF(*on, "_rows")
            .filter(col("_rows") > HOT_KEY_ROWS.get(rows.sparkSession))
            .orderBy(desc("_rows"), *on)
            .limit(_MAX_HOT_KEYS)
        )
        hot_keys, metrics = materialize_with_metrics(
            hot_key_counts.select(*on), keys=count("*")
        )
        if not metrics["keys"]:
            return cls(on, rows)
        broadcast_keys = broadcast(hot_keys.toDF(*(f"_hot_{name}" for name in on)))
        join_condition = [col(name).eqNullSafe(col(f"_hot_{name}")) for name in on]
        cold_rows = rows.join(broadcast_keys, join_condition, "left_anti")
        return cls(
            on,
            cold_rows,
            rows.join(broadcast_keys, join_condition, "left_semi"),
            hot_keys,
        )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Shuffle-join cold rows; for hot rows, broadcast the matching ``table`` rows if small."""
        joined = self.cold_rows.join(table, self.on, how)
        if self.hot_rows is None:
            return joined
        hot_lookup = broadcast_if_small(
            table.join(broadcast(self.hot_keys), self.on, "left_semi")
        )
        return joined.unionByName(self.hot_rows.join(hot_lookup, self.on, how))


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    *on: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A small table is broadcast. A
    large one uses a shuffle join, with hot keys joined separately to avoid skew. Detecting hot keys
    takes an extra pass over ``rows`` unless ``key_counts`` is provided as ``(*on, count)``.
    """
    table, is_small = (
        table if isinstance(table, Measured) else materialize_and_measure(table)
    )
    if is_small:
        return rows.join(broadcast(table), list(on), how)
    return HotKeySplit.of(rows, on, key_counts).join(table, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    count_col: str,
    left_id: str,
    right_id: str,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Run a salted many-to-many join, limiting tiles to about ``side`` rows from each input.

    Both inputs must have the row count per key in ``count_col``. Rows of a frequent key are hashed
    into buckets by ID, and each pair of left and right buckets (a tile) is joined independently.
    """
    num_buckets = ceil(col(count_col) / side)

    def add_salts(
        rows: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(salt_col, pmod(xxhash64(id_col), num_buckets))
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), num_buckets - 1))
        )

    salted_left = add_salts(left, left_id, "_row", "_column")
    salted_right = add_salts(right, right_id, "_column", "_row").drop(count_col)
    return salted_left.join(salted_right, [join_key, "_row", "_column"]).drop(
        "_row", "_column"
    )
