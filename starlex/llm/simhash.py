"""Sparse SimHash fingerprints in built-in functions, with many counters packed into each long.

A fingerprint is a struct of longs, its parts, each with three interleaved blocks of 16 bits. A
feature votes in one block of each part, and a bit is set if most of its block's voters have it.
Exchanging one feature for another thus leaves at least one block of every part as it was.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
)

BLOCKS_PER_PART = 3
# The votes of seven features fit into 4 bits, and those of a stretch into 14 of 16 bits.
_NIBBLES, _AT_ONCE = 0x1111_1111_1111_1111, 7
_LANES, _COUNTER_BITS = 0x0001_0001_0001_0001, 14
_COUNTER_MAX = (1 << _COUNTER_BITS) - 1
_FEATURES_PER_CHUNK = _COUNTER_MAX // _AT_ONCE * _AT_ONCE


def simhash(rows: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """``(*keys, fingerprint)`` for distinct rows with an array ``features`` of 64-bit hashes.

    A row without features gets no fingerprint, and one with very many gets one for each stretch of
    about 16,000.
    """
    size = F.size("features")
    firsts = when(size > 0, sequence(lit(0), size - 1, lit(_AT_ONCE)))
    places = range(_AT_ONCE)
    features = {
        f"feature_{n}": expr(f"coalesce(get(features, first + {n}), 0)") for n in places
    }
    # Few and small expressions keep the generated methods short enough for the JVM to compile them.
    ballots = (
        column
        for part in range(parts)
        for n in places
        for column in _feature_bits_and_offset(part, n)
    )
    tallies = (
        rows.withColumn("first", explode(firsts))
        .withColumns(
            {**features, "absent": greatest(col("first") + _AT_ONCE - size, lit(0))}
        )
        .select("*", *ballots)
        .groupBy(*keys, expr(f"first div {_FEATURES_PER_CHUNK}"))
        .agg(*(total for part in range(parts) for total in _packed_bit_counts(part)))
    )
    return tallies.select(
        *keys, struct(*map(_majority_bits, range(parts))).alias("fingerprint")
    )


def extract_block(fingerprint: Column, number: int) -> Column:
    part, place = divmod(number, BLOCKS_PER_PART)
    return shiftrightunsigned(fingerprint[f"part_{part}"], place).bitwiseAND(_NIBBLES)


def _feature_bits_and_offset(part: int, n: int) -> tuple[Column, Column]:
    """A feature's 16 ``bits`` for a part, and the offset of its block's counter as its ``seat``.

    One hash serves two parts. An absent feature is 0, which has no bits and takes the first seat.
    """
    source, seed = f"feature_{n}", part // 2
    if seed:
        source = f"(xxhash64({seed}, {source}) ^ xxhash64({seed}, 0L))"
    bits, choice = (
        f"(({source} >>> {2 * (part % 2) + shift}) & {_NIBBLES})" for shift in (0, 1)
    )
    seat = expr(f"({choice} % {BLOCKS_PER_PART}) << 4").cast("int")
    return expr(bits).alias(f"bits_{part}_{n}"), seat.alias(f"seat_{part}_{n}")


def _packed_bit_counts(part: int) -> Iterator[Column]:
    """The packed numbers of ``voters`` in a part's blocks, and four sums of votes per block."""
    places = [f"{part}_{n}" for n in range(_AT_ONCE)]
    voters = " + ".join(f"shiftleft(1L, seat_{place})" for place in places)
    yield expr(f"sum({voters} - absent) AS voters_{part}")
    for b in range(BLOCKS_PER_PART):
        votes = " + ".join(
            f"if(seat_{place} = {16 * b}, bits_{place}, 0)" for place in places
        )
        for q in range(4):
            yield expr(
                f"sum((({votes}) >>> {4 * q}) & {15 * _LANES}) AS sum_{part}_{b}_{q}"
            )


def _majority_bits(part: int) -> Column:
    def carry(b: int, q: int) -> str:
        # Added to a counter, the bias carries into the bit above it exactly if it has a majority.
        bias = f"({_COUNTER_MAX} - ((voters_{part} >>> {16 * b + 1}) & {_COUNTER_MAX})) * {_LANES}"
        return f"((((sum_{part}_{b}_{q} + {bias}) >>> {_COUNTER_BITS}) & {_LANES}) << {4 * q + b})"

    carries = (carry(b, q) for b in range(BLOCKS_PER_PART) for q in range(4))
    return expr(" | ".join(carries)).alias(f"part_{part}")
