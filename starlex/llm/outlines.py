"""Text signatures that give a cheap lower bound on edit distance.

A signature is a text's length and a bitmap of its hashed character 5-grams. One edit destroys at
most five 5-grams, so a text within k edits of another sets at most 5 * k bits that the other does
not. Long texts saturate the bitmap and share many bits through hash collisions, so they also get a
larger, fine bitmap.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    encode,
    explode_outer,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from starlex.llm.edit_similarity import max_edit_distance, passes_length_filter

_RUN, _LONGS, _FINE_LONGS = 5, 64, 256
SIGNATURE_BYTES = 8 * _LONGS
# Aggregate bitmaps in sections of several longs, because a row costs far more than a column.
_SECTION_COLUMNS = [f"long_{n}" for n in range(8)]
# Shorter texts are cheap to compare directly; longer ones set too many bits to prune any pairs.
_SHORTEST_MAPPED, _LONGEST_MAPPED = 160, 1500
# Above this range, texts in the same language share too many n-grams for any bitmap size to help.
_SHORTEST_FINE, _LONGEST_FINE = 900, 2500


def build_signatures(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, outline)``, where ``outline`` is each text's signature.

    The input needs a unique ``key``, a ``text`` and its ``length``. N-grams are not shuffled if the
    input is already partitioned by the key.
    """
    has_bitmap = col("length").between(_SHORTEST_MAPPED, _LONGEST_MAPPED)
    bitmap_aggs = (
        expr(f"bit_or(if(n = {n}, {name}, 0)) AS bits_{index}")
        for index, (n, name) in enumerate(
            product(range(_LONGS // len(_SECTION_COLUMNS)), _SECTION_COLUMNS)
        )
    )
    coarse = (
        _bitmap_sections(texts, key, when(has_bitmap, col("text")), _LONGS)
        .groupBy(key, "length")
        .agg(when(has_bitmap, _count_set_bits()).alias("count"), *bitmap_aggs)
    )
    joined = coarse.join(_fine_bitmaps(texts, key), key, "left")
    return joined.select(key, struct(*joined.drop(key).columns).alias("outline"))


def estimate_signature_bytes(length: Column) -> Column:
    """Estimate the signature size in bytes for a text of the given length."""
    return SIGNATURE_BYTES + when(_has_fine_bitmap(length), 8 * _FINE_LONGS).otherwise(
        0
    )


def may_be_similar(a: str, b: str, min_similarity: float) -> Column:
    """Compare two signature columns; false only if their texts cannot reach ``min_similarity``."""

    def field_pair(field: str) -> tuple[Column, Column]:
        return col(f"{a}.{field}"), col(f"{b}.{field}")

    def passes_bitmap_filter(counts: tuple[Column, Column], overlap: Column) -> Column:
        max_missing = _RUN * max_edit_distance(*field_pair("length"), min_similarity)
        return (
            counts[0].isNull()
            | counts[1].isNull()
            | (greatest(*counts) - overlap <= max_missing)
        )

    coarse_overlap_sql = " + ".join(
        f"bit_count({a}.bits_{n} & {b}.bits_{n})" for n in range(_LONGS)
    )
    shared_bits = zip_with(
        *field_pair("fine_bits"), lambda left, right: left.bitwiseAND(right)
    )
    fine_overlap = aggregate(
        shared_bits, lit(0), lambda acc, bits: acc + bit_count(bits)
    )
    return (
        passes_length_filter(*field_pair("length"), min_similarity)
        & passes_bitmap_filter(field_pair("count"), expr(coarse_overlap_sql))
        & passes_bitmap_filter(field_pair("fine_count"), fine_overlap)
    )


def _has_fine_bitmap(length: Column) -> Column:
    return length.between(_SHORTEST_FINE, _LONGEST_FINE)


def _fine_bitmaps(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, fine_count, fine_bits)`` for texts in the fine bitmap's length range."""
    long_texts = texts.filter(_has_fine_bitmap(col("length")))
    sections = sort_array(
        collect_list(struct("n", array(*_SECTION_COLUMNS).alias("bits")))
    )
    return (
        _bitmap_sections(long_texts, key, col("text"), _FINE_LONGS)
        .groupBy(key)
        .agg(
            _count_set_bits().alias("fine_count"),
            flatten(sections["bits"]).alias("fine_bits"),
        )
    )


def _count_set_bits() -> Column:
    return F.sum(sum(map(bit_count, _SECTION_COLUMNS)))


def _bitmap_sections(
    texts: DataFrame, key: str, text: Column, num_longs: int
) -> DataFrame:
    """Return one ``(key, length, n, *_SECTION_COLUMNS)`` row per bitmap section.

    Placeholder n-grams with negative start offsets ensure that empty sections also get a row.
    """
    section_size = len(_SECTION_COLUMNS)
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning the text before it.
    last_start = octet_length("codes") - 4 * _RUN + 1
    starts = sequence(lit(1 - 4 * (num_longs // section_size)), last_start, lit(4))
    section_aggs = (
        expr(f"bit_or(if((bit >> 6) % {section_size} = {n}, mask, 0)) AS {name}")
        for n, name in enumerate(_SECTION_COLUMNS)
    )
    return (
        texts.withColumn("codes", encode(text, "UTF-32"))
        .withColumn("start", explode_outer(starts))
        .withColumn(
            "bit",
            expr(f"hash(substring(codes, start, {4 * _RUN})) & {64 * num_longs - 1}"),
        )
        .withColumn("mask", expr("if(start > 0, shiftleft(1L, bit), 0)"))
        .groupBy(
            key,
            "length",
            expr(f"if(start > 0, bit div {64 * section_size}, -start div 4) AS n"),
        )
        .agg(*section_aggs)
    )
