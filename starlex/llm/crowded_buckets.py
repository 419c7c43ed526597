"""All-pairs comparison for skewed buckets of dissimilar forms, without shuffling or storing pairs.

Similar forms have similar lengths, so lengths are binned into bands and each form is assigned to
its home band and the next one. Large bands are hash-partitioned into strips, and a block pairs two
strips, or a strip with itself. A single task joins a block's members, signatures and texts, and
emits only matches. The strips of a band are paired round-robin, with even bands processed before
odd bands. Each round therefore shuffles a form at most once, and its shuffle files are released
before the next round.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    sqrt,
    when,
)

from starlex.llm.edit_similarity import passes_length_filter, is_similar
from starlex.llm.outlines import (
    SIGNATURE_BYTES,
    may_be_similar,
    estimate_signature_bytes,
    build_signatures,
)
from starlex.operators.joins import lookup
from starlex.operators.sizing import estimate_num_partitions
from starlex.scratch import store, store_with_metrics
from starlex.session import TASK_ROWS, configured

_STRIP_BYTES = 48 * 1024 * 1024
# The length filter rejects most pairs, so this many pairs cost as much as sorting one row.
_PAIRS_PER_ROW = 32
# Length bands built for this similarity are also valid for any higher threshold.
_MAX_SIMILARITY = 0.9
_ROUNDING_TOLERANCE = 1e-3
_BLOCK_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.subexpressionElimination.skipForShortcutExpr": "true",
}


def match_skewed_buckets(
    members: DataFrame, forms: DataFrame, min_similarity: float
) -> DataFrame:
    """Return all pairs ``(a, b)`` of similar forms in the same bucket but different groups.

    ``members`` has columns ``(bucket, form, length, group)``, and ``forms`` has columns
    ``(form, length, text)``.
    """
    candidate_forms, metrics = store_with_metrics(
        members.select("form", "length").distinct(), forms=count("*")
    )
    if not metrics["forms"]:
        return candidate_forms.selectExpr("form AS a", "form AS b")
    num_partitions = estimate_num_partitions(
        forms.sparkSession, metrics["forms"] * SIGNATURE_BYTES / 4
    )
    texts = lookup(
        forms, candidate_forms.select("form"), "form", how="left_semi"
    ).repartition(num_partitions, "form")
    signatures = store(texts.join(build_signatures(texts, "form"), "form"))

    members, candidate_forms, signatures = (
        _assign_length_bands(df, min_similarity)
        for df in (members, candidate_forms, signatures)
    )
    strip_counts = _strip_counts_by_band(members, candidate_forms)
    matches = []
    passes_prefilter = may_be_similar("a_outline", "b_outline", min_similarity)
    is_match = when(
        passes_prefilter, is_similar(col("a_text"), col("b_text"), min_similarity)
    )
    with configured(forms.sparkSession, _BLOCK_JOIN_CONF):
        for round_index, active_strip_counts in _schedule_rounds(strip_counts):
            partitioned_dfs = (
                _partition_by_block(df, active_strip_counts, round_index)
                for df in (members, signatures)
            )
            pairs = _block_pairs(*partitioned_dfs, min_similarity)
            matches.append(store(pairs.filter(is_match).select("a", "b")))
    return reduce(DataFrame.union, matches)


def _assign_length_bands(rows: DataFrame, min_similarity: float) -> DataFrame:
    """Emit each row twice, with ``band`` set to its ``home`` length band and to the next one."""
    length_ratio = min(min_similarity, _MAX_SIMILARITY) - _ROUNDING_TOLERANCE
    band_width = -math.log(length_ratio) if length_ratio > 0 else math.inf
    binned = rows.withColumn("home", floor(log("length") / band_width).cast("int"))
    return binned.withColumn("band", explode(array("home", col("home") + 1)))


def _strip_counts_by_band(members: DataFrame, forms: DataFrame) -> dict[int, int]:
    """Return the number of strips each band needs to bound the bytes and pairs per block.

    There are few bands, so the result is safe to collect to the driver.
    """
    max_pairs = TASK_ROWS.get(members.sparkSession) * _PAIRS_PER_ROW
    strips_for_pairs = (
        members.groupBy("band", "bucket", "group")
        .count()
        .groupBy("band", "bucket")
        .agg((F.sum("count") ** 2 - F.sum(col("count") ** 2)).alias("pairs"))
        .groupBy("band")
        .agg(sqrt(F.sum("pairs") / max_pairs).alias("strips"))
    )
    row_bytes = col("length") + estimate_signature_bytes(col("length"))
    strips_for_bytes = forms.groupBy("band").agg(F.sum(row_bytes) / _STRIP_BYTES)
    return dict(
        strips_for_pairs.union(strips_for_bytes)
        .groupBy("band")
        .agg(ceil(F.max("strips")))
        .collect()
    )


def _schedule_rounds(
    strip_counts: dict[int, int],
) -> Iterator[tuple[int, dict[int, int]]]:
    """Yield each round's index and active bands' strip counts. Adjacent bands never share a round."""
    for parity in (0, 1):
        bands = sorted(
            (band for band in strip_counts if band % 2 == parity), reverse=True
        )
        for round_index in range(max(strip_counts[band] for band in bands)):
            yield round_index, {
                band: strip_counts[band]
                for band in bands
                if strip_counts[band] > round_index
            }


def _partition_by_block(
    rows: DataFrame, strip_counts: dict[int, int], round_index: int
) -> DataFrame:
    """Create one partition per ``block``, co-locating each ``strip`` with this round's ``partner``."""
    *block_offsets, num_blocks = accumulate(strip_counts.values(), initial=0)

    def lookup_by_band(values: list[int]) -> Column:
        return map_from_arrays(lit(list(strip_counts)), lit(values))[col("band")]

    num_strips = lookup_by_band(list(strip_counts.values()))
    strip = pmod(F.hash("form"), num_strips)
    return (
        rows.filter(col("band").isin(*strip_counts))
        .withColumns({"strip": strip, "partner": pmod(round_index - strip, num_strips)})
        .withColumn("block", lookup_by_band(block_offsets) + least("strip", "partner"))
        .repartitionById(num_blocks, "block")
    )


def _block_pairs(
    members: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the candidate pairs in each block, with their texts and signatures.

    Each pair appears once, in the home band of its longer form, even if it shares several buckets.
    """
    longer = members.filter("band = home").selectExpr(
        "block",
        "bucket",
        "strip",
        "form AS a",
        "length AS a_length",
        "group AS a_group",
    )
    shorter = members.selectExpr(
        "block",
        "bucket",
        "partner AS strip",
        "form AS b",
        "length AS b_length",
        "group AS b_group",
    )
    pairs = (
        longer.join(shorter.hint("merge"), ["block", "bucket", "strip"])
        .filter(
            "(a_length > b_length OR a_length = b_length AND a > b) AND a_group != b_group"
        )
        .filter(passes_length_filter(col("a_length"), col("b_length"), min_similarity))
        .select("block", "a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        side_df = signatures.select("block", "form", "text", "outline")
        side_df = side_df.toDF("block", side, f"{side}_text", f"{side}_outline")
        pairs = pairs.join(side_df.hint("shuffle_hash"), ["block", side])
    return pairs
