"""Exact Jaccard similarity joins over sets given as distinct ``(item, member)`` rows.

A self-join on ``member`` is quadratic in the number of items per member, and a member may appear in
nearly every set. Only cold (infrequent) members are fully self-joined. Pairs that share only hot
(frequent) members are pruned by two lossless rules.

Sort the hot members by descending frequency, and let ``m`` be the last one shared by ``a`` and
``b``. An item's *prefix* at ``m`` is its members up to and including ``m``, so it contains the
entire intersection. The ``head`` column holds the prefix length.

- Upper bounds. Set sizes, prefix lengths and prefix bitmaps bound the similarity. A candidate pair
  is generated only if it can reach the threshold, or the similarity of the current k-th neighbour.
- Equivalence classes. Any set with the same prefix as ``b`` that is no larger is at least as
  similar to ``a``, so only the smallest few items per prefix are considered as candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from starlex.operators.joins import lookup, materialize_and_measure, tiled_join
from starlex.operators.ranking import top_k
from starlex.operators.sparse import dot_products
from starlex.scratch import materialize, materialize_with_metrics

HOT_MEMBER_THRESHOLD = 64
_TIE_STEPS = 16
_BANDS_PER_DOUBLING = 4
_PARTNERS_PER_ROW = 1024
_PAIR_COLUMNS = ["item", "other", "size", "other_size"]


def top_k_by_jaccard(
    memberships: DataFrame, k: int, busy_above: int = HOT_MEMBER_THRESHOLD
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours among the items it shares a member with.

    Returns ``(item, pos, other, shared, size, jaccard)``, where ``size`` is the set size of
    ``item``. Ties are broken by ascending ``other``.
    """
    nearest = _top_k_neighbours(neighbour_candidates(memberships, k, busy_above), k)
    return nearest.select("item", "pos", "other", "shared", "size", "jaccard")


def neighbour_candidates(
    memberships: DataFrame, k: int, busy_above: int = HOT_MEMBER_THRESHOLD
) -> DataFrame:
    """Return ``(item, other, size, other_size, shared)`` for the pairs remaining after pruning."""
    cold_pairs, hot_entries = _split_by_member_frequency(memberships, busy_above)
    if hot_entries is None:
        return cold_pairs

    def pair_with_smallest(*keys: str) -> DataFrame:
        smallest = top_k(hot_entries, k + 1, ["size", "item"], keys).select(
            *keys, "item", "size"
        )
        return lookup(
            hot_entries, smallest.toDF(*keys, "other", "other_size"), *keys
        ).select(_PAIR_COLUMNS)

    # Among items that share only one member, the smallest sets are the most similar. Items with
    # the same prefix are also good initial neighbours, which tightens the bounds.
    seed_pairs = pair_with_smallest("member").union(
        pair_with_smallest("member", "class")
    )
    known_pairs = materialize(
        _count_shared_members(cold_pairs, seed_pairs, hot_entries)
    )
    kth_neighbours = _top_k_neighbours(known_pairs, k).filter(col("pos") == k)
    bounds = kth_neighbours.select("item", col("jaccard").alias("bound"))
    long_prefixes = hot_entries.filter("head > 1")
    queries = lookup(long_prefixes, bounds, "item", how="left").fillna({"bound": 0.0})
    new_pairs = (
        _pairs_within_bounds(queries, long_prefixes, k + 1)
        .distinct()
        .join(known_pairs, _PAIR_COLUMNS, "left_anti")
    )
    return known_pairs.unionByName(
        _count_shared_members(known_pairs.limit(0), new_pairs, hot_entries)
    )


def spanning_links(
    memberships: DataFrame,
    min_jaccard: Fraction,
    busy_above: int = HOT_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return ``(item, other)`` edges that preserve the similarity graph's connected components.

    Edges have a similarity of at least ``min_jaccard``. If two items are linked, each is also
    linked to the smallest item in the other's class, and those two are linked to each other.
    """
    pairs, hot_entries = _split_by_member_frequency(memberships, busy_above)
    if hot_entries is not None:
        queries = hot_entries.withColumn("bound", lit(float(min_jaccard)))
        pairs = _count_shared_members(
            pairs, _pairs_within_bounds(queries, hot_entries, 1), hot_entries
        )
    union_size = col("size") + col("other_size") - col("shared")
    is_similar = (
        col("shared") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    return pairs.filter(is_similar).select("item", "other")


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (col("size") + col("other_size") - intersection_size)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn("jaccard", _jaccard(col("shared")))
    return top_k(scored, k, [desc("jaccard"), "other"], ["item"])


def _split_by_member_frequency(
    memberships: DataFrame, busy_above: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return pairs with their ``shared`` cold member counts, and the hot memberships, if any.

    All members are treated as cold when the mean frequency is low, since the pair count is linear.
    """
    memberships = materialize(memberships)
    member_counts = (
        memberships.groupBy("member").agg(count("*").alias("items")).filter("items > 1")
    )
    set_sizes = memberships.groupBy("item").agg(count("*").alias("size"))
    entries = lookup(lookup(memberships, member_counts, "member"), set_sizes, "item")
    entries, metrics = materialize_with_metrics(entries, mean=zeroifnull(avg("items")))
    is_skewed = metrics["mean"] > busy_above
    is_hot = lit(is_skewed) & (col("items") > busy_above)
    cold_entries = entries.filter(~is_hot)
    other_entries = cold_entries.withColumnsRenamed(
        {"item": "other", "size": "other_size"}
    )
    pairs = tiled_join(
        cold_entries, other_entries, "member", "items", "item", "other"
    ).filter("item != other")
    pairs = pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared"))
    return pairs, (
        materialize(_with_prefixes(entries.filter(is_hot))) if is_skewed else None
    )


def _with_prefixes(hot_entries: DataFrame) -> DataFrame:
    """Add prefix length ``head``, ``bitmap``, prefix hash ``class`` and hot member count ``terms``.

    Members that tie in the sort order are pre-aggregated, keeping windows small even for huge sets.
    """
    hot_entries = hot_entries.withColumn(
        "tie", pmod(xxhash64("member"), lit(_TIE_STEPS))
    )
    hashes = {
        "high": xxhash64(lit(0), "member"),
        "low": xxhash64(lit(1), "member"),
        "bitmap": expr("shiftleft(1L, hash(member) & 63)"),
    }
    item_window = Window.partitionBy("item")
    prefix_window = item_window.orderBy(desc("items"), "tie")
    high, low, bitmap = (
        bit_xor(name).over(prefix_window).alias(name) for name in hashes
    )
    prefixes = (
        hot_entries.groupBy("item", "items", "tie")
        .agg(
            count("*").alias("count"),
            *(bit_xor(hashes[name]).alias(name) for name in hashes)
        )
        .select(
            "item",
            "items",
            "tie",
            bitmap,
            F.sum("count").over(prefix_window).alias("head"),
            struct(high, low).alias("class"),
            F.sum("count").over(item_window).alias("terms"),
        )
    )
    return lookup(hot_entries, prefixes, "item", "items", "tie").drop("items", "tie")


def _pairs_within_bounds(
    queries: DataFrame, hot_entries: DataFrame, max_per_class: int
) -> DataFrame:
    """Return the query-candidate pairs whose similarity could reach the query's ``bound``.

    Each member's candidates are grouped into bands by prefix length and set size, so whole bands
    can be pruned. Within a band, each bit that differs between bitmaps implies an unshared member.
    """
    band = array(*(ceil(log2(name) * _BANDS_PER_DOUBLING) for name in ("head", "size")))
    candidate = expr(
        "struct(item AS other, size AS other_size, head AS other_head, bitmap AS other_bitmap)"
    )
    candidates = top_k(
        hot_entries, max_per_class, ["size", "item"], ["member", "class"]
    )
    candidates = materialize(
        candidates.select("member", band.alias("band"), candidate.alias("partner"))
    )
    band_stats = materialize_and_measure(
        candidates.groupBy("member", "band").agg(
            F.max("partner.other_head").alias("other_head"),
            F.min("partner.other_size").alias("other_size"),
            ceil(count("*") / _PARTNERS_PER_ROW).alias("rows"),
        )
    )
    candidate_lists = (
        lookup(candidates, band_stats, "member", "band")
        .groupBy("member", "band", (pmod(xxhash64("partner"), "rows") + 1).alias("row"))
        .agg(collect_list("partner").alias("partners"))
    )
    min_prefix_length = least("head", "other_head")
    threshold = col("bound")
    probes = (
        lookup(
            queries.filter(col("head") / col("size") >= threshold), band_stats, "member"
        )
        .filter(_jaccard(min_prefix_length) >= threshold)
        .withColumn("row", explode(sequence(lit(1), "rows")))
    )
    bitmap_bound = expr("(head + other_head - bit_count(bitmap ^ other_bitmap)) div 2")
    return (
        lookup(probes, candidate_lists, "member", "band", "row")
        .select("item", "size", "head", "bitmap", "bound", inline("partners"))
        .filter(_jaccard(least(min_prefix_length, bitmap_bound)) >= threshold)
        .select(_PAIR_COLUMNS)
    )


def _count_shared_members(
    cold_pairs: DataFrame, candidates: DataFrame, hot_entries: DataFrame
) -> DataFrame:
    """Union and deduplicate the pairs, adding their shared hot member counts to ``shared``."""
    candidates = candidates.filter("item != other").select(
        *_PAIR_COLUMNS, lit(0).alias("shared")
    )
    sort_keys = struct("size", "item"), expr(
        "struct(other_size AS size, other AS item)"
    )
    pairs = materialize(
        cold_pairs.unionByName(candidates)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .withColumns(
            {
                "shorter": least(*sort_keys)["item"],
                "longer": greatest(*sort_keys)["item"],
            }
        )
    )
    entries = hot_entries.select(
        "item", "terms", col("member").alias("term"), lit(1).alias("weight")
    )
    hot_counts = dot_products(pairs.select("shorter", "longer").distinct(), entries)
    shared = col("shared") + zeroifnull("dot")
    return pairs.join(hot_counts, ["shorter", "longer"], "left").select(
        *_PAIR_COLUMNS, shared.alias("shared")
    )
