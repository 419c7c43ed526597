"""Recommendations based on communities of users who review the same products.

Communities are detected by label propagation on the bipartite product-reviewer graph, so their
number grows with the data and each iteration is linear in the number of reviews. No product pairs
are generated. Labels use shuffle joins, since broadcasting would route them through the driver on
every iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from starlex.analyses.audiences import product_reviewers
from starlex.operators.joins import (
    HotKeySplit,
    lookup,
    materialize_and_measure,
    measure_stored,
)
from starlex.operators.ranking import number_rows, top_k
from starlex.scratch import materialize_with_metrics, store, store_with_metrics

# Weights are integers, so their sums, and therefore ties, do not depend on summation order.
_WEIGHT_SCALE = 1000
# A product's edge weight is halved at this few reviewers, or at this share of all reviews.
_THIN_AUDIENCE, _BEST_SELLER_SHARE = 10, 1 / 30
_POPULARITY_WEIGHT = 0.2


def recommend(
    reviews: DataFrame,
    k: int = 10,
    min_products: int = 5,
    passes: int = 4,
    shrinkage: float = 100,
) -> DataFrame:
    """Recommend ``k`` unseen products to each reviewer of at least ``min_products`` products.

    Returns ``(reviewer_id, pos, asin)``. Products are ranked by their share of the reviews in the
    reviewer's community, which ``shrinkage`` lowers for small communities, plus a small global
    popularity term.
    """
    edges, metrics = store_with_metrics(product_reviewers(reviews), reviews=count("*"))
    share = col("audience") / max(metrics["reviews"], 1)
    products = store(edges.groupBy("item").agg(count("*").alias("audience")))
    edges = store(_shuffle_join(edges, products, "item", products)).withColumn(
        "share", share
    )
    members = store(
        edges.groupBy("member").agg(
            count("*").alias("known"), F.sum(_edge_weight()).alias("degree")
        )
    )
    member_counts = members.drop("degree")
    edges = store(_shuffle_join(edges.drop("share"), members, "member", member_counts))
    communities = detect_communities(
        edges.filter("known > 1").withColumn("share", share), passes
    )
    labelled = store(
        _shuffle_join(edges.drop("degree"), communities, "member", member_counts)
    )
    edges, labelled, products = (
        df.withColumn("share", share) for df in (edges, labelled, products)
    )

    sizes = labelled.groupBy("group").agg(count("*").alias("size"))
    popularity = _POPULARITY_WEIGHT * col("share")
    community_scores = lookup(
        labelled.groupBy("group", "item", "share").count(), sizes, "group"
    )
    community_scores = community_scores.withColumn(
        "score", col("count") / (col("size") + shrinkage) + popularity
    )
    global_cols = {"group": lit(0), "score": popularity}
    is_eligible = col("known") >= min_products
    candidates = _top_unseen_candidates(
        labelled.filter(is_eligible), community_scores, k
    ).union(
        _top_unseen_candidates(
            edges.filter(is_eligible).withColumns(global_cols),
            products.withColumns(global_cols),
            k,
        )
    )
    scores = candidates.groupBy("member", "item").agg(F.max("score").alias("score"))
    unseen = scores.join(
        edges.filter(is_eligible).hint("merge"), ["member", "item"], "left_anti"
    )
    recommendations = top_k(unseen, k, [desc("score"), "item"], ["member"])
    return recommendations.select("member", "pos", "item").toDF(
        "reviewer_id", "pos", "asin"
    )


def _edge_weight() -> Column:
    confidence = col("audience") / (col("audience") + _THIN_AUDIENCE)
    return ceil(_WEIGHT_SCALE * confidence / (1 + col("share") / _BEST_SELLER_SHARE))


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    return HotKeySplit.of(df, [key], key_counts).join(lookup_df.hint("shuffle_hash"))


def detect_communities(interactions: DataFrame, passes: int) -> DataFrame:
    """Run label propagation and return ``(member, group)`` community assignments.

    ``interactions`` is ``(item, member, audience, share, degree)``, where ``degree`` is the sum of
    the member's edge weights. Each product starts in its own community.
    """
    edges = interactions.select(
        "item", "member", _edge_weight().alias("weight"), "degree"
    )
    items = store(
        edges.groupBy("item").agg(
            count("*").alias("links"), F.sum("weight").alias("volume")
        )
    )
    by_item = HotKeySplit.of(edges, ["item"], items.drop("volume"))
    reverse_edges = by_item.join(items.drop("links").hint("shuffle_hash")).drop(
        "degree"
    )
    by_member = HotKeySplit.of(
        store(reverse_edges.withColumnRenamed("volume", "degree")), ["member"]
    )
    item_labels = items.select("item", xxhash64("item").alias("group"), "volume")
    member_labels = _assign_communities(by_item, item_labels, "member")
    for _ in range(passes - 1):
        item_labels = _assign_communities(by_member, member_labels, "item")
        member_labels = _assign_communities(by_item, item_labels, "member")
    return member_labels.drop("volume")


def _assign_communities(
    edges: HotKeySplit, neighbours: DataFrame, node_col: str
) -> DataFrame:
    """Assign each node to the community where its edge weight most exceeds the expected weight.

    ``edges`` include the node's weighted ``degree``. Both ``neighbours`` and the result have a
    ``group`` label and a ``volume``, the edge weight that the node contributes to its community.
    """
    volumes, metrics = materialize_with_metrics(
        neighbours.groupBy("group").agg(F.sum("volume").alias("volume")),
        weight=F.sum("volume"),
    )
    labelled_edges = edges.join(neighbours.drop("volume").hint("shuffle_hash"))
    votes = labelled_edges.groupBy(node_col, "degree", "group").agg(
        F.sum("weight").alias("votes")
    )
    gain = col("votes") - col("degree") * (col("volume") / lit(metrics["weight"]))
    best_community = F.max(struct(gain, "group"))["group"].alias("group")
    candidates = lookup(votes, measure_stored(volumes), "group")
    return store(
        candidates.groupBy(node_col).agg(
            best_community, F.max("degree").alias("volume")
        )
    )


def _top_unseen_candidates(
    histories: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    """Return ``(member, item, score)`` candidates covering each member's top ``k`` unseen items.

    In the ranking for the member's group, those items are within the first ``known + k`` positions,
    and at most ``k`` after the start or after a seen item. Generating candidates from seen items
    keeps very long histories distributed across tasks. The result may still contain seen items.
    """
    scores = scores.select("group", "item", "score")
    ranks = materialize_and_measure(
        number_rows(scores, [desc("score"), "item"], ["group"])
    )
    histories = histories.select("member", "group", "item", "known")
    top_seen = lookup(histories, ranks, "group", "item").filter(
        col("pos") < col("known") + k
    )
    starts = histories.select("member", "group", lit(0).alias("pos")).distinct()
    next_ranks = explode(sequence(col("pos") + 1, col("pos") + k))
    candidates = starts.union(top_seen.select("member", "group", "pos")).withColumn(
        "pos", next_ranks
    )
    return lookup(candidates, ranks, "group", "pos").select("member", "item", "score")
