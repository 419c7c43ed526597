"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starlex.operators.joins import Measured, lookup, materialize_and_measure
from starlex.operators.sizing import estimate_num_partitions
from starlex.scratch import materialize, store_with_metrics

_ORDERED_PASSES = 3


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, using the smallest node as the id.

    Each iteration merges every node into its lowest-hash neighbour, with a new seed each time. The
    graph shrinks by a constant factor per iteration in expectation, so even a long chain takes a
    logarithmic number of iterations (randomised contraction; Boegeholz, Brand and Todor, 2020). The
    first iterations merge into the smallest neighbour instead, which collapses stars and cliques
    immediately. Partition counts depend on the remaining edges, not the session's shuffle setting.
    """
    edges = edge_list.toDF("a", "b")
    mappings = []
    for seed in count():
        edges, metrics = store_with_metrics(edges, edges=F.count("*"))
        if mappings and not metrics["edges"]:
            break
        num_partitions = estimate_num_partitions(
            edges.sparkSession, 2 * metrics["edges"]
        )
        mappings.append(
            materialize_and_measure(
                _merge_targets(edges, seed).coalesce(num_partitions)
            )
        )
        edges = _contract_edges(edges, mappings[-1]).coalesce(num_partitions)

    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping.rows, labels.renamed("target", "final"), "target", how="left"
        )
        resolved = resolved.select("node", coalesce("final", "target").alias("target"))
        labels = Measured(materialize(resolved), mapping.small)
    if seed <= _ORDERED_PASSES:
        return labels.rows.toDF("node", "component")
    component_ids = labels.rows.groupBy("target").agg(F.min("node").alias("component"))
    return lookup(labels.rows, component_ids, "target").select("node", "component")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, target)``, where the target is the minimum of a node and its neighbours.

    Nodes are compared by id in the first ``_ORDERED_PASSES`` iterations, and by hash afterwards.
    """
    by_node = edges.withColumn("node", explode(array("a", "b"))).groupBy("node")
    if seed < _ORDERED_PASSES:
        return by_node.agg(F.min(least("a", "b")).alias("target"))
    a, b = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    return by_node.agg(F.min(least(a, b))["node"].alias("target"))


def _contract_edges(edges: DataFrame, targets: Measured) -> DataFrame:
    """Map endpoints to their merge targets, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup(edges, targets.renamed(endpoint, f"{endpoint}_target"), endpoint)
    low = least("a_target", "b_target")
    high = greatest("a_target", "b_target")
    return edges.filter(low != high).select(low.alias("a"), high.alias("b")).distinct()
