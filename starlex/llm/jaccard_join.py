"""Self-join documents on the Jaccard similarity of their word shingles.

An LSH forest generates candidates, and every match is verified against the actual words. Pairs are
never materialized as rows: exact duplicates are collapsed first, likely neighbours are grouped into
blocks of bounded size, and two blocks that share a subtree are compared with one matrix product.
The comparison emits only link counts and a spanning forest.

Most stages carry no text and are far smaller than the corpus that the session's shuffle partitions
were sized for. Their task and file counts scale with their row counts, since each task and file
adds tracking overhead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from starlex.llm.batches import owners
from starlex.llm.characters import Characters, is_visible
from starlex.llm.columns import document_id, text_or_empty
from starlex.llm.lsh_forest import LSHForest, shingle_columns
from starlex.llm.repeats import deduplicate_documents
from starlex.operators.components import connected_components
from starlex.operators.joins import lookup, materialize_and_measure, measure_stored
from starlex.operators.sizing import estimate_num_partitions
from starlex.scratch import store, store_with_metrics

BLOCK_BYTES = 1 << 20
# Fixed overhead added to each text's size, to bound the number of short texts per block.
_BYTES_PER_TEXT = 1 << 10
_MATRIX_CELLS = 1 << 22
_COMPARISON_SCHEMA = (
    "node bigint, root bigint, n_links bigint, found bigint, missed double"
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    target_recall: float = 0.99999,
    forest: LSHForest = LSHForest(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return one ``(doc_id, class_id, n_links)`` row per document.

    Two documents are linked if their similarity is at least ``threshold``, which includes exact
    duplicates. ``n_links`` is a document's number of matches, and ``class_id`` is the smallest id
    in its connected component. Null texts and texts without words have no links. Rows with a null
    id are dropped, and rows that share an id are deduplicated, keeping the text with the greatest
    digest.

    The search starts by matching full labels. Recall is estimated by weighting each link by 1 / p,
    where p is its probability of being found. The matched prefix is shortened until that estimate
    reaches ``target_recall``, or until even pairs exactly at the threshold are found with at least
    that probability.
    """
    docs = deduplicate_documents(
        docs.select(document_id(), text_or_empty()).dropna(subset="doc_id")
    )
    hashed_docs = docs.withColumn("digest", unhex(sha2("text", 256)))
    metadata = struct("digest", octet_length("text").alias("bytes"), "labels")
    documents, metrics = store_with_metrics(
        forest.with_labels(hashed_docs)
        .select("doc_id", metadata.alias("description"))
        .groupBy("doc_id")
        .agg(F.max("description").alias("description"))
        .select("doc_id", "description.*"),
        documents=count("*"),
    )
    num_partitions = estimate_num_partitions(
        docs.sparkSession, metrics["documents"] * forest.trees
    )
    nodes = store(
        documents.filter(F.size("labels") > 0)
        .groupBy("digest", "bytes", "labels")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .coalesce(num_partitions)
    )
    texts = hashed_docs.withColumnRenamed("doc_id", "node")
    min_prefix = forest.sure_prefix(threshold, target_recall)
    leaves = store(forest.leaves(nodes, min_prefix, num_partitions))
    for prefix in range(forest.depth, min_prefix - 1, -1):
        subtrees = leaves.select("node", forest.subtree(prefix).alias("subtree"))
        compare = partial(
            _compare_tile, threshold=threshold, forest=forest, prefix=prefix
        )
        tiles = _group_by_tile(
            texts, _assign_blocks(subtrees, nodes, block_bytes, num_partitions)
        )
        comparisons = store(
            tiles.applyInArrow(lambda tile: compare(tile), _COMPARISON_SCHEMA)
        )
        if (
            prefix == min_prefix
            or _estimated_recall(comparisons, num_partitions) >= target_recall
        ):
            break
    return _assign_class_ids(documents, nodes, comparisons, num_partitions)


def _assign_blocks(
    subtrees: DataFrame, nodes: DataFrame, block_bytes: int, num_partitions: int = 1
) -> DataFrame:
    """Return one row per text and ``home`` it shares a subtree with, plus the text's own ``block``.

    A text's home is the smallest node id in any of its subtrees. Texts with the same home are split
    into ``parts`` blocks. A cluster of near-duplicates has only one or a few homes, so the row
    count is linear in the cluster size.
    """
    subtree_stats = subtrees.groupBy("subtree").agg(
        F.min("node").alias("head"), count("*").alias("size")
    )
    shared_subtrees = subtree_stats.filter(col("size") > 1).drop("size")
    members = store(
        lookup(subtrees, shared_subtrees.coalesce(num_partitions), "subtree")
    )
    homes = members.groupBy("node").agg(F.min("head").alias("home"))
    # A sort-merge join reuses the partitioning by node; a broadcast would collect the rows first.
    nodes_with_home = store(
        homes.hint("merge").join(nodes.drop("labels"), "node").coalesce(num_partitions)
    )
    members_with_home = lookup(
        members, measure_stored(nodes_with_home.select("node", "home")), "node"
    )
    # A cluster's homes repeat in every tree, so deduplicate them as sets before exploding.
    homes_by_subtree = members_with_home.groupBy("subtree").agg(
        sort_array(collect_set("home")).alias("homes")
    )
    distinct_homes = array_distinct(flatten(collect_set("homes"))).alias("homes")
    homes_by_node = (
        lookup(members, homes_by_subtree.coalesce(num_partitions), "subtree")
        .groupBy("node")
        .agg(distinct_homes)
    )
    candidate_homes = homes_by_node.select("node", explode("homes").alias("home"))

    num_blocks = ceil(F.sum(col("bytes") + _BYTES_PER_TEXT) / block_bytes)
    block_counts = nodes_with_home.groupBy("home").agg(
        least(num_blocks, count("*")).alias("parts")
    )
    block_counts = materialize_and_measure(block_counts.coalesce(num_partitions))
    block_id = xxhash64("home", pmod(xxhash64("node"), "parts")).alias("block")
    blocks = lookup(nodes_with_home, block_counts, "home").select(
        "node", "digest", "copies", block_id
    )
    return (
        lookup(candidate_homes, block_counts, "home")
        .join(blocks.hint("merge"), "node")
        .coalesce(num_partitions)
    )


def _group_by_tile(texts: DataFrame, block_assignments: DataFrame) -> GroupedData:
    """Group texts by tile (a pair of blocks). Any two texts are compared in at most one tile."""
    part_index = explode(sequence(lit(0), col("parts") - 1))
    block_pair = col("block"), xxhash64("home", "part")
    return (
        lookup(texts, block_assignments, "node", "digest")
        .withColumn("part", part_index)
        .withColumns({"low": least(*block_pair), "high": greatest(*block_pair)})
        .select("low", "high", "block", "node", "copies", "text")
        .groupBy("low", "high")
    )


def _estimated_recall(comparisons: DataFrame, num_partitions: int) -> float:
    """Estimate mean per-text recall, so a large duplicate cluster cannot mask misses elsewhere."""
    recall = F.sum("found") / F.sum(col("found") + col("missed"))
    recall_by_node = (
        comparisons.groupBy("node").agg(recall.alias("share")).coalesce(num_partitions)
    )
    return recall_by_node.agg(avg("share")).first()[0] or 0.0


def _assign_class_ids(
    documents: DataFrame, nodes: DataFrame, comparisons: DataFrame, num_partitions: int
) -> DataFrame:
    edges = comparisons.filter(col("node") != col("root")).select("node", "root")
    link_counts = comparisons.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def build_output_columns(id_col: str, copies: Column) -> list[Column]:
        n_links = coalesce("n_links", lit(0)) + copies - 1
        return [
            coalesce("class_id", id_col).alias("class_id"),
            n_links.alias("n_links"),
        ]

    linked_nodes = (
        nodes.join(connected_components(edges).toDF("node", "class_id"), "node", "left")
        .join(link_counts.hint("merge"), "node", "left")
        .select("digest", *build_output_columns("node", col("copies")))
        .filter(col("n_links") > 0)
        .coalesce(num_partitions)
    )
    all_docs = lookup(
        documents.select("doc_id", "digest"), linked_nodes, "digest", how="left"
    )
    return all_docs.select("doc_id", *build_output_columns("doc_id", lit(1)))


def _compare_tile(
    tile: pa.Table, threshold: float, forest: LSHForest, prefix: int
) -> pa.Table:
    """Compare a tile's two blocks, or one block with itself, and return a row per linked text."""
    tile = tile.sort_by("node")
    nodes, blocks, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    similarities = _jaccard_similarities(
        tile["text"].combine_chunks(), left, right, forest.shingle_words
    )
    is_match = similarities >= threshold
    if tile["low"][0] == tile["high"][0]:
        is_match = np.triu(is_match, 1)
    rows, columns = np.nonzero(is_match)
    a, b = left[rows], right[columns]
    miss_probability = forest.miss_probability(similarities[is_match], prefix)

    def sum_by_node(
        a_weights: np.ndarray | None, b_weights: np.ndarray | None
    ) -> np.ndarray:
        return np.bincount(a, a_weights, len(nodes)) + np.bincount(
            b, b_weights, len(nodes)
        )

    match_counts = sum_by_node(None, None)
    expected_misses = miss_probability / (1 - miss_probability)
    result = {
        "node": nodes,
        "root": nodes[_component_roots(a, b, len(nodes))],
        "n_links": sum_by_node(copies[b], copies[a]).astype(np.int64),
        "found": match_counts,
        "missed": sum_by_node(expected_misses, expected_misses).astype(np.float64),
    }
    return pa.table(result).filter(match_counts > 0)


def _jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the texts at ``left`` and ``right``.

    Shingles are ``size`` words long and are compared by their words rather than by hash.
    """
    characters = Characters.spaced(pc.utf8_lower(texts))
    word_boundaries = np.flatnonzero(np.diff(characters.classify(is_visible))) + 1
    word_ids = (
        characters.cut(word_boundaries).dictionary_encode().indices.to_numpy()[::2] + 1
    )
    columns, offsets = shingle_columns(
        word_ids, np.searchsorted(word_boundaries[::2], characters.bounds), size
    )
    shingle_buffer = pa.py_buffer(np.column_stack(columns))
    packed_shingles = pa.Array.from_buffers(
        pa.binary(4 * size), offsets[-1], [None, shingle_buffer]
    )
    shingle_ids = (
        packed_shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    keys = np.sort(shingle_ids * len(texts) + owners(offsets))
    shingles, text_indices = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(texts))
    set_sizes = np.bincount(text_indices)

    # Only shingles that occur in two or more texts can contribute to an intersection.
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    shingles = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    text_indices = text_indices[shared_mask]
    intersections = np.zeros((len(left), len(right)))
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    for start in range(0, is_shared.sum(), chunk_size):
        chunk = slice(*np.searchsorted(shingles, [start, start + chunk_size]))
        matrix = np.zeros((len(texts), shingles[chunk][-1] - start + 1), np.float32)
        matrix[text_indices[chunk], shingles[chunk] - start] = 1
        intersections += matrix[left] @ matrix[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges ``(a, b)``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        crosses_components = roots[a] != roots[b]
        a = roots[a[crosses_components]]
        b = roots[b[crosses_components]]
    return roots
