"""Data profiling for exported documents: field statistics and the category hierarchy."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starlex.defaults import MIN_REVIEWS
from starlex.functions.documents import json_string
from starlex.operators.joins import lookup
from starlex.operators.ratings import product_stats
from starlex.sources.exports import ExportSchema, Field


def field_profile(lines: DataFrame) -> DataFrame:
    """Return ``(path, kind, occurrences, docs)`` for all JSON values in ``line``, at any depth.

    A line that is not a single JSON object counts as ``rejected``. Spark's built-in parsers require
    a schema or reject duplicate keys, so documents are traversed in Python, and each batch is
    pre-aggregated before the shuffle.
    """
    type_names = {
        dict: "object",
        list: "list",
        str: "string",
        float: "number",
        bool: "boolean",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def extract_path_types(
        line: str, decoder: json.JSONDecoder
    ) -> list[tuple[str, str]]:
        try:
            nodes = [("$", decoder.decode(line))]
        except (ValueError, RecursionError):
            nodes = [("$", None)]
        if not isinstance(nodes[0][1], dict):
            return [("$", "rejected")]
        for path, value in nodes:
            if isinstance(value, dict):
                nodes += [(f"{path}.{name}", child) for name, child in value.items()]
            elif isinstance(value, list):
                nodes += [(f"{path}[]", child) for child in value]
        return [(path, type_names.get(type(value), "null")) for path, value in nodes]

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        for batch in batches:
            occurrences, doc_counts = Counter(), Counter()
            for line in batch["line"].fill_null("").to_pylist():
                path_types = extract_path_types(line, decoder)
                occurrences.update(path_types)
                doc_counts.update(set(path_types))
            paths = [path.encode(errors="replace").decode() for path, _ in doc_counts]
            columns = [paths, [kind for _, kind in doc_counts]]
            columns += [
                [counts[key] for key in doc_counts]
                for counts in (occurrences, doc_counts)
            ]
            yield pa.record_batch(columns, ["path", "kind", "occurrences", "docs"])

    schema = "path string, kind string, occurrences bigint, docs bigint"
    sums = (F.sum(name).alias(name) for name in ("occurrences", "docs"))
    return (
        lines.select("line")
        .mapInArrow(profile_batches, schema)
        .groupBy("path", "kind")
        .agg(*sums)
    )


def category_tree(
    lines: DataFrame, reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate products, reviews and ratings for each node of the product category hierarchy.

    A product counts once per node. ``best_avg`` is the highest mean rating among the node's
    products with at least ``min_reviews`` reviews.
    """
    schema = ExportSchema(
        (
            Field("asin", "asin", json_string),
            Field("branches", "categories", _category_paths),
        )
    )
    branches = when(col("asin").isNotNull(), col("branches"))
    memberships = (
        schema.parse(lines.select("line"))
        .select("asin", explode(branches).alias("branch"))
        .select("asin", "branch", posexplode("branch").alias("level", "label"))
        .withColumn("depth", col("level") + 1)
        .select(
            "asin",
            "depth",
            array_join(F.slice("branch", 1, "depth"), " > ").alias("path"),
        )
        .distinct()
    )
    return (
        lookup(memberships, product_stats(reviews), "asin", how="left")
        .groupBy("depth", "path")
        .agg(
            count("*").alias("asins"),
            zeroifnull(F.sum("num")).alias("num"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg"),
            F.max(when(col("num") >= min_reviews, col("avg"))).alias("best_avg"),
        )
    )


def _category_paths(categories: Column) -> Column:
    """Parse nested category arrays, truncating each before its first empty or non-string entry."""

    def parse_path(raw_path: Column) -> Column:
        labels = transform(
            raw_path.try_cast("array<variant>"),
            lambda v: coalesce(json_string(v), lit("")),
        )
        return F.slice(
            labels, 1, array_position(array_append(labels, ""), "").cast("int") - 1
        )

    return transform(categories.try_cast("array<variant>"), parse_path)
