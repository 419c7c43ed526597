"""Fuzzy line deduplication using only built-in Spark functions.

Each line is normalized to a "form": its lowercased alphanumeric tokens. Each form gets a SimHash of
its distinct words, split into 16-bit blocks. Fingerprints within a small Hamming distance must
match on some blocks, so forms are joined on every combination of a few blocks (Manku, Jain and Das
Sarma, 2007). Forms are also joined on short excerpts, which tolerate edits to many words. Candidate
pairs are linked if their edit similarity meets the threshold, and only the first occurrence in each
connected component is kept.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    shiftleft,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starlex.llm.columns import document_id, indices, let, text_or_empty
from starlex.llm.crowded_buckets import match_skewed_buckets
from starlex.llm.edit_similarity import (
    max_edit_distance,
    passes_length_filter,
    is_similar,
)
from starlex.llm.excerpts import excerpt_hashes
from starlex.llm.repeats import deduplicate_documents
from starlex.llm.simhash import BLOCKS_PER_PART, extract_block, simhash
from starlex.operators.components import connected_components
from starlex.operators.joins import (
    Measured,
    lookup,
    materialize_and_measure,
    measure_stored,
    tiled_join,
)
from starlex.operators.sizing import estimate_num_partitions
from starlex.scratch import store, store_with_metrics
from starlex.session import BROADCAST_BYTES, configured

# Forms with fewer distinct words use byte trigrams as features instead.
_MIN_WORD_FEATURES = 10
_EXCERPTS_PER_FORM = 32
# Buckets below this size go straight to all-pairs comparison.
_LARGE_BUCKET_THRESHOLD = 4
# A bucket with more forms than this outside its largest group has too many pairs to enumerate.
_MINORITY_SIZE_THRESHOLD = 8
# Form tables have narrow rows, so their broadcast hash tables are many times their measured size.
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Comparing two texts costs about as much as sorting this many rows.
_ROWS_PER_COMPARISON = 20


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching near-duplicate forms.

    Two forms match if they are a candidate pair and ``1 - edit_distance / longer_length`` is at
    least ``min_similarity``. Fingerprints have ``3 * parts`` blocks, and two forms are candidates
    if ``parts`` of those blocks are equal. This is guaranteed if they differ in at most
    ``2 * parts`` bits, or in one of ten or more distinct words. Forms that share an excerpt are
    also candidates, which is very likely unless single edits are scattered throughout the text.
    Every candidate is considered, with no cap. Two parts suit 100 million distinct lines; each
    additional part makes random collisions roughly a thousand times rarer.
    """

    min_similarity: float = 0.9
    parts: int = 2


def deduplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` for every row, with its recurring lines removed.

    Lines end at LF. The occurrence with the smallest ``doc_id`` and line number stays, unchanged.
    Lines without a letter or digit always stay, and a null text stays null. Rows that are equal in
    id and text are one document and get the same result; different texts under one id are ordered
    by a hash. A null id comes before all others.
    """
    docs = docs.select(document_id(), "text")
    duplicates = _lines_by_document(recurring_lines(docs, config))
    lines = split("text", "\n")
    removed_indices = col("lines")
    remaining_lines = let(
        lines,
        lambda arr: transform(
            array_except(indices(F.size(arr)), removed_indices), lambda i: arr[i]
        ),
    )
    return lookup(_with_document_key(docs), duplicates, "document", how="left").select(
        "document.doc_id",
        when(removed_indices.isNull(), col("text"))
        .otherwise(array_join(remaining_lines, "\n"))
        .alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        coalesce(array_size(removed_indices), lit(0)).alias("n_removed"),
    )


def recurring_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the position (``place``) of every line that is not first in its duplicate group.

    Exact duplicates are collapsed before fuzzy matching. Each step is materialized so that its
    shuffle files can be released as soon as it finishes.
    """
    spark = docs.sparkSession
    broadcast_limit = min(BROADCAST_BYTES.get(spark), _MAX_BROADCAST_BYTES)
    with configured(
        spark, {BROADCAST_BYTES.key: str(broadcast_limit), **_LOW_DISK_USAGE_CONF}
    ):
        docs = deduplicate_documents(docs.select(document_id(), text_or_empty()))
        occurrence_counts, exact_duplicates = _find_exact_duplicate_lines(docs)
        forms, metrics = store_with_metrics(
            _assign_form_ids(docs, exact_duplicates), forms=F.count("*")
        )
        members = _build_candidate_buckets(forms, metrics["forms"], config)
        groups = _cluster_forms(members, forms, occurrence_counts, config)
        positions = store(groups.join(forms.select("form", "place"), "form"))
        first_positions = positions.groupBy("group").agg(F.min("place").alias("first"))
        return exact_duplicates.union(
            lookup(positions, first_positions, "group")
            .filter("place != first")
            .select("place")
        )


def fingerprint_lines(docs: DataFrame, parts: int = LineMatchConfig.parts) -> DataFrame:
    """Return ``(place, fingerprint)`` for each line containing a word, given distinct documents.

    A line with very many words gets multiple fingerprints.
    """
    return _fingerprints(
        _normalize_lines(_explode_lines(_with_document_key(docs))), "place", parts
    )


def _fingerprints(forms: DataFrame, key: str, parts: int) -> DataFrame:
    return simhash(forms.select(key, _features().alias("features")), [key], parts)


def _features() -> Column:
    def hash_trigrams(padded: Column) -> Column:
        starts = indices(F.length(padded) - 2)
        return transform(
            starts, lambda start: xxhash64(substring(padded, start + 1, 3))
        )

    trigram_hashes = array_distinct(
        let(expr("binary(concat(' ', text, ' '))"), hash_trigrams)
    )
    word_hashes = array_distinct(
        transform(split("text", " "), lambda word: xxhash64(word))
    )
    return let(
        word_hashes,
        lambda arr: when(F.size(arr) >= _MIN_WORD_FEATURES, arr).otherwise(
            trigram_hashes
        ),
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    document_key = struct("doc_id", xxhash64(text_or_empty()).alias("version"))
    return docs.select(document_key.alias("document"), "text")


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.select(
        "*", posexplode(split("text", "\n")).alias("line", "content")
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Return ``(place, text)`` with the normalized form of each line that contains a word."""
    words = regexp_extract_all(lower("content"), lit(r"\p{LD}+"), 0)
    # Using a generator stops Spark from inlining the expression at every reference.
    text = explode(array(concat_ws(" ", words))).alias("text")
    position = struct("document.doc_id", "document.version", "line").alias("place")
    return lines.select(position, text).filter("text != ''")


def _lines_by_document(positions: DataFrame) -> DataFrame:
    document_key = struct("place.doc_id", "place.version").alias("document")
    return positions.groupBy(document_key).agg(collect_set("place.line").alias("lines"))


def _find_exact_duplicate_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find lines with identical forms, compared by a 128-bit digest.

    Return ``(place, copies)`` for the first occurrence of each repeated form, and the positions of
    all later occurrences.
    """
    digest = xxhash64("text").alias("high"), xxhash64(lit(1), "text").alias("low")
    lines = store(
        _normalize_lines(_explode_lines(_with_document_key(docs))).select(
            "place", *digest
        )
    )
    repeated_hashes = (
        lines.groupBy("high").count().filter(col("count") > 1).select("high")
    )
    candidates = lookup(lines, repeated_hashes, "high").groupBy("high", "low")
    digest_stats = materialize_and_measure(
        candidates.agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    )
    duplicates = (
        lookup(lines, digest_stats, "high", "low")
        .filter("place != first")
        .select("place")
    )
    return digest_stats.rows.select(col("first").alias("place"), "copies"), store(
        duplicates
    )


def _assign_form_ids(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``(place, text, length)`` and a unique ``form`` id for each line.

    Lines in ``duplicates`` and lines without words are excluded.
    """
    lines = _explode_lines(
        lookup(
            _with_document_key(docs),
            _lines_by_document(duplicates),
            "document",
            how="left",
        )
    )
    unique_lines = lines.filter(
        col("lines").isNull() | ~array_contains("lines", col("line"))
    )
    new_columns = {"length": F.length("text"), "form": monotonically_increasing_id()}
    return _normalize_lines(unique_lines).withColumns(new_columns)


def _build_candidate_buckets(
    forms: DataFrame, count: int, config: LineMatchConfig
) -> DataFrame:
    """Return ``(form, bucket, size, length)`` for forms sharing a block combination or excerpt."""
    block_combinations = combinations(
        range(config.parts * BLOCKS_PER_PART), config.parts
    )
    block_keys = [
        xxhash64(
            lit(table_id),
            *(extract_block(col("fingerprint"), i) for i in block_indices),
        )
        for table_id, block_indices in enumerate(block_combinations)
    ]
    length = col("length")
    eligible_forms = forms.filter(
        max_edit_distance(length, length + 1, config.min_similarity) > 0
    )
    fingerprints = _fingerprints(eligible_forms, "form", config.parts)
    excerpt_keys = excerpt_hashes(col("text"), config.min_similarity)
    block_buckets = _shared_key_buckets(
        fingerprints, array(*block_keys), count * len(block_keys)
    )
    members = block_buckets.union(
        _shared_key_buckets(forms, excerpt_keys, count * _EXCERPTS_PER_FORM)
    )
    return store(members.join(forms.select("form", "length"), "form").distinct())


def _shared_key_buckets(
    forms: DataFrame, keys: Column, expected_rows: int
) -> DataFrame:
    """Bucket the ``keys`` shared by two or more forms, using a single sort of integer pairs.

    Similar forms share many keys. The bucket id is a hash of its member forms, so keys with the
    same members collapse into one bucket.
    """
    # Truncate keys to the bits needed for the expected count. A collision only adds a comparison.
    unused_bits = max(0, 64 - expected_rows.bit_length() - 14)
    key = shiftleft("key", unused_bits).alias("key")
    # A separate column enables codegen. An inner explode would copy the expression into a filter.
    exploded = forms.select("form", keys.alias("keys")).withColumn(
        "key", explode_outer("keys")
    )
    entries = exploded.filter("key IS NOT NULL").select(key, "form")
    key_window = Window.partitionBy("key")
    bucket_id = bit_xor(xxhash64("form")).over(key_window)
    size = F.count("*").over(key_window)
    partitioned = entries.repartition(
        estimate_num_partitions(forms.sparkSession, expected_rows), "key"
    )
    return store(
        partitioned.select(
            "form", bucket_id.alias("bucket"), size.alias("size")
        ).filter("size > 1")
    )


def _cluster_forms(
    members: DataFrame,
    forms: DataFrame,
    occurrence_counts: DataFrame,
    config: LineMatchConfig,
) -> DataFrame:
    """Return ``(form, group)`` for matched forms, equivalent to comparing all pairs per bucket.

    Each form in a large bucket is first compared with the bucket's most frequent form, which
    clusters large sets of variants in linear time. After that, only pairs in different groups can
    change the result.
    """
    representative_pairs = _representative_pairs(members, forms, occurrence_counts)
    groups = materialize_and_measure(
        connected_components(_filter_similar_pairs(representative_pairs, forms, config))
    )

    mixed_buckets = _multi_group_buckets(members, groups)
    has_small_minority = col("outsiders") <= _MINORITY_SIZE_THRESHOLD
    edges = _filter_similar_pairs(
        _cross_group_pairs(mixed_buckets.filter(has_small_minority)), forms, config
    )
    skewed_buckets = mixed_buckets.filter(~has_small_minority).select(
        "bucket", "form", "length", "group"
    )
    edges = edges.union(
        match_skewed_buckets(skewed_buckets, forms.drop("place"), config.min_similarity)
    )
    return connected_components(edges.union(groups.rows)).toDF("form", "group")


def _representative_pairs(
    members: DataFrame, forms: DataFrame, occurrence_counts: DataFrame
) -> DataFrame:
    form_counts = occurrence_counts.join(forms.select("place", "form"), "place").drop(
        "place"
    )
    large_buckets = members.filter(col("size") >= _LARGE_BUCKET_THRESHOLD)
    rank_key = struct(coalesce("copies", lit(1)), "form", "length")
    representatives = large_buckets.join(form_counts, "form", "left").groupBy("bucket")
    top_form = F.max(rank_key)
    representatives = representatives.agg(
        top_form["form"].alias("other"), top_form["length"].alias("their_length")
    )
    return lookup(large_buckets, representatives, "bucket").filter("form != other")


def _multi_group_buckets(members: DataFrame, groups: Measured) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    ``largest`` is the bucket's largest group, and ``outsiders`` counts the members outside it.
    """
    members = lookup(
        members.drop("size"), groups.renamed("form", "group"), "form", how="left"
    )
    members = members.withColumn("group", coalesce("group", "form"))
    largest_group = max_by("group", "count").alias("largest")
    minority_size = (F.sum("count") - F.max("count")).alias("outsiders")
    bucket_stats = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest_group, F.sum("count").alias("size"), minority_size)
        .filter("outsiders > 0")
    )
    return store(lookup(members, measure_stored(store(bucket_stats)), "bucket"))


def _cross_group_pairs(members: DataFrame) -> DataFrame:
    """Return pairs of forms in the same bucket but different groups.

    At least one form in any such pair is outside the bucket's largest group.
    """
    right = members.select("bucket", "size", "form", "length", "group").toDF(
        "bucket", "size", "other", "their_length", "their_group"
    )
    pairs = tiled_join(
        members.filter("group != largest"), right, "bucket", "size", "form", "other"
    )
    return pairs.filter("their_group = largest OR their_group < group")


def _filter_similar_pairs(
    pairs: DataFrame, forms: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``(other, form)`` pairs that meet the similarity threshold, as ``(a, b)``."""
    lengths = col("length"), col("their_length")
    pairs = pairs.filter(passes_length_filter(*lengths, config.min_similarity))
    # Representatives are always in `other`, so partitioning by `b` avoids skew on them.
    candidates = pairs.selectExpr("other AS a", "form AS b").distinct()
    candidates, metrics = store_with_metrics(candidates, pairs=F.count("*"))
    if not metrics["pairs"]:
        return candidates
    form_ids = candidates.select(explode(array("a", "b")).alias("form")).distinct()
    texts = measure_stored(
        store(lookup(forms.select("form", "text"), form_ids, "form"))
    )
    num_partitions = estimate_num_partitions(
        pairs.sparkSession, metrics["pairs"] * _ROWS_PER_COMPARISON
    )

    def with_text(df: DataFrame, join_key: str) -> DataFrame:
        key_counts = candidates.groupBy(join_key).count()
        return lookup(
            df,
            texts.renamed(join_key, f"{join_key}_text"),
            join_key,
            key_counts=key_counts,
        )

    partitioned = with_text(candidates, "a").repartition(num_partitions, "b")
    text_pairs = with_text(
        (
            with_text(candidates.repartition(num_partitions), "a")
            if texts.small
            else partitioned
        ),
        "b",
    )
    is_match = is_similar(col("a_text"), col("b_text"), config.min_similarity)
    return text_pairs.filter(is_match).select("a", "b")
