"""Pack lexically similar documents together into training sequences.

Documents are assigned to size-bounded shards by a representative routing term, which tends to
co-locate related documents, and each shard gets a BM25 inverted index. Each context window starts
with a seed document and is filled with its top-scoring unused neighbours. A document that overflows
is split and its remainder seeds the next window, so only a shard's last window needs padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starlex.llm.batches import with_arrow_columns, from_binary, owners, to_binary
from starlex.llm.bm25 import TERM_HASH_SLOTS, CorpusStatistics, InvertedIndex
from starlex.llm.byte_pairs import BytePairEncoder
from starlex.llm.characters import WordHasher
from starlex.llm.columns import document_id, text_or_empty
from starlex.llm.repeats import number_duplicates
from starlex.llm.subwords import UNIT_SLICE_SIZE
from starlex.operators.joins import lookup

SHARD_BYTES = 1 << 22
# Fixed overhead added to each text's size, to bound the row count of a shard of short texts.
_BYTES_PER_TEXT = 1 << 10
# A routing key exceeding this fraction of a shard is hot and is salted into groups about that size.
_GROUP_SHARE = 1 / 8
_ENCODED_SCHEMA = "ids binary, terms binary, weights binary, route bigint"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
    term_slots: int = TERM_HASH_SLOTS,
) -> DataFrame:
    """Return one row per piece: ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    A document is encoded as its token ids plus ``eos_id``; null or empty text has only ``eos_id``.
    Every token belongs to exactly one piece; ``ids`` holds little-endian 32-bit integers. All rows
    are packed, including duplicates and rows with a null id. Ties go to the smaller ``doc_id``, and
    the result does not depend on how the input is partitioned.

    Document frequencies are counted in ``term_slots`` hash buckets, which are broadcast. More
    buckets reduce collisions, keeping rare terms distinguishable in a larger corpus.
    """
    texts = docs.select(document_id(), text_or_empty())
    statistics = CorpusStatistics.of(texts, term_slots)
    encoder = BytePairEncoder(tokenizer_path)
    hasher = WordHasher()
    id_type = np.promote_types(encoder.dtype, np.min_scalar_type(eos_id))

    def encode_batch(batch: pa.Array) -> list:
        ids, id_bounds = encoder.encode(batch)
        ids_with_eos = np.insert(ids.astype(id_type), id_bounds[1:], eos_id)
        terms, weights, bounds = statistics.weigh(hasher(batch))
        return [
            to_binary(ids_with_eos, id_bounds + np.arange(len(id_bounds))),
            to_binary(terms, bounds),
            to_binary(weights.astype(np.float16), bounds),
            _sample_routing_terms(terms, weights, bounds),
        ]

    # Salt hot routing keys so that groups stay much smaller than a shard, regardless of skew.
    hot_routes = _find_hot_routes(texts, statistics, shard_bytes * _GROUP_SHARE)
    salt = pmod("ticket", coalesce("groups", lit(1)))
    n_shards = (
        statistics.bytes + statistics.documents * _BYTES_PER_TEXT
    ) // shard_bytes + 1
    shard = pmod(xxhash64("route", salt), lit(n_shards)).alias("shard")
    numbered = number_duplicates(texts).withColumn(
        "ticket", xxhash64("doc_id", "text", "copy")
    )
    encoded = with_arrow_columns(
        numbered, encode_batch, _ENCODED_SCHEMA, col("text"), slice_size=UNIT_SLICE_SIZE
    )
    return (
        lookup(encoded, hot_routes, "route", how="left")
        .select(shard, "doc_id", "ids", "terms", "weights")
        .groupBy("shard")
        .applyInArrow(
            lambda shard_docs: _pack_shard(shard_docs, window, id_type), _PIECES_SCHEMA
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into unpadded sequences: ``(sequence_id, doc_ids, lengths, ids)``."""
    ordered = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(
        ordered["doc_id"].alias("doc_ids"),
        ordered["length"].alias("lengths"),
        aggregate(ordered["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _find_hot_routes(
    texts: DataFrame, statistics: CorpusStatistics, group_bytes: float
) -> DataFrame:
    """Return ``(route, groups)`` for routing keys whose documents do not fit in one group.

    Sampling the routing keys in a separate pass avoids persisting the encoded corpus.
    """
    hasher = WordHasher()

    def sample_routes(batch: pa.Array) -> list:
        return [_sample_routing_terms(*statistics.weigh(hasher(batch)))]

    sized = texts.withColumn(
        "bytes", octet_length("text").cast("bigint") + _BYTES_PER_TEXT
    )
    return (
        with_arrow_columns(sized, sample_routes, "route bigint", col("text"))
        .groupBy("route")
        .agg(ceil(F.sum("bytes") / group_bytes).alias("groups"))
        .filter(col("groups") > 1)
    )


def _sample_routing_terms(
    terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sample one routing term per text, with probability proportional to its weight.

    A term's hash serves as its random number in every text, so texts that share high-weight terms
    often select the same one. Texts without words get route 0.
    """
    sampling_keys = -np.log((terms + 0.5) / 2**32) / weights
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    min_keys = np.zeros(len(bounds) - 1)
    min_keys[nonempty_rows] = np.minimum.reduceat(sampling_keys, bounds[nonempty_rows])
    rows = owners(bounds)
    selected = np.flatnonzero(sampling_keys == min_keys[rows])
    routes = np.zeros(len(min_keys), np.int64)
    routes[rows[selected]] = terms[selected]
    return routes


def _pack_shard(shard_docs: pa.Table, window: int, id_type: np.dtype) -> pa.Table:
    shard_docs = shard_docs.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    columns = {
        name: shard_docs[name].combine_chunks() for name in ("ids", "terms", "weights")
    }
    terms, bounds = from_binary(columns["terms"], np.uint32)
    index = InvertedIndex(terms, from_binary(columns["weights"], np.float16)[0], bounds)
    order = _retrieval_order(
        index, np.diff(from_binary(columns["ids"], id_type)[1]), window
    )

    ids, doc_bounds = from_binary(columns["ids"].take(order), id_type)
    piece_bounds = np.union1d(doc_bounds, np.arange(0, len(ids), window))
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard_docs["doc_id"].take(order[doc_indices]),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": (shard_docs["shard"][0].as_py() << 32) + starts // window,
            "offset": starts % window,
            "ids": to_binary(ids.astype("<u4"), piece_bounds),
        }
    )


def _retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return document indices in packing order: each window's seed, then its nearest neighbours."""
    # Additive score mask: 0 for an unused document and -inf for a used one.
    used_mask = np.zeros(len(lengths))
    scores, offset, order = used_mask.copy(), 0, []
    for _ in lengths:
        best_doc = int(scores.argmax())
        order.append(best_doc)
        used_mask[best_doc] = scores[best_doc] = -np.inf
        is_seed = offset == 0 or offset + lengths[best_doc] > window
        offset = (offset + lengths[best_doc]) % window
        if is_seed:
            scores = index.scores(best_doc) + used_mask
    return np.array(order)
