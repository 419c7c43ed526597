"""Test that sequence packing preserves all tokens, fills windows and groups related documents."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlex.llm.bm25 import CorpusStatistics, InvertedIndex
from starlex.llm.characters import WordHasher
from starlex.llm.queries import BYTE_PAIR_FILE, packed_pieces
from starlex.llm.retrieval_packing import assemble_sequences, pack_by_retrieval
from starlex.llm.subwords import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def ended_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack(docs, **kwargs):
    return pack_by_retrieval(docs, resolve_tokenizer_path(BYTE_PAIR_FILE), **kwargs)


def get_sequence_lengths(chunks):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_packs_sample_documents_densely_without_token_loss(
    spark, sample_dir, ended_ids
):
    chunks_by_id = collect_by_doc_id(packed_pieces(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        token_ids = np.array(ended_ids(row["text"]), "<u4")
        pos = 0
        for chunk in sorted(chunks_by_id[row["doc_id"]]):
            assert (chunk.start, chunk.doc_tokens) == (pos, len(token_ids))
            pos += chunk.length
            assert chunk.ids_crc32 == crc32(token_ids[chunk.start : pos])
        assert pos == len(token_ids)
    lengths = get_sequence_lengths(
        chunk for doc_chunks in chunks_by_id.values() for chunk in doc_chunks
    )
    assert max(lengths) == 1024 and np.mean(lengths) > 1020


def test_index_scores_match_bm25_formula(spark):
    texts = ["red fox red", "Red hen", "", "blue fox, blue sky, blue sea"]
    term_counts = [Counter(text.lower().replace(",", "").split()) for text in texts]

    def bm25_weight(term, tf):
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf * tf[term] * 2.2 / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / 2.75))
        )

    statistics = CorpusStatistics.of(create_numbered_documents(spark, texts))
    index = InvertedIndex(*statistics.weigh(WordHasher()(pa.array(texts))))
    for doc_id, query in enumerate(term_counts):
        assert index.scores(doc_id) == pytest.approx(
            [sum(bm25_weight(term, tf) for term in query) for tf in term_counts]
        )


def test_sequences_group_documents_by_topic(spark):
    docs = create_numbered_documents(
        spark, [f"{generate_text(n % 10, 8)} n{n}" for n in range(600)]
    )
    sequences = assemble_sequences(
        pack(docs, window=128, shard_bytes=200_000)
    ).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)
    assert (
        np.mean(
            [len({doc_id % 10 for doc_id in row.doc_ids}) == 1 for row in sequences]
        )
        > 0.7
    )


@pytest.mark.parametrize("text", ["", "one and the same"])
@pytest.mark.parametrize("ids", [range(3000), [7] * 3000], ids=["copies", "repeated"])
def test_duplicate_texts_do_not_skew_shards(spark, text, ids):
    chunks_df = pack(
        documents(spark, [(doc_id, text) for doc_id in ids]), shard_bytes=300_000
    )
    shard_counts = Counter(
        chunk.sequence_id >> 32 for chunk in chunks_df.filter("start = 0").collect()
    )
    assert shard_counts.total() == 3000 and max(shard_counts.values()) < 700


def test_small_group_keyed_by_common_term_stays_in_one_shard(spark):
    texts = ["common"] * 20 + [f"common {generate_text(n, 30)}" for n in range(1500)]
    chunks = pack(
        create_numbered_documents(spark, texts), shard_bytes=300_000
    ).collect()
    shard_by_doc = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    assert (
        len({shard_by_doc[doc_id] for doc_id in range(20)})
        == 1
        < len(set(shard_by_doc.values()))
    )


def test_packing_is_independent_of_partitioning(spark):
    docs = create_numbered_documents(
        spark, [generate_text(n % 40, 20) for n in range(100)]
    )
    results = (
        sorted(pack(docs.repartition(n), shard_bytes=30_000).collect()) for n in (1, 4)
    )
    assert next(results) == next(results)


def test_packs_all_edge_case_rows(spark, ended_ids):
    chunks = pack(create_edge_case_documents(spark)).collect()
    expected = defaultdict(Counter)
    actual = defaultdict(Counter)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id].update(ended_ids(text))
    for chunk in chunks:
        actual[chunk.doc_id].update(np.frombuffer(chunk.ids, "<u4").tolist())
    assert actual == expected and max(get_sequence_lengths(chunks)) == 1024
    assert pack(documents(spark, [])).collect() == []
