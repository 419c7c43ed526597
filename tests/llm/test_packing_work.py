"""Test that batch encoding and seed scoring costs do not grow with cache or index size."""

import numpy as np
import pyarrow as pa

from starlex.llm import subwords
from starlex.llm.bm25 import InvertedIndex
from starlex.llm.subwords import UnitCache


def test_small_batch_does_not_copy_large_cache():
    cache = UnitCache(bytes.upper, np.uint8)
    pool = pa.default_memory_pool()
    cache(pa.array([b"unit%d" % n for n in range(100_000)]))
    allocated_before = pool.total_bytes_allocated()
    results, _ = cache(pa.array([b"unit7", b"new", b"unit7"]))
    assert results.tobytes() == b"UNIT7NEWUNIT7"
    assert pool.total_bytes_allocated() - allocated_before < 100_000


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(subwords, "_MEMO_SLOTS", 3)
    cache = UnitCache(bytes.upper, np.uint8)
    keys = [
        b"",
        b"\0",
        b"a",
        b"a\0",
        *(b"same start %d same end" % n for n in range(9)),
    ]
    for batch in ([], keys[:1], keys[:6], keys, keys[::-1]):
        results, offsets = cache(pa.array(batch, pa.binary()))
        assert results.tobytes() == b"".join(batch).upper()
        assert np.diff(offsets).tolist() == list(map(len, batch))


def test_query_does_not_scan_postings_of_common_terms(monkeypatch):
    terms = np.array([(0, 1, 2 + n // 2) for n in range(200)], np.uint32).ravel()
    index = InvertedIndex(terms, np.ones(len(terms)), np.arange(201) * 3)
    scanned_doc_ids = []
    original_bincount = np.bincount

    def bincount_spy(doc_ids, *args):
        scanned_doc_ids.extend(doc_ids)
        return original_bincount(doc_ids, *args)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    assert index.scores(0).tolist() == [3, 3] + [2] * 198
    assert scanned_doc_ids == [0, 1]
