"""Test that fuzzy line deduplication misses no matches in large buckets."""

from pyspark.sql.functions import array, lit

from starlex.llm import fuzzy_lines
from tests.llm.corpus import generate_text
from tests.llm.test_fuzzy_lines import add_typos, get_removed_ids
from tests.usage import usage_of


def test_finds_all_near_duplicates_sharing_only_a_hot_key(spark, monkeypatch):
    shared_hashes = array(lit(12345).cast("bigint"))
    monkeypatch.setattr(fuzzy_lines, "excerpt_hashes", lambda *_: shared_hashes)
    lines = [generate_text(seed, 20) for seed in range(600)]
    variants = [add_typos(line, 11, i) for i, line in enumerate(lines)]
    assert get_removed_ids(spark, [*lines, *variants]) == list(range(600, 1200))


def test_long_line_pairs_sharing_a_hot_key_are_not_shuffled(spark, monkeypatch):
    shared_hashes = array(lit(12345).cast("bigint"))
    monkeypatch.setattr(fuzzy_lines, "excerpt_hashes", lambda *_: shared_hashes)
    lines = [generate_text(seed, 50) for seed in range(600)]
    with usage_of(spark) as usage:
        assert get_removed_ids(spark, [*lines, add_typos(lines[0], 25, 0)]) == [600]
    assert usage.shuffled_rows < 100 * len(lines)
