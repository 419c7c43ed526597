"""Test the review store and its summaries with late, replayed and interrupted batches."""

import pytest

from starlex.filesystem import FileSystem
from starlex.incremental import summaries
from starlex.incremental.review_store import ReviewStore
from starlex.operators.stop_list import StopList
from starlex.sources.schemas import REVIEW_CHANGES, REVIEWS
from tests.support import create_dataframe

INITIAL_REVIEWS = [
    (1, "A", 5.0, "good good"),
    (2, "A", 1.0, "the bad"),
    (3, "B", 0.1, None),
]


class ReviewStoreHarness:
    """Wrap a store with both summaries, reopening it on every access to simulate a restart."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.ratings = summaries.product_ratings()
        self.words = summaries.rating_words(StopList.of(spark, ["the"]))
        self.store.load(create_dataframe(spark, REVIEWS, INITIAL_REVIEWS))

    @property
    def store(self):
        return ReviewStore(self.spark, self.folder, [self.ratings, self.words])

    def apply(self, *changes):
        return self.store.apply(create_dataframe(self.spark, REVIEW_CHANGES, changes))

    def state(self):
        reviews_df = self.store.reviews().select("review_id", "asin", "last_change_id")
        word_counts_df = (
            self.store.summary(self.words).filter("count != 0").drop("old_count")
        )
        return sorted(reviews_df.collect()), sorted(word_counts_df.collect())

    def stats(self):
        return sorted(
            summaries.product_stats_change(
                self.store.summary(self.ratings), 2
            ).collect()
        )


@pytest.fixture
def shop(spark, tmp_path):
    return ReviewStoreHarness(spark, str(tmp_path))


def test_update_retracts_old_values_and_replay_is_idempotent(shop):
    batch = [(10, "update", 1, "B", 4.0, "fine"), (11, "delete", 99)]
    assert shop.apply(*batch, *batch) == 2
    assert shop.apply(*batch) == 0
    assert shop.state() == (
        [(1, "B", 10), (2, "A", None), (3, "B", None)],
        [(1, "bad", 1), (4, "fine", 1)],
    )
    assert shop.stats() == [
        ("A", 2, 3.0, 1, 1.0, "left"),
        ("B", 1, 0.1, 2, 2.05, "entered"),
    ]


def test_only_newer_change_overrides_delete_after_compaction(shop):
    shop.apply((20, "delete", 1))
    shop.store.compact()
    assert shop.apply((19, "update", 1, "A", 5.0, "stale")) == 0
    assert shop.state() == ([(2, "A", None), (3, "B", None)], [(1, "bad", 1)])
    assert shop.apply((21, "update", 1, None, 1.0, "bad")) == 1
    assert shop.state() == (
        [(1, None, 21), (2, "A", None), (3, "B", None)],
        [(1, "bad", 2)],
    )


def test_deleting_extreme_rating_causes_no_precision_loss(shop):
    shop.apply((1, "insert", 4, "B", 1e300, None))
    shop.apply((2, "delete", 4))
    assert shop.stats()[1] == ("B", 1, 0.1, 1, 0.1, "none")


def test_uncommitted_batch_is_not_visible(shop, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    initial_state = shop.state()
    change = (5, "update", 2, "A", 5.0, "good")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "make_empty_file", fail_commit)
        shop.apply(change)
    assert shop.state() == initial_state
    shop.apply(change)
    assert shop.state()[1] == [(5, "good", 3)]


def test_writer_must_maintain_every_stored_summary(spark, shop):
    misconfigured_store = ReviewStore(spark, shop.folder, [shop.ratings])
    with pytest.raises(ValueError, match="rating_words"):
        misconfigured_store.apply(
            create_dataframe(spark, REVIEW_CHANGES, [(1, "delete", 1)])
        )


def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    ratings_summary = summaries.product_ratings()
    store = ReviewStore(spark, str(tmp_path), [ratings_summary])
    store.load(
        create_dataframe(spark, REVIEWS, [(n, "A", 5.0) for n in range(500)]),
        range_rows=100,
    )
    store.apply(
        create_dataframe(
            spark, REVIEW_CHANGES, [(n, "delete", n) for n in range(0, 600, 10)]
        )
    )

    # Temporarily corrupt all other ID range partitions so the batch fails if it reads them.
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    for file in original_files:
        if not file.parent.name.endswith("part=2"):
            file.write_bytes(b"corrupt")
    assert (
        store.apply(
            create_dataframe(spark, REVIEW_CHANGES, [(999, "update", 255, "B", 1.0)])
        )
        == 1
    )
    for file, content in original_files.items():
        file.write_bytes(content)

    new_files = set(tmp_path.rglob("*.parquet")) - original_files.keys()
    assert {file.parent.name for file in new_files} == {"in_part=2"}
    assert sorted(store.summary(ratings_summary).collect()) == [
        ("A", 5.0, 449, 500),
        ("B", 1.0, 1, 0),
    ]
    assert sorted(row.review_id for row in store.reviews().collect()) == [
        n for n in range(500) if n % 10
    ]
