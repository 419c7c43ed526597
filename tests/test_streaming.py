"""Test streaming jobs one micro-batch at a time, injecting failures at commit boundaries."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starlex.filesystem import FileSystem
from starlex.operators.stop_list import StopList
from starlex.sources.schemas import PRODUCTS, REVIEWS
from starlex.streaming.category_winners import LiveCategoryWinners
from starlex.streaming.job import (
    read_corpus_stream,
    read_export_stream,
    read_review_stream,
)
from starlex.streaming.replay import split_into_batches
from starlex.streaming.review_buckets import ReviewBuckets
from starlex.streaming.threshold_alerts import ThresholdAlerts
from starlex.streaming.top_words import LiveTopWords
from starlex.streaming.weekly_ratings import WeeklyRatings
from tests.support import assert_same_rows, create_dataframe

SUNDAY = datetime(2024, 3, 3, 23, tzinfo=UTC)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, inbox):
    return (
        lambda *rows: create_dataframe(spark, REVIEWS, rows)
        .write.mode("append")
        .parquet(str(inbox))
    )


@pytest.fixture
def products(spark):
    return create_dataframe(
        spark, PRODUCTS, [(1, "A", None, ["Games"]), (2, "B", None, ["Games"])]
    )


@pytest.fixture
def fail_and_resume(monkeypatch):
    """Fail a job after a write but before Spark commits the batch, then resume with a new job."""

    def run_with_failure(make_job, after_writes=1):
        mark_published = FileSystem.make_empty_file
        writes = []

        def publish_then_fail(*args):
            writes.append(mark_published(*args))
            if len(writes) == after_writes:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(FileSystem, "make_empty_file", publish_then_fail)
            make_job().catch_up()
        return run_and_collect(make_job)

    return run_with_failure


def run_and_collect(make_job):
    job = make_job()
    job.catch_up()
    return sorted(job.result().collect())


def test_word_entering_top_k_includes_counts_from_earlier_batches(
    spark, inbox, folder, fail_and_resume
):
    def make_job():
        lines_df = read_corpus_stream(spark, str(inbox))
        return LiveTopWords(lines_df, folder, "value", StopList.of(spark, ["the"]), k=2)

    (inbox / "1.txt").write_text("the the the the a a a\nb b c c")
    assert run_and_collect(make_job) == [(1, "a", 3), (2, "b", 2)]
    (inbox / "2.txt").write_text("c d d")
    assert fail_and_resume(make_job) == [(1, "a", 3), (2, "c", 3)]
    assert run_and_collect(make_job) == [(1, "a", 3), (2, "c", 3)]


def test_running_job_publishes_after_every_batch(spark, inbox, folder):
    job = LiveTopWords(
        read_corpus_stream(spark, str(inbox)),
        folder,
        "value",
        StopList.of(spark, []),
        1,
    )
    query = job.start("0 seconds")
    try:
        for count in (1, 2):
            (inbox.parent / "draft").write_text("word")
            (inbox.parent / "draft").rename(inbox / f"{count}.txt")
            query.processAllAvailable()
            assert job.result().collect() == [(1, "word", count)]
    finally:
        query.stop()


@pytest.mark.parametrize("after_writes", [1, 2])
def test_category_winner_is_replaced_when_mean_rating_drops(
    spark, inbox, folder, deliver, products, fail_and_resume, after_writes
):
    def make_job():
        return LiveCategoryWinners(
            read_review_stream(spark, str(inbox)), folder, products, ["Games"], 2
        )

    deliver((1, "A", 5.0), (2, "A", 5.0), (3, "B", 4.0), (4, "B", 4.0))
    assert run_and_collect(make_job) == [("Games", 1, "A", None, 2, 5.0)]
    deliver((5, "A", 1.0))
    assert fail_and_resume(make_job, after_writes) == [("Games", 2, "B", None, 2, 4.0)]


def test_late_reviews_are_counted_separately_and_exactly_once(
    spark, inbox, folder, deliver, products, fail_and_resume
):
    def make_job():
        return WeeklyRatings(
            read_review_stream(spark, str(inbox)), folder, products, ["Games"]
        )

    def make_review(review_id, rating, delay):
        return review_id, "A", rating, None, None, SUNDAY, delay and SUNDAY + delay

    deliver(make_review(1, 1.0, timedelta(hours=168, microseconds=1)))
    assert run_and_collect(make_job) == [("Games", date(2024, 2, 26), 0, None, 1)]
    deliver(make_review(2, 5.0, timedelta(hours=168)), make_review(3, 4.0, None))
    assert fail_and_resume(make_job) == [("Games", date(2024, 2, 26), 2, 4.5, 1)]


@pytest.mark.parametrize("after_writes", [1, 2])
def test_alerts_are_emitted_exactly_once(
    spark, inbox, folder, deliver, fail_and_resume, after_writes
):
    def make_job():
        return ThresholdAlerts(
            read_review_stream(spark, str(inbox)), folder, threshold=3
        )

    deliver((1, "A", 5.0), (2, "A", None), (3, "B", 1.0), (4, None, 1.0))
    assert run_and_collect(make_job) == []
    deliver((7, "A", 1.0), (5, "A", 4.0), (6, "B", 2.0))
    assert fail_and_resume(make_job, after_writes) == [("A", 5, None, 4.5)]
    deliver((8, "A", 1.0), (9, "B", 3.0))
    assert run_and_collect(make_job) == [("A", 5, None, 4.5), ("B", 9, None, 2.0)]
    assert sorted(
        spark.read.parquet(f"{folder}/alerts/*/*").collect()
    ) == run_and_collect(make_job)


def test_out_of_order_batch_fails_alert_job(spark, inbox, folder, deliver):
    job = ThresholdAlerts(read_review_stream(spark, str(inbox)), folder, threshold=2)
    deliver((5, "A", 5.0))
    job.catch_up()
    deliver((4, "A", 1.0), (6, "A", 1.0))
    with pytest.raises(StreamingQueryException, match="review 4 came after review 5"):
        job.catch_up()
    assert job.result().collect() == []


@pytest.mark.parametrize("winners", [False, True])
def test_unchanged_state_partitions_are_not_rewritten(
    spark, inbox, folder, deliver, winners
):
    asins = [f"P{n}" for n in range(40)]
    catalog_df = create_dataframe(
        spark, PRODUCTS, [(n, asin, None, ["Games"]) for n, asin in enumerate(asins)]
    )

    def run_job(num_partitions):
        stream_df = read_review_stream(spark, str(inbox))
        if winners:
            job = LiveCategoryWinners(
                stream_df, folder, catalog_df, ["Games"], 1, num_partitions
            )
        else:
            job = ThresholdAlerts(stream_df, folder, 1, num_partitions)
        rows = run_and_collect(lambda: job)
        latest_state_dir = max(Path(folder, "state").iterdir())
        return len(rows), len(
            {file.parent.name for file in latest_state_dir.rglob("*.parquet")}
        )

    deliver(*((n, asin, 5.0) for n, asin in enumerate(asins[1:])))
    assert run_job(num_partitions=4) == (39, 4)
    deliver((99, asins[0], 5.0))
    assert run_job(num_partitions=7) == (40, 1)


def test_documents_are_appended_to_buckets_exactly_once(spark, inbox, folder):
    # Synthetic export lines, one of which is deliberately truncated.
    batches = ['{"overall": "5", "asin": "A"}\n {"overall": 5', '{"overall": 4.5}']
    for batch_id, text in enumerate(batches):
        (inbox / f"{batch_id}.json").write_text(text)
        job = ReviewBuckets(read_export_stream(spark, str(inbox)), folder)
        job.catch_up()
    job.catch_up()
    assert_same_rows(
        job.result().select("bucket", "file_name", "asin", "line").collect(),
        [
            ("5", "0.json", "A", None),
            ("rejected", "0.json", None, ' {"overall": 5'),
            ("unrated", "1.json", None, None),
        ],
    )


def test_batches_are_ordered_and_preserve_all_rows(spark):
    batches = [
        sorted(row.id for row in df.collect())
        for df in split_into_batches(spark.range(90), "id")
    ]
    assert [len(batch) for batch in batches] == [30, 30, 30]
    assert sum(batches, []) == list(range(90))
