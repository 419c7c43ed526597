"""Run the incremental and streaming jobs by replaying a data folder's tables in batches."""

from pyspark.sql import DataFrame, SparkSession

from starlex.defaults import CORPUS_TOP_WORDS, RATING_TOP_WORDS
from starlex.incremental import summaries
from starlex.incremental.review_store import ReviewStore
from starlex.operators.ratings import with_rating
from starlex.scratch import create_scratch_folder
from starlex.sources.tables import Tables
from starlex.streaming.category_winners import LiveCategoryWinners
from starlex.streaming.job import (
    read_corpus_stream,
    read_export_stream,
    read_review_stream,
)
from starlex.streaming.replay import split_into_batches, replay_lines, replay_reviews
from starlex.streaming.review_buckets import ReviewBuckets, compute_bucket_stats
from starlex.streaming.threshold_alerts import ThresholdAlerts
from starlex.streaming.top_words import LiveTopWords
from starlex.streaming.weekly_ratings import WeeklyRatings


def _load_and_apply_changes(
    store: ReviewStore, reviews: DataFrame, changes: DataFrame
) -> ReviewStore:
    store.load(reviews)
    for batch in split_into_batches(changes, "change_id"):
        store.apply(batch)
    return store


def _summary_after_changes(
    aggregate: summaries.CountAggregate, reviews: DataFrame, changes: DataFrame
) -> DataFrame:
    spark = reviews.sparkSession
    store = ReviewStore(
        spark, create_scratch_folder(spark, "store"), [aggregate], aggregate.fields
    )
    return _load_and_apply_changes(store, reviews, changes).summary(aggregate)


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    return create_scratch_folder(spark, "inbox"), create_scratch_folder(spark, "stream")


def reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes and return the stored reviews."""
    tables = Tables(spark, data_dir)
    store = ReviewStore(spark, create_scratch_folder(spark, "store"))
    return _load_and_apply_changes(
        store, tables.reviews(), tables.review_changes()
    ).reviews()


def product_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute product review counts and means before and after the change feed."""
    tables = Tables(spark, data_dir)
    counts = _summary_after_changes(
        summaries.product_ratings(), tables.reviews(), tables.review_changes()
    )
    return summaries.product_stats_change(counts)


def rating_word_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update top words per rating from the change feed, retracting counts for replaced reviews."""
    tables = Tables(spark, data_dir)
    aggregate = summaries.rating_words(tables.stop_list())
    counts = _summary_after_changes(
        aggregate, tables.review_texts(), tables.review_changes()
    )
    return summaries.current_top_words(counts)


def stream_corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prose corpus's top words from a stream of text files."""
    tables = Tables(spark, data_dir)
    input_dir, job_dir = _create_stream_folders(spark)
    lines = read_corpus_stream(spark, input_dir)
    job = LiveTopWords(lines, job_dir, "value", tables.stop_list(), CORPUS_TOP_WORDS)
    replay_lines(tables.book_lines(), "line_text", input_dir, job)
    return job.result()


def stream_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition a stream of review documents by rating and return the partition sizes."""
    input_dir, job_dir = _create_stream_folders(spark)
    job = ReviewBuckets(read_export_stream(spark, input_dir), job_dir)
    replay_lines(Tables(spark, data_dir).review_dump(), "doc", input_dir, job)
    return compute_bucket_stats(job.result())


def stream_top_words_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top words per rating from a stream of reviews."""
    tables = Tables(spark, data_dir)
    input_dir, job_dir = _create_stream_folders(spark)
    rated_reviews = with_rating(read_review_stream(spark, input_dir))
    job = LiveTopWords(
        rated_reviews,
        job_dir,
        "review_text",
        tables.stop_list(),
        RATING_TOP_WORDS,
        by=["rating"],
    )
    replay_reviews(tables.review_texts(), input_dir, job)
    return job.result()


def stream_category_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-rated products per category from a stream of reviews."""
    tables = Tables(spark, data_dir)
    input_dir, job_dir = _create_stream_folders(spark)
    job = LiveCategoryWinners(
        read_review_stream(spark, input_dir), job_dir, tables.products()
    )
    replay_reviews(tables.reviews().drop("review_text"), input_dir, job)
    return job.result()


def stream_weekly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly volume and mean rating per category, counting late reviews separately."""
    tables = Tables(spark, data_dir)
    input_dir, job_dir = _create_stream_folders(spark)
    job = WeeklyRatings(
        read_review_stream(spark, input_dir), job_dir, tables.products()
    )
    replay_reviews(tables.reviews().drop("review_text"), input_dir, job)
    return job.result()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per product when it reaches the 100 reviews required for the report."""
    input_dir, job_dir = _create_stream_folders(spark)
    job = ThresholdAlerts(read_review_stream(spark, input_dir), job_dir)
    replay_reviews(
        Tables(spark, data_dir).reviews().drop("review_text"), input_dir, job
    )
    return job.result()
