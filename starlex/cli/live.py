"""Commands that incrementally update results from a change feed or a file stream."""

from argparse import Namespace

from starlex.cli.arguments import Commands
from starlex.defaults import CORPUS_TOP_WORDS, RATING_TOP_WORDS
from starlex.incremental import summaries
from starlex.incremental.review_store import ReviewStore
from starlex.operators.ratings import with_rating
from starlex.session import build_session
from starlex.sources import schemas
from starlex.sources.collections import read_products
from starlex.sources.text_files import read_stop_file
from starlex.streaming.category_winners import LiveCategoryWinners
from starlex.streaming.job import (
    StreamJob,
    read_corpus_stream,
    read_export_stream,
    read_review_stream,
)
from starlex.streaming.review_buckets import ReviewBuckets
from starlex.streaming.threshold_alerts import ThresholdAlerts
from starlex.streaming.top_words import LiveTopWords
from starlex.streaming.weekly_ratings import WeeklyRatings


def _open_store(args: Namespace) -> ReviewStore:
    spark = build_session()
    aggregates = [summaries.product_ratings()]
    if args.stop_file:
        aggregates.append(summaries.rating_words(read_stop_file(spark, args.stop_file)))
    return ReviewStore(spark, args.store, aggregates)


def _store_load(args: Namespace) -> None:
    """Initialize a review store and its product statistics from a table of reviews."""
    _open_store(args).load(args.reviews.load(build_session(), schemas.REVIEWS))


def _store_apply(args: Namespace) -> None:
    """Merge a table of changes into a review store."""
    num_changed = _open_store(args).apply(
        args.changes.load(build_session(), schemas.REVIEW_CHANGES)
    )
    print(f"{num_changed} reviews changed")


def _store_compact(args: Namespace) -> None:
    """Compact a review store's accumulated changes into its base."""
    _open_store(args).compact()


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
        job.result().show(truncate=60)


def _follow_corpus(args: Namespace) -> None:
    """Update the most frequent words as text files arrive."""
    spark = build_session()
    lines = read_corpus_stream(spark, args.inbox)
    stop_list = read_stop_file(spark, args.stop_file)
    _run_streaming_job(
        LiveTopWords(lines, args.folder, "value", stop_list, CORPUS_TOP_WORDS), args
    )


def _follow_rating_words(args: Namespace) -> None:
    """Update the most frequent words per star rating as reviews arrive."""
    spark = build_session()
    rated = with_rating(read_review_stream(spark, args.inbox))
    stop_list = read_stop_file(spark, args.stop_file)
    job = LiveTopWords(
        rated, args.folder, "review_text", stop_list, RATING_TOP_WORDS, ["rating"]
    )
    _run_streaming_job(job, args)


def _follow_winners(args: Namespace) -> None:
    """Update the top-rated products per category as reviews arrive."""
    spark = build_session()
    reviews = read_review_stream(spark, args.inbox)
    products = read_products(spark, args.products)
    _run_streaming_job(LiveCategoryWinners(reviews, args.folder, products), args)


def _follow_weeks(args: Namespace) -> None:
    """Update the weekly review count and mean rating per category as reviews arrive."""
    spark = build_session()
    reviews = read_review_stream(spark, args.inbox)
    products = read_products(spark, args.products)
    _run_streaming_job(WeeklyRatings(reviews, args.folder, products), args)


def _follow_alerts(args: Namespace) -> None:
    """Emit an alert when a product reaches 100 reviews."""
    _run_streaming_job(
        ThresholdAlerts(read_review_stream(build_session(), args.inbox), args.folder),
        args,
    )


def _follow_export(args: Namespace) -> None:
    """Route records from incoming JSON Lines files into rating buckets."""
    _run_streaming_job(
        ReviewBuckets(read_export_stream(build_session(), args.inbox), args.folder),
        args,
    )


def add_commands(commands: Commands) -> None:
    for command in (
        commands.add("store-load", _store_load, "reviews", "store"),
        commands.add("store-apply", _store_apply, "changes", "store"),
        commands.add("store-compact", _store_compact, "store"),
    ):
        command.add_argument(
            "--stop-file", help="also maintain word counts; give it every time"
        )

    for command in (
        commands.add("follow-corpus", _follow_corpus, "inbox", "stop_file", "folder"),
        commands.add(
            "follow-rating-words", _follow_rating_words, "inbox", "stop_file", "folder"
        ),
        commands.add("follow-winners", _follow_winners, "inbox", "products", "folder"),
        commands.add("follow-weeks", _follow_weeks, "inbox", "products", "folder"),
        commands.add("follow-alerts", _follow_alerts, "inbox", "folder"),
        commands.add("follow-export", _follow_export, "inbox", "folder"),
    ):
        command.add_argument(
            "--every", help="keep running at an interval such as '5 minutes'"
        )
