"""Commands that run a batch job or a query."""

from argparse import Namespace

from pyspark.sql import DataFrame

from starlex import defaults
from starlex.cli.arguments import Commands, collection
from starlex.jobs.category_report import run_category_report
from starlex.jobs.ingest import run_ingest
from starlex.jobs.rating_words import run_rating_words
from starlex.jobs.refresh import ReportInputs, run_refresh
from starlex.jobs.report_files import run_report_files
from starlex.jobs.review_search import SearchIndex
from starlex.jobs.word_count import run_word_count
from starlex.operators.stop_list import StopList
from starlex.plans.directory import all_queries
from starlex.session import build_session
from starlex.sinks.line_files import write_lines
from starlex.sinks.output import VersionedOutput
from starlex.sources.collections import read_products, read_reviews
from starlex.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT
from starlex.sources.text_files import read_stop_file
from starlex.sources.views import query_views

_EXPORTS = {"reviews": REVIEW_EXPORT, "products": PRODUCT_EXPORT}


def _word_count(args: Namespace) -> None:
    """Report the most frequent words in plain or compressed text files."""
    print(
        run_word_count(
            build_session(), args.corpus, args.stop_file, args.output, args.top
        )
    )


def _rating_words(args: Namespace) -> None:
    """Report the most frequent review words for each star rating."""
    print(
        run_rating_words(
            build_session(), args.reviews, args.stop_file, args.output, args.top
        )
    )


def _category_report(args: Namespace) -> None:
    """Report the top-rated products in each category."""
    report = run_category_report(
        build_session(),
        args.reviews,
        args.products,
        args.output,
        args.category or defaults.CATEGORIES,
        args.min_reviews,
        args.legacy,
    )
    print(report)


def _refresh(args: Namespace) -> None:
    """Write all eight reports; reuse the run ID to resume an interrupted run."""
    inputs = ReportInputs(
        args.books, args.dialogue, args.stop_file, args.reviews, args.products
    )
    run_refresh(build_session(), inputs, args.output, args.run_id).orderBy(
        "report"
    ).show()


def _report_files(args: Namespace) -> None:
    """Write category and rating reports for the given collections to six files with fixed names."""
    spark = build_session()
    print(
        run_report_files(
            spark, args.reviews, args.products, args.stop_file, args.output
        )
    )


def _index_reviews(args: Namespace) -> None:
    """Build the search index for a table of reviews."""
    spark = build_session()
    reviews = read_reviews(spark, args.reviews)
    stop_list = read_stop_file(spark, args.stop_file)
    SearchIndex(spark, args.index).build(reviews, stop_list)


def _search(args: Namespace) -> None:
    """Print the reviews that best match a search query."""
    spark = build_session()
    queries = spark.sql("SELECT :text AS search", {"text": args.text})
    results = SearchIndex(spark, args.index).search(
        queries, "search", "search", args.top
    )
    results.drop("search").orderBy("pos").show(args.top)


def _ingest(args: Namespace) -> None:
    """Ingest a JSON Lines export into a typed table, quarantining malformed records."""
    print(run_ingest(build_session(), args.export, _EXPORTS[args.kind], args.output))


def _sql(args: Namespace) -> None:
    """Run a SQL statement against the items (reviews) and metadata (products) views."""
    spark = build_session()
    reviews = read_reviews(spark, args.reviews)
    products = read_products(spark, args.products)
    _show_or_write(query_views(reviews, products, args.statement), args.output)


def _query(args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    _show_or_write(
        all_queries()[args.name](build_session(), args.data_dir), args.output
    )


def _queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _english_stop_file(args: Namespace) -> None:
    """Write the standard English stop word file."""
    spark = build_session()
    with VersionedOutput(spark, args.output).publishing() as path:
        print(write_lines(StopList.english(spark).entries, "entry", path))


def _current(args: Namespace) -> None:
    """Print the path to the current version of an output directory."""
    print(VersionedOutput(build_session(), args.output).path())


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=60)
    else:
        destination = VersionedOutput(result.sparkSession, output)
        destination.write_table(result)
        print(destination.path())


def add_commands(commands: Commands) -> None:
    add = commands.add

    command = add("word-count", _word_count, "corpus", "stop_file", "output")
    command.add_argument("--top", type=int, default=defaults.CORPUS_TOP_WORDS)

    command = add("rating-words", _rating_words, "reviews", "stop_file", "output")
    command.add_argument("--top", type=int, default=defaults.RATING_TOP_WORDS)

    command = add("category-report", _category_report, "reviews", "products", "output")
    command.add_argument(
        "--category", action="append", help="may be given several times"
    )
    command.add_argument("--min-reviews", type=int, default=defaults.MIN_REVIEWS)
    command.add_argument(
        "--legacy", action="store_true", help="reproduce old reports' quirks"
    )

    inputs = ("books", "dialogue", "stop_file", "reviews", "products")
    add("refresh", _refresh, *inputs, "output").add_argument("--run-id", required=True)

    command = add("report-files", _report_files, "stop_file", "output")
    for option in ("--reviews", "--products"):
        command.add_argument(option, type=collection, action="append", required=True)

    add("index-reviews", _index_reviews, "reviews", "stop_file", "index")
    add("search", _search, "index", "text").add_argument("--top", type=int, default=10)

    command = add("ingest", _ingest, "export", "output")
    command.add_argument("--kind", choices=_EXPORTS, required=True)

    output_help = "store the whole result here instead of printing its first rows"
    add("sql", _sql, "reviews", "products", "statement").add_argument(
        "--output", help=output_help
    )

    command = add("query", _query)
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("data_dir")
    command.add_argument("--output", help=output_help)

    add("queries", _queries)
    add("english-stop-file", _english_stop_file, "output")
    add("current", _current, "output")
