"""Test the batch jobs and their CLI end to end, from files on disk to byte-exact output."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from starlex.analyses.export_profile import field_profile
from starlex.cli import main
from starlex.defaults import CATEGORIES
from starlex.jobs import derived
from starlex.jobs.category_report import run_category_report
from starlex.jobs.ingest import RowCountMismatchError, run_ingest
from starlex.jobs.rating_words import run_rating_words
from starlex.jobs.refresh import ReportInputs, run_refresh
from starlex.jobs.word_count import run_word_count
from starlex.jobs.word_index import WordIndex
from starlex.operators.stop_list import StopList
from starlex.plans.corpus.queries import sorted_vocabulary
from starlex.plans.reports.queries import corpus_top_words
from starlex.plans.review_words.queries import stop_word_hits
from starlex.sinks.line_files import write_numbered_lines
from starlex.sinks.output import VersionedOutput
from starlex.sources.collections import Collection, read_products, read_reviews
from starlex.sources.exports import REVIEW_EXPORT, ExportSchema
from starlex.sources.schemas import BOOK_LINES, REVIEWS
from starlex.sources.text_files import read_numbered_lines
from starlex.sources.views import query_views
from tests.support import (
    assert_same_rows,
    create_dataframe,
    new_session,
    get_physical_plan,
    read_report_text,
    write_tables,
)

MUSIC, FILM, GAMES, TOYS = CATEGORIES

# ASIN, five-star count, four-star count, title, categories. H is omitted from the products table.
PRODUCTS = [
    ("A", 97, 3, None, [MUSIC]),
    ("B", 122, 0, "Title B", [FILM, FILM]),
    ("C", 104, 0, None, ["Drama", FILM]),
    ("D", 214, 14, None, [GAMES]),
    ("E", 107, 7, "Title E", ["Books"]),
    ("F", 100, 10, 'Pöts &amp; Pans 12"', [TOYS]),
    ("G", 99, 0, "Title G", [MUSIC]),
    ("H", 150, 0, None, None),
    ("I", 0, 100, "Title I", [MUSIC, FILM]),
    ("J", 50, 50, "Title J", None),
    ("K", 0, 0, "Title K", [GAMES]),
]


@pytest.fixture
def inputs(tmp_path):
    ratings = [(p[0], stars) for p in PRODUCTS for stars in [5.0] * p[1] + [4.0] * p[2]]
    data_dir = write_tables(
        tmp_path / "tables",
        reviews=[
            (i, *rating, "the Best" if i % 2 else "ok")
            for i, rating in enumerate(ratings)
        ],
        products=[(i, p[0], p[3], p[4]) for i, p in enumerate(PRODUCTS) if p[0] != "H"],
    )
    (tmp_path / "books" / "more").mkdir(parents=True)
    (tmp_path / "books" / "one.txt").write_bytes(b"The cat\r\ndog\rcat\n\nant")
    (tmp_path / "books" / "more" / "two.txt").write_bytes(b"Dog, yourselves, CAT\n")
    # Synthetic Latin-1 text that is not valid UTF-8.
    (tmp_path / "dialogue.gz").write_bytes(gzip.compress(b"caf\xe9 na\xefve ok\n"))
    (tmp_path / "stop.txt").write_bytes(b"the\n\nyourselves\r\r\n")
    return ReportInputs(
        books=str(tmp_path / "books"),
        dialogue=str(tmp_path / "dialogue.gz"),
        stop_file=str(tmp_path / "stop.txt"),
        reviews=Collection(f"{data_dir}/reviews.parquet"),
        products=Collection(f"{data_dir}/products.parquet"),
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_word_count_writes_report_and_replaces_it_on_rerun(spark, inputs, output):
    first_report = run_word_count(spark, inputs.books, inputs.stop_file, output)
    assert read_report_text(first_report.path) == "cat\t3\ndog\t2\nant\t1\n"
    assert (first_report.files, first_report.lines) == (1, 3)
    run_word_count(spark, inputs.dialogue, inputs.stop_file, output, k=2)
    assert (
        read_report_text(VersionedOutput(spark, output).path()) == "caf\t1\nnave\t1\n"
    )


def test_category_report(either_spark, inputs, output):
    report = run_category_report(either_spark, inputs.reviews, inputs.products, output)
    assert read_report_text(report.path) == (
        "CDs & Vinyl\tNone\t100\t4.97\n"
        "Movies & TV\tTitle B\t122\t5.0\n"
        "Movies & TV\tNone\t104\t5.0\n"
        "Video Games\tNone\t228\t4.93859649123\n"
        'Toys & Games\tPöts &amp; Pans 12"\t110\t4.90909090909\n'
    )
    assert (report.files, report.lines) == (1, 5)


def test_legacy_report_includes_cross_category_ties_and_swaps_two_labels(
    spark, inputs, output
):
    report = run_category_report(
        spark, inputs.reviews, inputs.products, output, legacy=True
    )
    assert read_report_text(report.path).splitlines()[3:] == [
        "Toys & Games\tNone\t228\t4.93859649123",
        "Toys & Games\tTitle E\t114\t4.93859649123",
        'Video Games\tPöts &amp; Pans 12"\t110\t4.90909090909',
    ]


def test_category_report_writes_empty_file_when_no_product_qualifies(
    spark, inputs, output
):
    report = run_category_report(
        spark, inputs.reviews, inputs.products, output, min_reviews=1000
    )
    assert (report.files, report.lines, read_report_text(report.path)) == (1, 0, "")


def test_rating_words_writes_file_per_rating_even_when_empty(
    spark, inputs, output, tmp_path
):
    # A synthetic export with one malformed line.
    documents = [
        {"overall": 5, "reviewText": "b a B"},
        {"overall": "2.0", "reviewText": "the c"},
    ]
    (tmp_path / "export.json").write_text(
        "\n".join([*map(json.dumps, documents), '{"overall": 1'])
    )
    source = Collection(str(tmp_path / "export.json"), "json")
    report = run_rating_words(spark, source, inputs.stop_file, output)
    texts = [
        read_report_text(f"{report.path}/rating={rating}") for rating in range(1, 6)
    ]
    assert texts == ["", "c\t1\n", "", "", "b\t2\na\t1\n"]
    assert (report.files, report.lines) == (5, 3)


def test_connector_receives_declared_schema_and_options(spark, inputs, output):
    class Reader(DataSourceReader):
        def __init__(self, row):
            self.row = row

        def read(self, partition):
            yield self.row

    class StandInStore(DataSource):
        def reader(self, schema):
            document = {
                "asin": "A",
                "overall": 3.0,
                "reviewText": self.options["collection"],
            }
            return Reader(tuple(document[name] for name in schema.names))

    spark.dataSource.register(StandInStore)
    source = Collection(format="StandInStore", options={"collection": "opinions"})
    report = run_rating_words(spark, source, inputs.stop_file, output)
    assert read_report_text(f"{report.path}/rating=3") == "opinions\t1\n"


def test_loosely_typed_connector_documents_are_normalised(spark):
    class Reader(DataSourceReader):
        def read(self, partition):
            yield "A", "4.0", 17, [[MUSIC, None], None, [FILM]]
            yield "B", "four", None, None

    class LooseStore(DataSource):
        def schema(self):
            return "asin string, overall string, title int, categories array<array<string>>"

        def reader(self, schema):
            return Reader()

    spark.dataSource.register(LooseStore)
    source = Collection(format="LooseStore")
    assert read_reviews(spark, source).collect() == [
        ("A", 4.0, None),
        ("B", None, None),
    ]
    products_df = read_products(spark, source).drop("meta_id")
    assert products_df.collect() == [("A", None, [MUSIC, FILM]), ("B", None, None)]


def test_report_file_names_are_stable_across_failures_and_reruns(
    spark, inputs, output, tmp_path
):
    def run_report_files(*exports):
        sources = [
            inputs.reviews.path,
            *(f"format=json,path={tmp_path / name}" for name in exports),
        ]
        options = [f"--reviews={source}" for source in sources]
        main(
            [
                "report-files",
                inputs.stop_file,
                output,
                "--products",
                inputs.products.path,
                *options,
            ]
        )

    def read_output_files():
        return {file.name: file.read_text() for file in Path(output).glob("[!.]*")}

    run_report_files()
    initial_files = read_output_files()
    assert sorted(initial_files) == [
        "output.txt",
        *(f"output{n}.txt" for n in range(1, 6)),
    ]
    assert initial_files["output1.txt"] == ""
    assert initial_files["output.txt"].startswith(f"{MUSIC}\tNone\t100\t4.97\n")

    # Write invalid gzip data so that this run fails.
    (tmp_path / "broken.gz").write_text("broken")
    with pytest.raises(Exception, match="broken.gz"):
        run_report_files("broken.gz")
    assert read_output_files() == initial_files

    (tmp_path / "more.json").write_text(
        '{"asin": "G", "overall": "5"}\n{"overall": 1, "reviewText": "Bad"}'
    )
    run_report_files("more.json")
    assert (
        read_output_files().keys() == initial_files.keys()
        and read_output_files()["output1.txt"] == "bad\t1\n"
    )
    assert read_output_files()["output.txt"].startswith(f"{MUSIC}\tTitle G\t100\t5.0\n")


def test_category_report_checkpoints_twice(spark, inputs, output, monkeypatch):
    df_class = type(spark.range(0))
    checkpoint_calls = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint_calls.append(df) or original_checkpoint(df),
    )
    run_category_report(spark, inputs.reviews, inputs.products, output)
    assert len(checkpoint_calls) == 2


def test_stop_word_entry_preserves_leading_byte_order_mark(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stop_lines=[("\ufeffthe",)], book_lines=[("f", 1, "the")]
    )
    assert stop_word_hits(spark, data_dir).collect() == [("\ufeffthe", 1, 0, 0)]
    assert corpus_top_words(spark, data_dir).first().word == "the"
    assert sorted_vocabulary(spark, data_dir).first().word == "the"


def test_sql_view_exposes_review_text_under_source_field_name(spark):
    reviews_df = create_dataframe(spark, REVIEWS, [(1, "A", 5.0, "good")])
    result_df = query_views(
        reviews_df, spark.range(1), "SELECT reviewText, overall FROM items"
    )
    assert result_df.collect() == [("good", 5.0)]


def test_search_uses_stored_index(spark, inputs, output, capsys):
    main(["index-reviews", inputs.reviews.path, inputs.stop_file, output])
    main(["search", output, "The best!", "--top", "2"])
    lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert [line[:5] for line in lines[3:5]] == ["|1|1|", "|2|3|"]


def test_field_profile_includes_nested_fields(spark):
    # Synthetic export lines. The last four are deliberately not valid JSON objects.
    lines = ['{"a": [[1, 2.5], "3"], "\\u0062": {"c": null}}', '{"b.c": true}']
    lines += ["{", "[]", "", '{"a": NaN}']
    assert_same_rows(
        field_profile(create_dataframe(spark, "line string", zip(lines))).collect(),
        [
            ("$", "object", 2, 2),
            ("$", "rejected", 4, 4),
            ("$.a", "list", 1, 1),
            ("$.a[]", "list", 1, 1),
            ("$.a[]", "string", 1, 1),
            ("$.a[][]", "number", 2, 1),
            ("$.b", "object", 1, 1),
            ("$.b.c", "null", 1, 1),
            ("$.b.c", "boolean", 1, 1),
        ],
    )


def test_refresh_retry_runs_only_incomplete_reports(spark, inputs, output):
    def get_versions():
        names = ("books", "dialogue", "ratings", "categories")
        return [
            getattr(VersionedOutput(spark, f"{output}/{n}").current(), "number", None)
            for n in names
        ]

    # Truncate the archive so that the first attempt fails.
    archive = Path(inputs.dialogue).read_bytes()
    Path(inputs.dialogue).write_bytes(archive[:15])
    with pytest.raises(Exception, match="dialogue.gz"):
        run_refresh(spark, inputs, output, "monday")
    assert get_versions() == [1, None, 1, 1]

    Path(inputs.dialogue).write_bytes(archive)
    metrics = run_refresh(spark, inputs, output, "monday").collect()
    assert get_versions() == [1, 1, 1, 1]
    assert sorted(metrics) == [
        ("books", 3, 6),
        ("categories", 5, 664),
        ("dialogue", 3, 3),
        ("rating_1", 0, 0),
        ("rating_2", 0, 0),
        ("rating_3", 0, 0),
        ("rating_4", 2, 184),
        ("rating_5", 2, 1043),
    ]
    run_refresh(spark, inputs, output, "tuesday")
    assert get_versions() == [2, 2, 2, 2]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(1, 3001)]
    (tmp_path / "plain 1+%.json").write_text("\n".join(lines) + "\n")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"\nsecond\r\n"))
    session = new_session(spark, {"spark.sql.files.maxPartitionBytes": "3000"})
    expected = [("plain 1+%.json", i, line) for i, line in enumerate(lines, 1)]
    expected += [("packed.json.gz", 1, ""), ("packed.json.gz", 2, "second\r")]
    assert_same_rows(read_numbered_lines(session, str(tmp_path)).collect(), expected)


def test_numbered_lines_round_trip_through_part_files(spark, output):
    rows = [
        ("a/b c+d%.json" * 30, n, f"\ufefftext {n}") for n in range(1, 100) if n != 42
    ]
    write_numbered_lines(
        create_dataframe(spark, BOOK_LINES, rows),
        "line_text",
        output,
        lines_per_part=30,
    )
    assert len(list(Path(output).glob("*/first_line=*"))) == 5
    assert_same_rows(read_numbered_lines(spark, output).collect(), rows)


def test_ingest_quarantines_malformed_lines_unchanged(spark, tmp_path, output):
    # A synthetic export with deliberately malformed lines.
    (tmp_path / "day.json").write_text(
        '{"_id": 1, "asin": "A", "overall": 4}\n\n {"asin": "B\t\n'
    )
    result = run_ingest(spark, str(tmp_path / "day.json"), REVIEW_EXPORT, output)
    assert (result.accepted, result.rejected) == (1, 2)
    accepted_df = spark.read.parquet(f"{result.path}/status=ok").select(
        *REVIEW_EXPORT.columns
    )
    assert accepted_df.collect() == [("A", 4.0, None)]
    malformed_rows = [("day.json", 2, ""), ("day.json", 3, ' {"asin": "B\t')]
    assert sorted(result.quarantine().collect()) == malformed_rows


def test_ingest_does_not_publish_on_row_count_mismatch(spark, tmp_path, output):
    class LossySchema(ExportSchema):
        def parse(self, lines):
            return super().parse(lines.filter("line_no > 1"))

    (tmp_path / "day.json").write_text("{}\n{}\n")
    with pytest.raises(RowCountMismatchError):
        run_ingest(
            spark, str(tmp_path / "day.json"), LossySchema(REVIEW_EXPORT.fields), output
        )
    assert VersionedOutput(spark, output).current() is None


def test_word_lookup_uses_partition_pruning_and_predicate_pushdown(spark, output):
    rows = [("f", n, "cat the cat" if n % 3 == 0 else "dog cow") for n in range(1, 21)]
    index = WordIndex(spark, output)
    index.build(
        create_dataframe(spark, BOOK_LINES, rows),
        StopList.of(spark, ["the"]),
        lines_per_block=4,
    )
    hits_df = index.find("cat")
    assert sorted(hits_df.collect()) == [("f", n) for n in range(3, 21, 3)]
    assert "EqualTo(word,cat)" in get_physical_plan(hits_df)
    assert "PartitionFilters: [isnotnull(initial" in get_physical_plan(hits_df)
    assert index.per_file().filter("word = 'cat'").first() == (
        "cat",
        "f",
        12,
        [*range(3, 21, 3)],
    )


def test_rating_partition_can_be_read_independently(spark, output):
    rows = [(1, "A", 5.0, "a\tb\n"), (2, None, 1.0, ""), (3, "A", 4.5, "")]
    derived.write_rating_partitions(create_dataframe(spark, REVIEWS, rows), output)
    path = Path(VersionedOutput(spark, output).path())
    assert sorted(partition.name for partition in path.glob("rating=*")) == [
        "rating=1",
        "rating=5",
    ]
    assert spark.read.parquet(f"{path}/rating=5").collect() == [(1, "A", "a\tb\n")]


def test_extended_stop_file_contains_existing_and_new_entries(spark, output):
    reviews_df = create_dataframe(
        spark, REVIEWS, [(1, "A", 5.0, "so good the"), (2, "A", 1.0, "so bad the")]
    )
    derived.write_extended_stop_file(
        reviews_df, StopList.of(spark, ["the\r", "the", "It's"]), output
    )
    assert read_report_text(VersionedOutput(spark, output).path()) == "It's\nso\nthe\n"


def test_query_views_replaces_existing_views(spark):
    statement = "SELECT (SELECT count(*) FROM items), (SELECT count(*) FROM metadata WHERE id > :n)"
    assert query_views(spark.range(1), spark.range(2), statement, {"n": 0}).first() == (
        1,
        1,
    )
    assert query_views(spark.range(3), spark.range(9), statement, {"n": 0}).first() == (
        3,
        8,
    )


def test_cli_commands_print_output_summaries(spark, inputs, output, capsys):
    reviews_path = inputs.reviews.path
    products_spec = f"format=parquet,path={inputs.products.path}"

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out.strip()

    stop_file = run_cli("english-stop-file", f"{output}/stop")
    assert run_cli(
        "word-count", inputs.books, stop_file, output, "--top", "1"
    ).startswith("1 lines in 1")
    assert read_report_text(run_cli("current", output)) == "cat\t3\n"
    assert run_cli("rating-words", reviews_path, stop_file, output).startswith(
        "4 lines in 5 files"
    )
    run_cli(
        "category-report", reviews_path, products_spec, output, "--category", "Books"
    )
    assert (
        read_report_text(run_cli("current", output))
        == "Books\tTitle E\t114\t4.93859649123\n"
    )
    assert "1227" in run_cli(
        "sql", reviews_path, products_spec, "SELECT count(*) FROM items"
    )
    table_path = run_cli(
        "query", "review_counts", str(Path(reviews_path).parent), "--output", output
    )
    assert spark.read.parquet(table_path).count() == 10
    assert "review_counts: Every product's" in run_cli("queries")


@pytest.mark.parametrize("stop_file", [[], ["no-such-file"]])
def test_missing_input_exits_with_usage_error(spark, inputs, output, capsys, stop_file):
    with pytest.raises(SystemExit) as exc_info:
        main(["word-count", inputs.books, *stop_file, output])
    assert exc_info.value.code == 2
    assert "usage: starlex word-count" in capsys.readouterr().err
    assert not Path(output).exists()
