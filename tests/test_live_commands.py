"""Test the CLI commands for the review store and the streaming jobs."""

import shutil

import pytest

from starlex.cli import main
from starlex.incremental.review_store import ReviewStore
from starlex.plans.live import queries
from starlex.sinks.output import VersionedOutput
from tests.awkward import STOP_WORD_ENTRIES
from tests.support import assert_same_tables, run_duckdb_query


@pytest.fixture
def paths(tmp_path, awkward_dir):
    (tmp_path / "stop.txt").write_bytes("\n".join(STOP_WORD_ENTRIES).encode())
    for input_dir in ("reviews", "lines"):
        (tmp_path / input_dir).mkdir()
    shutil.copy(f"{awkward_dir}/reviews.parquet", tmp_path / "reviews")
    (tmp_path / "lines" / "first").write_text(
        '{"overall": 4.5, "reviewText": " so lovely "}'
    )
    return {
        "products": f"{awkward_dir}/products.parquet",
        "changes": f"{awkward_dir}/review_changes.parquet",
        **{
            name: str(tmp_path / name)
            for name in ("stop.txt", "reviews", "lines", "out")
        },
    }


def test_store_commands_load_upsert_and_compact(spark, awkward_dir, paths, capsys):
    store_args = [paths["out"], "--stop-file", paths["stop.txt"]]
    main(["store-load", paths["reviews"], *store_args])
    main(["store-apply", paths["changes"], *store_args])
    main(["store-compact", *store_args])
    main(["store-apply", paths["changes"], *store_args])
    assert capsys.readouterr().out.endswith("\n0 reviews changed\n")
    actual = ReviewStore(spark, paths["out"]).reviews().toArrow()
    assert_same_tables(actual, run_duckdb_query(queries.reviews_upsert, awkward_dir))


@pytest.mark.parametrize(
    "command, extra, query",
    [
        ("follow-rating-words", "stop.txt", queries.stream_top_words_per_rating),
        ("follow-winners", "products", queries.stream_category_winners),
    ],
)
def test_single_micro_batch_matches_multi_batch_result(
    spark, awkward_dir, paths, command, extra, query
):
    main([command, paths["reviews"], paths[extra], paths["out"]])
    actual = VersionedOutput(spark, f"{paths['out']}/result").read_table().toArrow()
    assert_same_tables(actual, run_duckdb_query(query, awkward_dir))


@pytest.mark.parametrize(
    "command, inputs, shown",
    [
        ("follow-corpus", ["lines", "stop.txt"], "lovely"),
        ("follow-export", ["lines"], "unrated"),
        ("follow-weeks", ["reviews", "products"], "Games"),
        ("follow-alerts", ["reviews"], "UNLISTED"),
    ],
)
def test_streaming_commands_print_result_after_processing_backlog(
    spark, paths, capsys, command, inputs, shown
):
    main([command, *(paths[name] for name in inputs), paths["out"]])
    assert shown in capsys.readouterr().out
