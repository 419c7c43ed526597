"""Test physical plan properties that cannot be verified from query results."""

import gzip

import pytest

from starlex.analyses.rating_words import counts_by_rating
from starlex.operators.catalog import candidates
from starlex.operators.joins import materialize_and_measure
from starlex.operators.parallelism import ensure_parallelism
from starlex.operators.ratings import products_with_min_reviews
from starlex.operators.words import count_words, top_words
from starlex.scratch import materialize
from starlex.session import ARCHIVE_BYTES
from starlex.sources.collections import Collection, read_reviews
from starlex.sources.tables import Tables
from starlex.sources.text_files import read_corpus
from tests.support import new_session, get_physical_plan


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_word_count_uses_one_scan_one_shuffle_and_take_ordered(tables):
    counts_df = count_words(tables.reviews(), "review_text", tables.stop_list())
    plan = get_physical_plan(top_words(counts_df, 2000))
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == plan.count("regexp_replace")
        == 1
    )
    assert "ReadSchema: struct<review_text:string>" in plan
    assert "TakeOrderedAndProject(limit=2000" in plan
    assert "Python" not in plan


def test_stop_words_are_filtered_before_shuffle(tables):
    plan = get_physical_plan(
        count_words(tables.reviews(), "review_text", tables.stop_list())
    )
    assert plan.index("Exchange") < plan.index("partial_count") < plan.index("unused")


def test_top_words_by_rating_uses_one_scan_and_partial_group_limit(tables):
    counts_df = counts_by_rating(tables.reviews(), tables.stop_list())
    plan = get_physical_plan(top_words(counts_df, 500, ["rating"]))
    assert plan.count("FileScan") == plan.count("regexp_replace") == 1
    assert plan.count("Exchange") == 2
    assert "PushedFilters: [In(overall" in plan
    assert "row_number(), 500, Partial" in plan


def test_top_words_uses_salting_for_large_k(tables):
    counts_df = counts_by_rating(tables.reviews(), tables.stop_list())
    assert "xxhash64" in get_physical_plan(top_words(counts_df, 2000, ["rating"]))


def test_product_statistics_prune_text_column(tables):
    plan = get_physical_plan(products_with_min_reviews(tables.reviews()))
    assert "ReadSchema: struct<asin:string,overall:double>" in plan
    assert plan.count("Exchange") == 1


def test_table_is_broadcast_only_within_size_threshold(spark, big_spark, awkward_dir):
    for session, expected in ((spark, True), (big_spark, False)):
        tables = Tables(session, awkward_dir)
        assert (
            "Broadcast"
            in get_physical_plan(candidates(tables.reviews(), tables.products()))
        ) is expected


def test_checkpoint_is_measured_without_rematerializing(spark):
    checkpoint_df = materialize(spark.range(9))
    filtered_df = checkpoint_df.filter("id > 3").toDF("key")
    random_df = checkpoint_df.selectExpr("rand() AS key")
    assert (
        materialize_and_measure(filtered_df).rows is filtered_df
        and materialize_and_measure(random_df).rows is not random_df
    )


def test_input_with_enough_partitions_is_not_shuffled(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(999, numPartitions=parallelism))
    )


def test_json_export_is_not_reparsed_per_field(spark, tmp_path):
    (tmp_path / "export.json").write_text("{}")
    reviews_df = read_reviews(spark, Collection(str(tmp_path), "json")).filter(
        "overall > 1"
    )
    assert get_physical_plan(reviews_df).count("from_json(StructField(asin") == 1


def test_only_large_archives_are_repartitioned(spark, tmp_path):
    numbers = [str(i) for i in range(5000)]
    (tmp_path / "huge.gz").write_bytes(gzip.compress("\n".join(numbers).encode()))
    (tmp_path / "small.gz").write_bytes(gzip.compress(b"small\n" * 50))
    (tmp_path / "plain.txt").write_text("plain\n" * 500)
    lines_df = read_corpus(
        new_session(spark, {ARCHIVE_BYTES.key: "1000"}), str(tmp_path)
    )
    rows = lines_df.selectExpr("value", "spark_partition_id()").collect()
    assert sorted(line for line, _ in rows) == sorted(
        numbers + ["small"] * 50 + ["plain"] * 500
    )
    assert len({partition_id for line, partition_id in rows if line == "small"}) == 1
    large_archive_partitions = {
        partition_id for line, partition_id in rows if line.isdigit()
    }
    assert len(large_archive_partitions) == spark.sparkContext.defaultParallelism
