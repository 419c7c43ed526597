"""Test versioned output publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starlex.scratch import (
    CHECKPOINT_SETTING,
    materialize_with_metrics,
    create_scratch_folder,
    shared_folder,
)
from starlex.sinks.output import VersionedOutput
from starlex.sinks.reports import MAX_SINGLE_FILE_LINES, write_report
from tests.support import new_session, read_report_text


def test_new_version_replaces_all_partitions(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.write_table(spark.range(5).withColumn("part", col("id") % 2), ["part"])
    output.write_table(spark.range(1).withColumn("part", lit(7)), ["part"])
    assert output.read_table().collect() == [(0, 7)]


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.write_table(spark.range(1), label="first")
    with pytest.raises(InterruptedError), output.publishing("second") as path:
        spark.range(9).write.parquet(path)
        raise InterruptedError
    assert output.has_label("first") and output.read_table().count() == 1
    assert (
        VersionedOutput(spark, str(tmp_path)).write_table(spark.range(3)).count() == 3
    )
    assert output.read_table().count() == 3


def test_unpublished_output_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, str(tmp_path / "absent")).path()


def test_rejects_path_traversal_in_labels(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionedOutput(spark, str(tmp_path)).write_table(
            spark.range(1), label="x/../../elsewhere"
        )


def test_retention_only_deletes_versions_from_same_writer(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_output = VersionedOutput(spark, str(tmp_path))
    previous_output.write_table(spark.range(1), label="earlier")
    output = VersionedOutput(spark, str(tmp_path), keep=2)
    for label in "abcd":
        output.write_table(spark.range(1), label=label)
    assert [path.name.split("-")[1] for path in sorted(tmp_path.glob("v*"))] == [
        "earlier",
        *"cd",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_multi_file_report_preserves_line_order(big_spark, tmp_path):
    num_lines = 2 * MAX_SINGLE_FILE_LINES
    lines_df = (
        big_spark.range(num_lines)
        .repartition(4)
        .selectExpr("id AS pos", "string(id) AS line")
    )
    report = write_report(lines_df, VersionedOutput(big_spark, str(tmp_path)))
    assert (report.files, report.lines) == (3, num_lines)
    assert read_report_text(report.path).split() == [str(i) for i in range(num_lines)]


def test_scratch_folders_use_configured_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    session = new_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert Path(create_scratch_folder(session, "test")).parent == tmp_path


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_metrics_are_observed_for_empty_dataframe(spark):
    empty_df = spark.range(5).filter("id > 9").groupBy("id").count()
    _, metrics = materialize_with_metrics(
        empty_df, rows=count("*"), total=F.sum("count")
    )
    assert metrics == {"rows": 0, "total": None}
