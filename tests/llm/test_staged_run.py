"""Test that interrupted runs resume and that CLI commands publish complete results."""

import pytest

import corpus_pipeline
from starlex.llm import cli
from starlex.llm.staged_run import publish_stages
from tests.llm.corpus import documents, create_numbered_documents


class FakeStages:
    """Three stages that each drop one document, with call recording and failure injection."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, str(base_dir)

    def run(self, run_id, failing=None):
        def make_stage(name, dropped_id):
            def apply(spark, docs, data_dir):
                if name == failing:
                    raise RuntimeError("stopped")
                self.calls += name
                return docs.filter(docs.doc_id != dropped_id)

            return name, apply

        self.calls = ""
        stages = [make_stage(name, dropped_id) for dropped_id, name in enumerate("abc")]
        return publish_stages(
            self.spark, stages, self.folder, f"{self.folder}/out", run_id
        )


@pytest.fixture
def data_dir(spark, tmp_path):
    create_numbered_documents(spark, ["ka", "ki", "ku", "ka"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_failed_run_resumes_after_last_published_stage(spark, data_dir):
    stages = FakeStages(spark, data_dir)
    with pytest.raises(RuntimeError):
        stages.run("monday", failing="b")
    results = stages.run("monday")
    assert stages.calls == "bc" and [result.rows for result in results] == [3, 2, 1]
    assert stages.run("monday") == results and stages.calls == ""


def test_stale_results_are_recomputed_after_upstream_version_changes(spark, data_dir):
    stages = FakeStages(spark, data_dir)
    stages.run("monday")
    for run_id in ("tuesday", "monday"):
        with pytest.raises(RuntimeError):
            stages.run(run_id, failing="b")
        assert stages.calls == "a"
    stages.run("monday")
    assert stages.calls == "bc"


def test_all_stages_publish_on_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert [result.rows for result in FakeStages(spark, tmp_path).run("monday")] == [
        0,
        0,
        0,
    ]


def test_pipeline_cli_reports_each_stage(spark, data_dir, capsys, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    corpus_pipeline.main([data_dir, f"{data_dir}/out", "--run-id", "monday"])
    stage_name, row_count, path = capsys.readouterr().out.split()
    assert (stage_name, row_count) == ("exact_dedup", "3")
    assert sorted(row.doc_id for row in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_operator_cli_prints_output_path(spark, data_dir, capsys):
    cli.main(["exact-copies", data_dir, f"{data_dir}/out"])
    result = spark.read.parquet(capsys.readouterr().out.strip())
    assert dict(result.select("doc_id", "keep_id").collect()) == {
        0: 3,
        1: 1,
        2: 2,
        3: 3,
    }
