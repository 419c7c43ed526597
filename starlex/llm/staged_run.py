"""Run corpus pipeline stages with checkpointed outputs so an interrupted run can be resumed."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starlex.llm.queries import read_documents
from starlex.sinks.output import VersionedOutput

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageResult(NamedTuple):
    """A stage's name, output row count and Parquet output path."""

    name: str
    rows: int
    path: str


def publish_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    run_id: str,
) -> list[StageResult]:
    """Run the stages on the documents in ``data_dir``, publishing each to ``output_dir/<name>``.

    ``run_id`` identifies the input snapshot, for example by crawl date. Rerunning with the same id
    resumes after the last published stage; a new id recomputes every stage. A result is reused only
    if it was built from the current version of the upstream stage's output.
    """
    docs = read_documents(spark, data_dir)
    label = run_id
    results = []
    for name, stage in stages:
        stage_output = VersionedOutput(spark, f"{output_dir}/{name}")
        if not stage_output.has_label(label):
            stage_output.write_table(stage(spark, docs, data_dir), label=label)
        docs = stage_output.read_table()
        version = stage_output.current()
        results.append(StageResult(name, docs.count(), version.path))
        label = f"{run_id}.after.{name}.{version.number}"
    return results
