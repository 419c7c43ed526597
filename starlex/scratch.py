"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starlex.filesystem import RunDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    If none is set, a local session falls back to a temporary directory. The setting is required
    on a cluster, where other nodes could not access that directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starlex-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is removed when the application exits."""
    return RunDirectory(
        spark, shared_folder(spark), f"starlex-{purpose}"
    ).make_temporary()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a checkpoint, or a deterministic projection or filter of one."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(observation, *(c.alias(name) for name, c in metrics.items())),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the named aggregate metrics in the same pass."""
    observed, observation = _observe(rows, metrics)
    return materialize(observed), observation.get


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, for use in iterative self-joins.

    A checkpoint inherits Spark's size estimate for its plan, and every join multiplies estimates.
    With repeated self-joins, the number of digits in the estimate grows exponentially until query
    planning stalls. A Parquet table's size is read from its files instead.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also compute the named aggregate metrics in the same pass."""
    observed, observation = _observe(rows, metrics)
    return store(observed), observation.get
