"""Measure Spark job resource usage from the driver's in-memory status store."""

from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4


@dataclass
class ResourceUsage:
    shuffled_rows: int = 0
    rows_per_task: int = 0
    driver_bytes: int = 0
    tasks: int = 0
    scanned_rows: int = 0


@contextmanager
def usage_of(spark):
    """Yield a ``ResourceUsage``, populated on exit with metrics for the jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    usage = ResourceUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {
        sid for job in jobs for sid in job.stageIds if tracker.getStageInfo(sid)
    }:
        stage = status_store.lastStageAttempt(stage_id)
        usage.shuffled_rows += stage.shuffleWriteRecords()
        usage.scanned_rows += stage.inputRecords()
        usage.tasks += stage.numCompleteTasks()
        num_tasks = max(1, stage.numCompleteTasks())
        # Exclude the few kilobytes of metrics that every task reports with its result.
        usage.driver_bytes += max(0, stage.resultSize() - 15_000 * num_tasks)
        shuffle_rows_per_task = stage.shuffleReadRecords() // num_tasks
        usage.rows_per_task = max(usage.rows_per_task, shuffle_rows_per_task)
