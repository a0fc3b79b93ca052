"""Measure the cost of an action using task metrics from Spark's application status store."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Shuffle records written and read, output records and peak execution memory of one task."""

    shuffled_rows: int
    fetched_rows: int
    written_rows: int
    memory_bytes: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> list[TaskMetrics]:
    """Run an action and return the metrics for each of its tasks."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(
        status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group_id)
    )
    task_metrics = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            task_metrics.append(
                TaskMetrics(
                    metrics.shuffleWriteMetrics().recordsWritten(),
                    metrics.shuffleReadMetrics().recordsRead(),
                    metrics.outputMetrics().recordsWritten(),
                    metrics.peakExecutionMemory(),
                )
            )
    return task_metrics
