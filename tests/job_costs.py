"""Collect stage metrics from Spark's status store for the jobs run in a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager

_METRIC_FIELDS = {
    "shuffled": "shuffleWriteBytes",
    "shuffled_rows": "shuffleWriteRecords",
    "collected": "resultSize",
    "task_memory": "peakExecutionMemory",
}


@contextmanager
def job_costs(spark):
    """Yield a Counter that is populated with the ``_METRIC_FIELDS`` totals on exit. Sizes are in bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(
            {name: getattr(stage, getter)() for name, getter in _METRIC_FIELDS.items()}
        )
