"""Measure shuffle write records with automatic broadcast joins disabled."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffles_without_broadcasts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset(_BROADCAST_THRESHOLD_KEY)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    record_counts += [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]
