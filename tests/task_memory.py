"""Measure the execution memory that Spark tasks reserve for sorts and aggregations."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_write_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the summed peak execution memory of its write tasks, in bytes."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag))
    result_stages = [
        scala_sc.statusStore().lastStageAttempt(max(job.stageIds)) for job in jobs
    ]
    write_stages = [stage for stage in result_stages if stage.outputRecords()]
    assert write_stages
    return sum(stage.peakExecutionMemory() for stage in write_stages)
