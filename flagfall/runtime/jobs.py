"""Track the Spark jobs started by a block of code and collect their task input metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class TaggedJobs:
    """The completed Spark jobs that share a job tag."""

    def __init__(self, spark: SparkSession) -> None:
        self.tag = f"flagfall-{uuid4().hex}"
        self._context = spark.sparkContext._jsc.sc()
        self._tracker = spark.sparkContext.statusTracker()

    def ids(self) -> list[int]:
        self._context.listenerBus().waitUntilEmpty()
        return list(self._context.statusTracker().getJobIdsForTag(self.tag))

    def stages(self) -> list[JavaObject]:
        """Return the aggregated metrics of each stage that ran."""
        stage_ids = sorted(
            {
                stage_id
                for job_id in self.ids()
                for stage_id in self._tracker.getJobInfo(job_id).stageIds
            }
        )
        known_stage_ids = (
            stage_id for stage_id in stage_ids if self._tracker.getStageInfo(stage_id)
        )
        stages = map(self._context.statusStore().lastStageAttempt, known_stage_ids)
        return [stage for stage in stages if stage.numCompleteTasks()]

    def input_bytes(self) -> int:
        return sum(stage.inputBytes() for stage in self.stages())


@contextmanager
def tracked_jobs(spark: SparkSession) -> Iterator[TaggedJobs]:
    """Tag the jobs that this thread starts within the block."""
    jobs = TaggedJobs(spark)
    spark.sparkContext.addJobTag(jobs.tag)
    try:
        yield jobs
    finally:
        spark.sparkContext.removeJobTag(jobs.tag)
