"""Tests that results do not change when shuffle output is lost and stages are retried."""

import threading
from contextlib import contextmanager

import pytest

from cohortsmith.plans import exploration, files, preparation, privacy, quality
from tests.support import assert_same_rows


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output whenever a job starts.

    Yields the set of affected job IDs.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    affected_jobs = set()
    stop_event = threading.Event()

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.update(new_jobs)

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        exploration.distinct_values,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, odd_dir, job):
    expected = job(spark, odd_dir).toArrow()
    with losing_shuffle_output(spark) as affected_jobs:
        assert_same_rows(job(spark, odd_dir).toArrow(), expected)
    assert len(affected_jobs) > 1
