"""Check that results are unchanged when shuffle output is lost, as after an executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.support import assert_same_rows, collect_rows
from tidemark.llm import jobs


@contextmanager
def losing_shuffle_output(spark):
    """Unregister one map output of each new shuffle, once, and yield the affected shuffle IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    stop_event, affected_ids = Event(), set()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def remove_map_outputs(existing_ids):
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                missing = tracker.findMissingPartitions(shuffle_id)
                if missing.isDefined() and missing.get().isEmpty():
                    status = tracker.shuffleStatuses().get(shuffle_id)
                    if status.isDefined():
                        status.get().removeMapOutput(0, block_manager_id)
                        tracker.incrementEpoch()
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", [jobs.near_copy_groups, jobs.repeated_passages])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    expected = collect_rows(job(spark, sample_dir))
    with losing_shuffle_output(spark) as affected_ids:
        assert_same_rows(job(spark, sample_dir), expected)
    assert len(affected_ids) > 3
