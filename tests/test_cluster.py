"""Tests and helpers for cluster-specific behaviour: executor loss and shared directories."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from stocksieve import session
from tests.support import run_sql, settings


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list[int]]:
    """Unregister all shuffle outputs during every third job and yield the affected job IDs."""
    sc = spark.sparkContext
    affected_job_ids = []
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_faults() -> None:
        while not stop_event.wait(0.01):
            job_id = max(sc.statusTracker().getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + 3
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_job_ids.append(job_id)

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


def mock_cluster_session(conf: dict[str, str]) -> mock.Mock:
    """Return a mock YARN session whose checkpoint directory has not been set yet."""
    spark = mock.Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
