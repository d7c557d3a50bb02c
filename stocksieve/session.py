"""Session configuration, the shared working directory, checkpoints and concurrent Spark jobs."""

import gc
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stocksieve.sources import files

Key = TypeVar("Key")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many queries, so reduce the per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LONG_STEP_SECONDS = 6

_BUSY_BYTES_PER_CORE = 64 << 20
_INPUT_BYTES_PER_PARTITION = 128 << 20
_MAX_CONCURRENT_JOBS = 12
_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    ``settings`` override the ``spark-submit`` settings, which override the recommended defaults.
    """
    builder = SparkSession.builder.appName("stocksieve")
    if master:
        builder = builder.master(master)
    merged_settings = {
        **RECOMMENDED_SETTINGS,
        **_submitted_settings(),
        **(settings or {}),
    }
    return builder.config(map=merged_settings).getOrCreate()


def _submitted_settings() -> dict[str, str]:
    """Return the running JVM's settings under ``spark-submit``, or an empty dict otherwise."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return {}
    SparkContext._ensure_initialized()
    return dict(SparkConf().getAll())


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the size of ``data_dir``, unless explicitly configured.

    AQE coalesces small partitions but never raises the initial partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if not sc.getConf().contains(conf_key) and files.exists(spark, data_dir):
        n_partitions = files.size(spark, data_dir) // _INPUT_BYTES_PER_PARTITION
        spark.conf.set(conf_key, max(n_partitions, sc.defaultParallelism))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then works in a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="stocksieve-")
            )
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/results-{uuid.uuid4().hex}"


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Trigger garbage collection during a long step to clean up earlier steps' temporary files.

    Spark keeps shuffle and checkpoint files until the driver garbage-collects their references,
    which can take half an hour on an idle driver.
    """
    step_finished = threading.Event()

    def run_gc() -> None:
        # Python releases JVM references asynchronously, so run the JVM GC after a delay.
        for collector in (gc.collect, lambda: spark._jvm.System.gc()):
            if not step_finished.wait(LONG_STEP_SECONDS / 2):
                collector()

    gc_thread = threading.Thread(target=run_gc)
    gc_thread.start()
    try:
        yield
    finally:
        step_finished.set()
        gc_thread.join()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    with releasing_scratch(rows.sparkSession):
        # Checkpoint a copy so a caller's reference to ``rows`` does not block shuffle file cleanup.
        return rows.select("*").checkpoint()


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Skips the shuffle if the input already has enough files or bytes to keep the cores busy.
    """
    spark = rows.sparkSession
    paths = rows.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) <= n_cores / 2:
        return rows
    n_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    return (
        rows.repartition(n_cores, key)
        if n_bytes < n_cores * _BUSY_BYTES_PER_CORE
        else rows
    )


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle.

    Waits for all tasks to finish, then raises the first failure in submission order, if any.
    """
    if len(tasks) <= 1:
        return {key: task() for key, task in tasks.items()}
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
    return {key: future.result() for key, future in futures.items()}
