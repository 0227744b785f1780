"""Spark session creation and helpers."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Results never depend on these settings; the library works in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches and percentile buffers are small, so allow more groups before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Concurrent writers avoid a sort when routing rows to a small number of tables.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A build compiles several hundred classes, which later runs and batches reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression takes longer than planning a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, inputs are small and fixed overhead dominates.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    # Without Hadoop's native library, each checksum file and each atomic rename spawns a shell process.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# About a million tickets in Parquet, which take a few hundred MB of memory to sort or group.
TASK_BYTES = 16 * 2**20
_MAX_PARTITIONS = 2**13

_task_limit_locks: WeakKeyDictionary[SparkSession, threading.Lock] = WeakKeyDictionary()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tallydesk").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=SINGLE_MACHINE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism to use for work that Spark would underestimate from its input size."""
    cores = spark.sparkContext.defaultParallelism
    partitions = get_shuffle_partitions(spark)
    return (
        min(cores, partitions) if runs_on_one_machine(spark) else max(cores, partitions)
    )


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for `frame`. For a stored table, this is the total file size."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_in_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within the session's broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes so the task count scales with the size of `table`.

    Spark sizes tasks by compressed bytes, but help desk rows expand about 20x in memory. Adaptive execution still
    coalesces small shuffle partitions. If contexts overlap in one session, only the first applies its settings.
    """
    lock = _task_limit_locks.setdefault(table.sparkSession, threading.Lock())
    if not lock.acquire(blocking=False):
        yield
        return
    try:
        conf = table.sparkSession._jsparkSession.sessionState().conf()
        scans = table._jdf.queryExecution().optimizedPlan().collectLeaves()
        input_bytes = sum(
            scans.apply(i).stats().sizeInBytes() for i in range(scans.size())
        )
        partitions = (
            min(2 * input_bytes // TASK_BYTES, _MAX_PARTITIONS)
            if table.inputFiles()
            else 0
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": str(
                min(conf.filesMaxPartitionBytes(), TASK_BYTES)
            ),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                max(conf.numShufflePartitions(), partitions)
            ),
        }
        with session_settings(table.sparkSession, settings):
            yield
    finally:
        lock.release()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Results are returned in the order of `actions`. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of configuration or metadata rows without starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
