"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallydesk.session import (
    runs_on_one_machine,
    get_shuffle_partitions,
    get_task_count,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster. In local mode, it defaults to a temporary directory.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder:
            if not runs_on_one_machine(spark):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="tallydesk-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Best for small results that are read several times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics for join planning, so a result below the
    broadcast threshold is broadcast without first shuffling the other side. A checkpoint inherits its plan's
    size estimate, which grows without bound in iterative joins.
    """
    location = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_bucketed(
    df: DataFrame, *keys: str, gather: bool = True, buckets: int | None = None
) -> DataFrame:
    """Materialize `df` bucketed by `keys`, so that later joins on those keys do not shuffle it.

    With `gather=False`, the write also avoids a shuffle, but each task writes one file per bucket it has rows for.
    Bucketing requires a catalog entry, so an external table is created and dropped once resolved, leaving its files.
    """
    spark = df.sparkSession
    table_name = f"tallydesk_scratch_{uuid4().hex}"
    buckets = buckets or (
        get_task_count(spark) if gather else get_shuffle_partitions(spark)
    )
    writer = (df.repartition(buckets, *keys) if gather else df).write.bucketBy(
        buckets, *keys
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
