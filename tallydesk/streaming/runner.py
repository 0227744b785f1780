"""Write a stream to a store with exactly-once semantics.

Spark may replay a micro-batch after a restart. The batch ID is committed atomically with the table changes, so
replays are detected and writes are idempotent. Batch IDs are only meaningful within one checkpoint, so the
checkpoint's query ID is committed too.
"""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydesk.session import session_settings, get_task_count
from tallydesk.storage.store import Store, Transaction

BatchWriter = Callable[[Transaction, DataFrame], None]

_LAST_BATCH, _QUERY_ID = "last_batch", "query_id"
_CHECKPOINT_DIR = "_checkpoint"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


class CheckpointMismatchError(RuntimeError):
    """Raised when a store's streaming checkpoint is missing or was replaced, so the stream's progress is unknown."""


class LiveTable(ABC):
    """Base class for a table maintained by a streaming query in the store at `location`.

    Subclasses provide a `start` method that takes their input streams and tables, plus the trigger interval
    `every` (see `start_stream`).
    """

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""


def start_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume writing `stream_df` to `store`, which also holds the stream's checkpoint.

    With a trigger interval such as `every="1 minute"`, the query runs until it is stopped. Otherwise it uses the
    availableNow trigger and terminates after processing the data available at startup.
    """
    if _LAST_BATCH in store.notes and store.notes.get(_QUERY_ID, "") != _read_query_id(
        store
    ):
        raise CheckpointMismatchError(
            f"restore {store.folder.locate(_CHECKPOINT_DIR)}, or start again in a new store"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(_LAST_BATCH, -1):
            # Still run the replayed batch: stateful operators save state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(
            **{_LAST_BATCH: batch_id, _QUERY_ID: _read_query_id(store)}
        ) as transaction:
            write_batch(transaction, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _query_start_lock, session_settings(
        store.spark, _get_state_store_config(store.spark)
    ):
        return writer.start(checkpointLocation=store.folder.locate(_CHECKPOINT_DIR))


def get_batch_files(transaction: Transaction) -> DataFrame:
    """Return the `path` of every file in the current micro-batch, including zero-byte files that yield no rows.

    Reads Spark's file source log for a stream over one folder. The log is compacted every few batches, and a
    compacted log file includes all earlier batches.
    """
    batch_id = transaction.notes[_LAST_BATCH]
    log_file = f"{_CHECKPOINT_DIR}/sources/0/{batch_id}"
    log_path = transaction.folder.locate(
        log_file if transaction.folder.exists(log_file) else f"{log_file}.compact"
    )
    files_df = transaction.spark.read.schema("path string, batchId long").json(log_path)
    return files_df.filter(f"batchId = {batch_id}").select("path")


def _read_query_id(store: Store) -> str | None:
    metadata_path = f"{_CHECKPOINT_DIR}/metadata"
    return (
        json.loads(store.folder.read_text(metadata_path))["id"]
        if store.folder.exists(metadata_path)
        else None
    )


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the settings a query captures at startup. No watermark bounds the state, so it is kept on disk."""
    return {
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count costs an extra read per write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
