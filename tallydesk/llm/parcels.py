"""Shuffle numeric arrays in bulk: all values a task sends to one address form one message, a row of binary columns.

One row per value would be several times the size and cost. Each message has an `address` and a `sender`, and each
payload column is compressed once, which benefits both the shuffle and materialized tables.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallydesk.functions.frames import union_by_name
from tallydesk.session import get_shuffle_partitions

_ADDRESSES_PER_PARTITION = 2**32
# Prime, so that consecutive addresses spread across all partitions regardless of the partition count.
_STRIDE = 1_000_003


def message_schema(*columns: str) -> str:
    """Return the DDL schema for messages with the given binary payload columns."""
    return ", ".join(
        ["address long", "sender long", *[f"{name} binary" for name in columns]]
    )


def task_base_address() -> int:
    """Return the start of the address range reserved for the current task."""
    return TaskContext.get().partitionId() * _ADDRESSES_PER_PARTITION


def pack_messages(
    addresses: np.ndarray, sender: int, **columns: np.ndarray | pa.ListArray
) -> pa.Table:
    """Build one message per distinct address, preserving value order in each column. List values are flattened."""
    order = _argsort_by_address(addresses)
    sorted_addresses = addresses[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_addresses, prepend=-1))
    bounds = np.append(starts, len(order))

    def pack_column(values: np.ndarray | pa.ListArray) -> pa.Array:
        if isinstance(values, np.ndarray):
            return _compress_slices(values[order], bounds)
        lists = values.take(order)
        return _compress_slices(
            lists.flatten().to_numpy(), lists.offsets.to_numpy()[bounds]
        )

    payloads = {name: pack_column(values) for name, values in columns.items()}
    return pa.table(
        {
            "address": sorted_addresses[starts],
            "sender": np.full(len(starts), sender),
            **payloads,
        }
    )


def pack_self_message(address: int, **columns: np.ndarray) -> pa.Table:
    """Build a single message from `address` to itself. The columns may differ in length."""
    payloads = {
        name: _compress_slices(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return pa.table({"address": [address], "sender": [address], **payloads})


def unpack(messages: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    """Decompress `column` of each message and concatenate the values."""
    decompress = zstandard.ZstdDecompressor().decompress
    num_planes = _byte_plane_count(dtype)
    planes = [
        np.frombuffer(decompress(payload.as_buffer()), np.uint8).reshape(num_planes, -1)
        for payload in messages[column]
    ]
    values = np.empty((sum(part.shape[1] for part in planes), num_planes), np.uint8)
    for byte in range(num_planes if planes else 0):
        values[:, byte] = np.concatenate([part[byte] for part in planes])
    return values.ravel().view(dtype)


def unpack_senders(
    messages: pa.Table, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Return the sender of each value from `unpack`, for use as its reply address."""
    sizes = np.array(
        [
            zstandard.frame_content_size(payload.as_buffer())
            for payload in messages[column]
        ],
        np.int64,
    )
    return np.repeat(messages["sender"].to_numpy(), sizes // np.dtype(dtype).itemsize)


def restore_request_order(addresses: np.ndarray, responses: np.ndarray) -> np.ndarray:
    """Reorder unpacked responses to match the original order of the requests sent to `addresses`."""
    ordered = np.empty_like(responses)
    ordered[_argsort_by_address(addresses)] = responses
    return ordered


def apply_by_address(
    func: Callable[..., pa.Table], schema: str, **inputs: DataFrame
) -> DataFrame:
    """Call `func(address, **messages)` for every address, with each input's messages sorted by sender."""
    names = list(inputs)

    def apply_to_group(key: tuple, messages: pa.Table) -> pa.Table:
        order = np.argsort(messages["sender"].to_numpy(), kind="stable")
        input_indices = messages["input"].to_numpy()[order]
        return func(
            key[0].as_py(),
            **{
                name: messages.take(order[input_indices == i])
                for i, name in enumerate(names)
            },
        )

    combined = union_by_name(
        df.withColumn("input", lit(i)) for i, df in enumerate(inputs.values())
    )
    # Each address is compute-heavy but small. Round-robin partitioning avoids hash collisions and AQE coalescing.
    num_partitions = get_shuffle_partitions(combined.sparkSession)
    partition_id = expr(
        f"int((address div {_ADDRESSES_PER_PARTITION} + address % {_ADDRESSES_PER_PARTITION} * {_STRIDE}) % {num_partitions})"
    )
    partitioned = combined.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("address", "task").applyInArrow(apply_to_group, schema)


def map_messages(
    func: Callable[[int, pa.RecordBatch], pa.Table], schema: str, messages: DataFrame
) -> DataFrame:
    """Call `func(address, row)` for every stored message, without a shuffle."""

    def map_partition(batches):
        for batch in batches:
            for i, address in enumerate(batch["address"].to_pylist()):
                yield from func(address, batch.slice(i, 1)).to_batches()

    return messages.mapInArrow(map_partition, schema)


def _argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _compress_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=3).compress
    num_planes = _byte_plane_count(values.dtype)
    chunks = (
        np.ravel(values[start:end]).view(np.uint8).reshape(-1, num_planes)
        for start, end in pairwise(bounds)
    )
    return pa.array([compress(chunk.T.tobytes()) for chunk in chunks], pa.binary())


def _byte_plane_count(dtype: type | np.dtype) -> int:
    """Return the number of byte planes to split `dtype` into before compression.

    Signed integers hold counts and positions, whose high bytes are mostly zero, so they get one plane per byte. Other
    types repeat as whole values and are not split.
    """
    return np.dtype(dtype).itemsize if np.issubdtype(dtype, np.signedinteger) else 1
