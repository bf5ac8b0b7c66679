"""Primitives for iterating over a large table without reshuffling it.

The table is shuffled once, into an RDD with one block of NumPy arrays per partition. After that, only messages
between blocks are shuffled. Spark recomputes lost blocks from their lineage.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from math import ceil
from types import SimpleNamespace as Block

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Minimum fraction of the target block size that justifies using another core.
_MIN_FILL_RATIO = 1 / 64
_BATCH_ROWS = 10_000
# Iterations between checkpoints, which truncate the lineage before it grows too deep to serialize with a task.
_CHECKPOINT_INTERVAL = 14


def block_count(spark: SparkSession, total_size: float, block_size: int) -> int:
    """Return the number of blocks needed to average at most `block_size` each and make use of the available cores."""
    full_blocks = total_size / block_size
    return max(
        1,
        ceil(full_blocks),
        min(spark.sparkContext.defaultParallelism, ceil(full_blocks / _MIN_FILL_RATIO)),
    )


def to_blocks(df: DataFrame) -> RDD:
    """Convert each partition of a DataFrame of non-null bigints to a matrix with one row per input column."""
    num_columns = len(df.columns)

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "rows": [
                        np.column_stack(
                            [col.to_numpy() for col in batch.columns]
                        ).tobytes()
                    ]
                }
            )

    serialized = df.mapInArrow(serialize_batches, "rows binary").rdd
    return serialized.mapPartitions(
        lambda rows: [
            np.frombuffer(b"".join(row[0] for row in rows), "i8")
            .reshape(-1, num_columns)
            .T
        ]
    )


def to_dataframe(spark: SparkSession, columns: RDD, schema: str) -> DataFrame:
    """Build a DataFrame from an RDD of dicts that map the schema's column names to arrays."""

    def serialize_arrays(arrays: dict) -> Iterator[tuple[bytes]]:
        for batch in pa.table(arrays).to_batches(_BATCH_ROWS):
            yield (
                batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes(),
            )

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch["rows"]:
                yield from pa.ipc.open_stream(stream.as_py())

    return spark.createDataFrame(
        columns.flatMap(serialize_arrays), "rows binary"
    ).mapInArrow(deserialize_batches, schema)


def persist_blocks(blocks: RDD, step: int = 0) -> RDD:
    """Persist the blocks from iteration `step`, checkpointing periodically. Long loops need a checkpoint directory."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if step and step % _CHECKPOINT_INTERVAL == 0:
        blocks.checkpoint()
    return blocks


def replace_arrays(block: Block, **arrays) -> Block:
    return Block(**vars(block) | arrays)


def zip_blocks(blocks: RDD, other_blocks: RDD, combine: Callable) -> RDD:
    """Combine blocks with the same partition index, without a shuffle."""
    return blocks.zip(other_blocks).map(lambda pair: combine(*pair))


def exchange_messages(outboxes: RDD) -> RDD:
    """Shuffle each block's (receiver, message) pairs into one {sender: message} dict per block, sorted by sender."""
    sent = outboxes.mapPartitionsWithIndex(
        lambda sender, partition: (
            (receiver, (sender, message))
            for outbox in partition
            for receiver, message in outbox
        )
    )
    received = sent.partitionBy(outboxes.getNumPartitions(), int).values()
    return received.mapPartitions(
        lambda messages: [dict(sorted(messages, key=lambda message: message[0]))]
    )


def all_reduce_by_key(blocks: RDD) -> RDD:
    """Sum (keys, values) by key across all blocks and return the totals for each block's keys, in input order."""
    num_partitions = blocks.getNumPartitions()

    def scatter_by_key(block: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple]:
        keys, values = block
        order = np.argsort(keys % num_partitions, kind="stable").astype(np.int32)
        for partition_id, run in find_runs(keys[order] % num_partitions) or [
            (0, slice(0))
        ]:
            yield partition_id, (order[run], keys[order[run]], values[order[run]])

    def reduce_and_reply(inbox: dict) -> Iterator[tuple]:
        if inbox:
            _, keys, values = map(np.concatenate, zip(*inbox.values()))
            keys, totals = sum_by_key(keys, values)
            for sender, (indices, requested_keys, _) in inbox.items():
                yield sender, (indices, totals[np.searchsorted(keys, requested_keys)])

    def restore_order(inbox: dict) -> np.ndarray:
        indices, totals = map(np.concatenate, zip(*inbox.values()))
        return totals[np.argsort(indices)]

    return exchange_messages(
        exchange_messages(blocks.map(scatter_by_key)).map(reduce_and_reply)
    ).map(restore_order)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def find_runs(values: np.ndarray) -> list[tuple[int, slice]]:
    """Return a (value, slice) pair for each run of equal values."""
    starts = find_run_starts(values).tolist()
    return [
        (int(values[start]), slice(start, stop))
        for start, stop in zip(starts, [*starts[1:], len(values)])
    ]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def joined(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate zero or more integer arrays."""
    return np.concatenate([np.empty(0, np.int64), *arrays])


def compress_integers(values: np.ndarray) -> tuple[int, int, bytes]:
    """Compress non-negative integers with zstd, splitting them into byte planes since the high bytes rarely vary."""
    byte_width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{byte_width}").view(np.uint8).reshape(-1, byte_width).T
    return len(values), byte_width, pa.compress(planes.tobytes(), "zstd", asbytes=True)


def expanded(message: tuple[int, int, bytes]) -> np.ndarray:
    """Decompress the output of `compress_integers` into an int64 array."""
    length, byte_width, payload = message
    planes = np.frombuffer(
        pa.decompress(payload, length * byte_width, "zstd"), np.uint8
    ).reshape(byte_width, length)
    return np.frombuffer(planes.T.tobytes(), f"<u{byte_width}").astype(np.int64)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
