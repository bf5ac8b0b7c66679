"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

Built = TypeVar("Built")


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous slices totaling about `target_size` each. Items are never split."""
    start_offsets = lengths_to_offsets(sizes)[:-1]
    boundaries = np.flatnonzero(
        np.diff(start_offsets // target_size, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)])]


def split_into_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split an array of texts or lists into slices of about `target_size` bytes or elements to bound memory use."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return split_by_size(lengths.fill_null(0).to_numpy(), target_size)


def sliced_udf(
    transform: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    target_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap `transform` in an Arrow UDF that slices batches with `split_into_slices`. Expects one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_into_slices(batch, target_size):
                yield transform(batch[batch_slice])

    # Mark the expensive UDF as nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_resource


def get_task_attempt_name() -> str:
    """Return a name for the current task's files that is unique across retries and speculative attempts."""
    context = TaskContext.get()
    return f"{context.partitionId():06d}-{context.taskAttemptId()}"


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def to_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a Python string. Null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into a flat index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose i-th element is values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `list_array`, but pack each list's values as raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
