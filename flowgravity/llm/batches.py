"""Helpers for running NumPy kernels over text columns in slices of a few hundred kilobytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays can be up to 100 times the size of the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 256 * 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, it holds several 64 MB off-heap buffers per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "1m")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop]


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches up to about ``target_bytes`` each, for kernels that benefit from larger batches."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def split_by_column(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of ``column``, which must not contain nulls."""
    sorted_batch = batch.sort_by(column)
    for start, stop in pairwise(
        [0, *pc.run_end_encode(sorted_batch[column]).run_ends.to_pylist()]
    ):
        yield sorted_batch[start:stop]


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It receives slices of sanitised texts and must return one value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_slices(texts)]
        )

    return arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate([np.empty(0, dtype), *arrays])
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists, returning the parent list index and the value of each element."""
    return (
        np.repeat(np.arange(len(lists)), list_lengths(lists)),
        lists.flatten().to_numpy(),
    )
