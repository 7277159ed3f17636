"""Helpers for processing Arrow batches of text in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dwellflow.session import session_settings

# Splitting text uses 10-20x its size in memory, so a task processes roughly this much at most at a time.
CHUNK_BYTES = 8 * 1024 * 1024
# Executors allocate Arrow batches off-heap. Small buffers are reused, but large ones fragment memory that stays allocated.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(960 * 1024)


def split_into_chunks(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each exceeding ``chunk_bytes`` by at most one value."""
    if not len(values):
        return
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values[start:end]


def rechunk(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split large batches and coalesce small ones, in order, with the same size bound as ``split_into_chunks``."""
    buffer, buffer_bytes = [], 0
    for part in (
        part for batch in batches for part in split_into_chunks(batch, chunk_bytes)
    ):
        if buffer and buffer_bytes + part.nbytes > chunk_bytes:
            chunk = pa.concat_arrays(buffer)
            buffer = []
            buffer_bytes = 0
            yield chunk
            release_memory()
        buffer.append(part)
        buffer_bytes += part.nbytes
    if buffer:
        yield pa.concat_arrays(buffer)
        release_memory()


def release_memory() -> None:
    """Return unused Arrow pool memory to the OS. Otherwise the process stays at its peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to about 1 MB within the block. Only memory usage is affected."""
    return session_settings(spark, {_BATCH_SETTING: _BATCH_BYTES})


def enable_small_arrow_batches(spark: SparkSession) -> None:
    """Apply the ``small_arrow_batches`` limit for the rest of the session, for lazily evaluated results."""
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``values``, batched by ``rechunk``. It must return one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, rechunk(batches, chunk_bytes))

    return F.arrow_udf(apply, return_type)(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
