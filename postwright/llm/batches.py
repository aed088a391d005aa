"""Arrow helpers for operators that process text in Python workers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from postwright.session import preferring

# Spark's default batch sizes suit short rows. A batch of texts is copied several times, in JVM off-heap memory and in
# Python, and both allocators retain much of that memory afterwards. These settings do not affect results.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1000000",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small batch sizes, without overriding values explicitly set on the session."""
    with ExitStack() as stack:
        for key, value in SMALL_BATCH_CONF.items():
            stack.enter_context(preferring(spark, key, value))
        yield


def set_small_batch_conf(spark: SparkSession) -> None:
    """Like `small_batches`, but for the rest of the session, so that it also applies to lazily evaluated results."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], megabytes: int, rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches as long as the result stays within both the size and row limits."""
    buffer = []

    def is_within_limits(*parts: pa.RecordBatch) -> bool:
        return (
            sum(map(len, parts)) <= rows
            and sum(part.nbytes for part in parts) <= megabytes << 20
        )

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
        buffer.clear()
        return combined

    for batch in batches:
        if buffer and not is_within_limits(*buffer, batch):
            yield flush()
        buffer.append(batch)
    if buffer:
        yield flush()


def release_memory() -> None:
    """Release unused memory held by the Arrow and system allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release memory when it ends. Spark keeps Python workers alive even during JVM-only stages."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def iter_text_slices(texts: pa.Array, megabytes: int = 4) -> Iterator[slice]:
    """Yield slices of whole texts, roughly `megabytes` each, to bound the memory a task needs for their words."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // (megabytes << 20), prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace. Return a flat dictionary-encoded array of words and each text's offsets into it."""
    trimmed = (
        pc.ascii_trim_whitespace(texts[text_slice])
        for text_slice in iter_text_slices(texts, 1)
    )
    words = pa.chunked_array(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(chunk, ""), None, chunk))
        for chunk in trimmed
    )
    offsets = lengths_to_offsets(pc.list_value_length(words).fill_null(0).to_numpy())
    return pc.list_flatten(words).dictionary_encode().combine_chunks(), offsets


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
