"""Apply a Python function to a DataFrame in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

READ_AHEAD_BYTES = 192 << 20
OUTPUT_BATCH_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, prefetching input and coalescing small output batches.

    The JVM sends input as long as the worker's socket accepts it. Reading one batch at a time keeps
    the socket buffers full in both directions, which hangs the connection on some kernels.
    """

    def apply_buffered(batches: Batches) -> Batches:
        results = func(chain.from_iterable(_buffer_batches(batches, READ_AHEAD_BYTES)))
        yield from map(pa.concat_batches, _buffer_batches(results, OUTPUT_BATCH_BYTES))

    return df.mapInArrow(apply_buffered, schema)


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists of consecutive batches totalling about ``target_bytes``.

    The list is reused, so each result is valid only until the next is requested.
    """
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= target_bytes:
            yield buffer
            buffer.clear()
            size = 0
    if buffer:
        yield buffer
