"""Process texts in Python using Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.operators.batches import Batches, map_batches

SLICE_BYTES = 8 << 20


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], added_ddl: str
) -> DataFrame:
    """Apply ``func`` to a few megabytes of ``text`` at a time, never splitting a single text.

    ``text`` must be non-null. ``func`` must return the other input columns followed by those
    declared in ``added_ddl``.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_ddl)])
    return map_batches(df, lambda batches: func(_slice_batches(batches)), schema)


def append_columns(
    batch: pa.RecordBatch, **arrays: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch(
        dict(zip(batch.schema.names, batch.columns, strict=True)) | arrays
    )


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        _, starts = np.unique(slice_ids, return_index=True)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
