"""Cogroup rows with the bounded set of entries that have the same ``cell`` key.

A join would materialize every pair. Instead, a NumPy function receives a batch of a cell's rows
and all of that cell's entries, and returns only its results. Rows are streamed in batches, so
there is no limit on the number of rows per cell.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.batches import Batches, map_batches
from touchline.operators.sizes import fits_broadcast
from touchline.operators.skew import hot_keys, replicate_for_salts, add_salt
from touchline.session import get_parallelism

# Takes a batch of one cell's rows and that cell's entries sorted by ``id`` (None if it has none).
CellFunction = Callable[
    [pa.RecordBatch, pa.RecordBatch | None], Iterable[pa.RecordBatch]
]


def map_cells(
    rows: DataFrame, entries: DataFrame, func: CellFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` per cell, broadcasting ``entries`` if small enough and shuffling otherwise.

    Both DataFrames must have ``cell`` and ``id`` columns, and both may be evaluated twice.
    """
    if not fits_broadcast(entries):
        return shuffle_cells(rows, entries, func, schema, hot_keys(rows, ["cell"]))
    broadcast_entries = rows.sparkSession.sparkContext.broadcast(
        entries.toArrow().sort_by("id")
    )

    def apply_per_cell(batches: Batches) -> Batches:
        entry_batches = broadcast_entries.value.combine_chunks().to_batches()
        entries_by_cell = {
            cell: group
            for batch in entry_batches
            for cell, group in _split_by_cell(batch)
        }
        for batch in batches:
            for cell, group in _split_by_cell(batch):
                yield from func(group, entries_by_cell.get(cell))

    return map_batches(rows, apply_per_cell, schema)


def shuffle_cells(
    rows: DataFrame,
    entries: DataFrame,
    func: CellFunction,
    schema: StructType | str,
    hot_cells: DataFrame | None,
    cell_count: int | None = None,
) -> DataFrame:
    """Shuffle both inputs by cell and apply ``func``, salting ``hot_cells`` (from ``hot_keys``)."""
    num_partitions = get_parallelism(
        rows.sparkSession, cell_count if hot_cells is None else None
    )
    rows = rows.select("cell", "id", F.struct("*").alias("row"))
    entries = entries.select("cell", "id", F.struct("*").alias("entry"))
    if hot_cells is None:
        tagged = rows.unionByName(entries, allowMissingColumns=True)
    else:
        rows = add_salt(rows, ["cell"], hot_cells, ["id"], "salt")
        entries = replicate_for_salts(entries, ["cell"], hot_cells, "salt")
        tagged = rows.unionByName(entries, allowMissingColumns=True)
        tagged = tagged.withColumn("cell", F.concat_ws("#", "cell", "salt"))

    def apply_per_cell(batches: Batches) -> Batches:
        current_cell, entry_batches = None, []
        for batch in batches:
            for cell, group in _split_by_cell(batch):
                if cell != current_cell:
                    current_cell, entry_batches = cell, []
                num_entries = group["row"].null_count
                if num_entries:
                    entry_batches.append(
                        pa.RecordBatch.from_struct_array(group["entry"][:num_entries])
                    )
                if num_entries < len(group):
                    row_batch = pa.RecordBatch.from_struct_array(
                        group["row"][num_entries:]
                    )
                    yield from func(
                        row_batch,
                        pa.concat_batches(entry_batches) if entry_batches else None,
                    )

    # Entries sort before rows within each cell. The hash only makes the sort cheaper.
    entry_id = F.when(F.isnull("row"), F.col("id"))
    ordered = (
        tagged.repartition(num_partitions, "cell")
        .sortWithinPartitions(F.xxhash64("cell"), "cell", entry_id.asc_nulls_last())
        .select("cell", "entry", "row")
    )
    return map_batches(ordered, apply_per_cell, schema)


def _split_by_cell(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(cell, rows)`` in order of first appearance, preserving row order within a cell."""
    cells = pc.dictionary_encode(batch["cell"])
    codes = cells.indices.to_numpy()
    if (np.diff(codes) < 0).any():
        batch = batch.take(np.argsort(codes, kind="stable"))
    bounds = [0, *np.bincount(codes).cumsum()]
    for cell, (start, stop) in zip(
        cells.dictionary.to_pylist(), pairwise(bounds), strict=True
    ):
        yield cell, batch[start:stop]
