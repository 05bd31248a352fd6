"""Cut every position pool into cells of similar styles, each small enough for one task.

A crowded cell gets a handful of pivots, fitted on a sample of it, and each of its points moves to
the child cell of the nearest pivot; this repeats until no cell is crowded. The planes halfway
between pivots bound the cells. Each plane is then pushed back until it touches the cell's own
points, so a search can rule out cells that lie beyond a distance without ever losing a point.

Points are rows of ``position``, an ``id`` that is unique within it, and a ``vector``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions import vectors
from touchline.functions.kmeans import kmeans
from touchline.operators.cellwise import CellFunction, map_cells, shuffle_cells
from touchline.operators.sizes import measured
from touchline.operators.skew import SAMPLES_AT_HOT_THRESHOLD, hot_keys, lookup_join
from touchline.session import cell_size, get_parallelism, rows_per_task
from touchline.sources.folders import checkpoint_to_shared_folder, checkpointed_with

MAX_CHILDREN = 256
# Children come out uneven. Planning them this full spares most pools another level.
TARGET_FILL_RATIO = 1 / 3
SAMPLE_PER_CHILD = 48
MIN_SAMPLE_PER_CHILD = 5
PIVOT_ITERATIONS = 8
OUTPUT_BATCH_ROWS = 20_000


def root_cell() -> Column:
    """The name of the cell that holds a whole pool. Its children add '/0', '/1' and so on."""
    return F.hex("position")


@dataclass(frozen=True)
class CellIndex:
    """Checkpointed ``points`` with their ``cell``, the cells' ``sizes`` and each level's pivots."""

    points: DataFrame
    sizes: DataFrame
    cell_count: int
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, points: DataFrame, most_copies: int = 1) -> Self:
        """Index points of which at most ``most_copies`` in a pool have the same vector."""
        capacity = max(cell_size(points.sparkSession), 4 * most_copies)
        points = checkpoint_to_shared_folder(points.withColumn("cell", root_cell()))
        levels = []
        while True:
            is_crowded = F.col("count") > capacity
            sizes, (cell_count, crowded_count) = checkpointed_with(
                points.groupBy("cell", "position").count(),
                F.count("*"),
                F.count_if(is_crowded),
            )
            if not crowded_count:
                return cls(points, sizes, cell_count, tuple(levels))
            tasks = get_parallelism(points.sparkSession, crowded_count)
            crowded = sizes.filter(is_crowded).drop("position")
            levels.append(_choose_pivots(points, crowded, capacity, tasks))
            points = checkpoint_to_shared_folder(
                map_cells(points, levels[-1], _assign_to_nearest_child, points.schema)
            )

    def locate(self, queries: DataFrame) -> DataFrame:
        """Add to each query the ``cell`` in which its vector lies."""
        queries = queries.withColumn("cell", root_cell())
        for pivots in self.levels:
            queries = map_cells(
                queries, pivots, _assign_to_nearest_child, queries.schema
            )
        return queries

    def visit(self, queries: DataFrame, reach: Column) -> DataFrame:
        """Repeat each query for every ``cell`` that may hold a point within ``reach`` of it.

        ``reach`` is a plain, not a squared, distance. The added ``gap`` is a lower bound on the
        distance to the cell, and is 0 for the query's own.
        """
        queries = queries.withColumns(
            {"cell": root_cell(), "reach": reach, "gap": F.lit(0.0)}
        )
        for pivots in self._bounded_levels:
            queries = map_cells(
                queries, pivots, _route_to_children_in_range, queries.schema
            )
        return queries

    def search(
        self,
        queries: DataFrame,
        function: CellFunction,
        schema: StructType | str,
        visits: Callable[[DataFrame], DataFrame] = lambda located: located,
    ) -> DataFrame:
        """Apply ``function`` to each cell's points and the ``visits`` that the queries pay it.

        A cell with too many visits, as a sample of the queries shows, is shared by several tasks.
        """
        limit = rows_per_task(queries.sparkSession)
        sightings = min(SAMPLES_AT_HOT_THRESHOLD, limit)
        hot = hot_keys(
            visits(queries.sample(sightings / limit, seed=0)), ["cell"], sightings
        )
        return shuffle_cells(
            visits(queries), self.points, function, schema, hot, self.cell_count
        )

    @cached_property
    def _bounded_levels(self) -> list[DataFrame]:
        """The pivots with their clearances, which only an index that is searched pays for."""
        return [
            _with_margins(self.points, *level) for level in enumerate(self.levels, 1)
        ]


def _choose_pivots(
    points: DataFrame, crowded: DataFrame, capacity: int, tasks: int
) -> DataFrame:
    """Pivots for the crowded cells. The sample only shapes the children; no point is lost."""
    children = F.least(
        F.ceil(F.col("count") / (TARGET_FILL_RATIO * capacity)), F.lit(MAX_CHILDREN)
    )
    drawn = (
        F.pmod(F.xxhash64("cell", "id"), "count") < F.col("children") * SAMPLE_PER_CHILD
    )
    return measured(
        lookup_join(points, crowded.withColumn("children", children), ["cell"])
        .filter(drawn)
        .select("cell", "children", "vector")
        .repartition(tasks, "cell")
        .groupBy("cell")
        .applyInArrow(
            _fit_pivots, "cell string, id bigint, child string, vector array<double>"
        )
    )


def _fit_pivots(sample: pa.Table) -> pa.Table:
    cell = sample["cell"][0].as_py()
    points, copies = np.unique(
        vectors.as_matrix(sample["vector"]), axis=0, return_counts=True
    )
    count = min(sample["children"][0].as_py(), len(points))
    labels, pivots = kmeans(points, copies.astype(float), count, 0, PIVOT_ITERATIONS)
    # Outliers get no cell of their own: one with too few points cannot limit a search from it.
    well_filled = np.bincount(labels, copies) >= MIN_SAMPLE_PER_CHILD
    if well_filled.sum() > 1:
        pivots = pivots[well_filled]
    return pa.table(
        {
            "cell": [cell] * len(pivots),
            "id": np.arange(len(pivots)),
            "child": [f"{cell}/{number}" for number in range(len(pivots))],
            "vector": vectors.as_lists(pivots),
        }
    )


def _with_margins(points: DataFrame, depth: int, pivots: DataFrame) -> DataFrame:
    """Add to each pivot of a level its child's ``clearances``, one for each pivot of the same cell.

    A clearance is the least by which a point of the child is further, in squared distance, from
    the other pivot than from its own. It is infinite for a child without points.
    """
    own = (
        F.split_part("cell", F.lit("/"), F.lit(depth + 1))
        .try_cast("bigint")
        .alias("own")
    )
    parent = F.substring_index("cell", "/", depth).alias("cell")
    residents = points.select(parent, own, "id", "vector").filter("own IS NOT NULL")
    schema = "cell string, id bigint, clearances array<double>"
    clearances = (
        map_cells(residents, pivots, _min_margins, schema)
        .select("cell", "id", F.posexplode("clearances").alias("other", "clearance"))
        .groupBy("cell", "id", "other")
        .agg(F.min("clearance").alias("clearance"))
        .groupBy("cell", "id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(other, clearance))).clearance AS clearances"
            )
        )
    )
    return measured(pivots.join(clearances, ["cell", "id"]))


def _min_margins(
    rows: pa.RecordBatch, pivots: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    points, centres = _centre_vectors(rows, pivots)
    own, distances = rows["own"].to_numpy(), vectors.relative_distances(points, centres)
    scale = vectors.squared_norms(points) + vectors.squared_norms(centres).max()
    to_own = (
        distances[np.arange(len(rows)), own]
        + vectors.DOUBLE_PRECISION_TOLERANCE * scale
    )
    distances -= to_own[:, None]
    least = np.array(
        [distances[own == at].min(0, initial=np.inf) for at in range(len(pivots))]
    )
    yield pivots.select(["cell", "id"]).append_column(
        "clearances", vectors.as_lists(least)
    )


def _assign_to_nearest_child(
    rows: pa.RecordBatch, pivots: pa.RecordBatch | None
) -> Iterator[pa.RecordBatch]:
    if pivots is None:
        yield rows
        return
    nearest = vectors.relative_distances(*_centre_vectors(rows, pivots)).argmin(1)
    yield _replace(rows, cell=pivots["child"].take(nearest))


def _route_to_children_in_range(
    rows: pa.RecordBatch, pivots: pa.RecordBatch | None
) -> Iterator[pa.RecordBatch]:
    if pivots is None:
        yield rows
        return
    points, centres = _centre_vectors(rows, pivots)
    reach = rows["reach"].to_numpy()
    distances = vectors.relative_distances(points, centres)
    nearest = distances.argmin(1)
    homes, home_of = np.unique(nearest, return_inverse=True)
    apart = np.linalg.norm(centres[homes, None] - centres, axis=2)[home_of]

    # A child lies beyond the plane halfway between its pivot and the nearest one, by its clearance.
    scale = (
        vectors.squared_norms(points) + vectors.squared_norms(centres).max() + reach**2
    )
    excess = (
        distances
        - (distances.min(1) + vectors.DOUBLE_PRECISION_TOLERANCE * scale)[:, None]
    )
    excess += vectors.as_matrix(pivots["clearances"]).T[nearest]
    is_beyond = (excess > 0) & (apart > 0)
    to_plane = np.divide(excess, 2 * apart, out=np.zeros_like(excess), where=is_beyond)
    gaps = np.maximum(to_plane, rows["gap"].to_numpy()[:, None])

    visits = np.argwhere(gaps <= reach[:, None])
    for start in range(0, len(visits), OUTPUT_BATCH_ROWS):
        row, child = visits[start : start + OUTPUT_BATCH_ROWS].T
        cells = pivots["child"].take(child)
        yield _replace(rows.take(row), cell=cells, gap=pa.array(gaps[row, child]))


def _centre_vectors(
    rows: pa.RecordBatch, pivots: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    centres = vectors.as_matrix(pivots["vector"])
    origin = np.median(centres, axis=0)
    return vectors.as_matrix(rows["vector"]) - origin, centres - origin


def _replace(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    values = [columns.get(name, batch[name]) for name in batch.schema.names]
    return pa.RecordBatch.from_arrays(values, schema=batch.schema)
