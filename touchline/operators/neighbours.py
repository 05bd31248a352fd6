"""Nearest-neighbour search within position pools that scales to one query per player.

Queries and candidates use the point schema from ``cells``. Each query is routed only to cells that
could contain a match, and each cell returns only its hits, which avoids a cross join of the pool.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import vectors
from touchline.operators.cells import CellIndex
from touchline.operators.cellwise import CellFunction
from touchline.operators.grouping import top_per_key
from touchline.operators.sizes import measured
from touchline.operators.skew import lookup_join
from touchline.sources.folders import checkpoint_to_shared_folder

HIT_SCHEMA = (
    "position string, query_id bigint, id bigint, distance double, reach_share double"
)
CALIBRATION_QUERIES_PER_POOL = 200


class NeighbourSearch:
    """Finds ``position, query_id, id, distance`` rows that include each query's ``count`` nearest.

    The caller ranks them by distance, then id. A query's own cell gives an upper bound on its
    search radius, and the cells within that radius, or a fraction of it, are searched. Queries
    that already have a ``radius`` (an upper bound on the squared distance) skip the bounding step.
    """

    def __init__(self, queries: DataFrame, candidates: DataFrame, count: int):
        # Among candidates with identical vectors, only the lowest ids can rank among the nearest.
        dedup_keys = [F.xxhash64("vector"), "position", "vector"]
        index = CellIndex.build(
            top_per_key(candidates, dedup_keys, ["id"], count).drop("rank"), count
        )
        if "radius" not in queries.columns:
            queries = queries.withColumn("radius", F.lit(math.inf))
            if index.levels:
                located = checkpoint_to_shared_folder(index.locate(queries))
                narrow_fn = partial(_narrow_radius, count=count)
                queries = index.search(located, narrow_fn, located.schema)
        self._index = index
        self._queries = checkpoint_to_shared_folder(queries)
        self._count = count

    def exact(self) -> DataFrame:
        """Run an exact search over the full radius."""
        return self._search(self._queries, F.lit(1.0)).drop("reach_share")

    def calibrate(self, recall: float) -> DataFrame:
        """Find the smallest radius fraction (``share``) that achieves ``recall`` per ``position``.

        The ground truth is an exact search on a sample of each pool's queries.
        ``estimated_recall`` is the recall achieved on that sample.
        """
        hits = self._search(self._sample, F.lit(1.0))
        ground_truth = top_per_key(
            hits, ["query_id", "position"], ["distance", "id"], self._count
        )
        return measured(
            ground_truth.groupBy("position")
            .agg(F.sort_array(F.collect_list("reach_share")).alias("needs"))
            .withColumn(
                "share", F.expr(f"needs[int(ceil({recall}D * (size(needs) - 1)))]")
            )
            .selectExpr(
                "position",
                "share",
                "size(filter(needs, need -> need <= share)) / size(needs) AS estimated_recall",
            )
        )

    def within(self, calibration: DataFrame) -> DataFrame:
        """Run an approximate search using each pool's radius fraction from ``calibrate``."""
        queries = _with_radius_fraction(self._queries, calibration)
        return self._search(queries, F.col("share")).drop("reach_share")

    def effort(self, calibration: DataFrame | None = None) -> DataFrame:
        """Estimate ``compared_share``, the fraction of query-candidate pairs compared per position.

        The estimate uses the sample. It is for ``within`` if given a calibration, else ``exact``.
        """
        sample = self._sample.withColumn("share", F.lit(1.0))
        if calibration is not None:
            sample = _with_radius_fraction(self._sample, calibration)
        cell_sizes = self._index.sizes
        return (
            self._index.visit(sample, _scaled_radius(F.col("share")))
            .join(cell_sizes, ["cell", "position"])
            .groupBy("position")
            .agg((F.sum("count") / F.count_distinct("id")).alias("compared"))
            .join(
                cell_sizes.groupBy("position").agg(F.sum("count").alias("candidates")),
                "position",
            )
            .selectExpr("position", "compared / candidates AS compared_share")
        )

    @cached_property
    def _sample(self) -> DataFrame:
        hash_order = [F.xxhash64("id"), "id"]
        sample = top_per_key(
            self._queries, ["position"], hash_order, CALIBRATION_QUERIES_PER_POOL
        )
        return checkpoint_to_shared_folder(sample.drop("rank"))

    def _search(self, queries: DataFrame, radius_fraction: Column) -> DataFrame:
        route_queries = partial(
            self._index.visit, reach=_scaled_radius(radius_fraction)
        )
        search_fn = partial(_find_hits, count=self._count)
        return self._index.search(queries, search_fn, HIT_SCHEMA, route_queries)


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """Return the unique pairs of points in each pool with squared distance at most ``radius``.

    Points must be distinct within their pool. The columns are ``position, low, high, distance``.
    """
    return (
        _search_within_radius(points, radius, _find_hits, HIT_SCHEMA)
        .filter("query_id != id")
        .select(
            "position",
            F.least("query_id", "id").alias("low"),
            F.greatest("query_id", "id").alias("high"),
            "distance",
        )
        .distinct()
    )


def links_within(points: DataFrame, radius: float) -> DataFrame:
    """Return ``low, high`` edges with the same connected components as ``pairs_within``.

    For a dense group, the number of edges per cell is linear rather than quadratic.
    """
    return _search_within_radius(points, radius, _find_links, "low bigint, high bigint")


def _with_radius_fraction(queries: DataFrame, calibration: DataFrame) -> DataFrame:
    radius_fractions = calibration.select("position", "share")
    return lookup_join(queries, radius_fractions, ["position"], part_of=calibration)


def _scaled_radius(radius_fraction: Column) -> Column:
    return F.nanvl(F.sqrt("radius") * radius_fraction, F.lit(math.inf))


def _search_within_radius(
    points: DataFrame, radius: float, search_fn: CellFunction, schema: str
) -> DataFrame:
    index = CellIndex.build(points.select("position", "id", "vector"))
    queries = index.points.withColumns(
        {"home": F.col("cell"), "radius": F.lit(float(radius))}
    )

    def route_queries(df: DataFrame) -> DataFrame:
        # Distance is symmetric, so each pair of neighbouring cells is searched in one direction.
        return index.visit(df, F.sqrt("radius")).filter("cell >= home").drop("home")

    return index.search(queries, search_fn, schema, route_queries)


def _close_pairs(
    queries: pa.RecordBatch, points: pa.RecordBatch | None, count: int | None
):
    if points is None:
        return ()
    left = vectors.as_matrix(queries["vector"])
    right = vectors.as_matrix(points["vector"])
    return vectors.close_pairs(left, right, queries["radius"].to_numpy(), count)


def _narrow_radius(
    queries: pa.RecordBatch, points: pa.RecordBatch | None, count: int
) -> Iterator[pa.RecordBatch]:
    """Shrink each query's radius to cover the ``count`` nearest points in its own cell."""
    if points is None:
        yield queries
        return
    left = vectors.as_matrix(queries["vector"])
    right = vectors.as_matrix(points["vector"])
    radius = vectors.covering_radius(left, right, count)
    radius_idx = queries.schema.get_field_index("radius")
    yield queries.set_column(
        radius_idx, queries.schema.field(radius_idx), pa.array(radius)
    )


def _find_hits(
    queries: pa.RecordBatch, points: pa.RecordBatch | None, count: int | None = None
) -> Iterator[pa.RecordBatch]:
    gap = queries["gap"].to_numpy()
    search_radius = queries["reach"].to_numpy()
    radius_fraction = np.divide(
        gap, search_radius, out=np.zeros_like(gap), where=gap > 0
    )
    for query_idx, point_idx, distance in _close_pairs(queries, points, count):
        yield pa.record_batch(
            {
                "position": queries["position"].take(query_idx),
                "query_id": queries["id"].take(query_idx),
                "id": points["id"].take(point_idx),
                "distance": distance,
                "reach_share": radius_fraction[query_idx],
            }
        )


def _find_links(
    queries: pa.RecordBatch, points: pa.RecordBatch | None
) -> Iterator[pa.RecordBatch]:
    for query_idx, point_idx, _ in _close_pairs(queries, points, None):
        endpoints = (
            queries["id"].to_numpy()[query_idx],
            points["id"].to_numpy()[point_idx],
        )
        nodes, roots = vectors.find_connected_components(*endpoints)
        is_non_root = nodes != roots
        yield pa.record_batch({"low": roots[is_non_root], "high": nodes[is_non_root]})
