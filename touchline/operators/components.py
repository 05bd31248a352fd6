"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.vectors import find_connected_components
from touchline.operators.sizes import get_cached_size, measured
from touchline.operators.skew import salted_join
from touchline.session import rows_per_task
from touchline.sources.folders import checkpoint_to_shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``low, high`` with its ``component``, the id of a member node.

    The graph is contracted iteratively: every node merges into the neighbour that comes first in a
    pseudo-random order. Each round removes a constant fraction of the nodes, regardless of path
    length. Once the remaining edges fit in one task, that task resolves the components locally.
    """
    edges = measured(_normalize_links(edges))
    contractions = []
    while get_cached_size(edges).rows > rows_per_task(edges.sparkSession):
        leaders = measured(_choose_representatives(edges, seed=len(contractions)))
        contractions.append(leaders)
        contracted = edges
        for endpoint in ("low", "high"):
            leader_map = leaders.withColumnRenamed("node", endpoint)
            contracted = salted_join(
                contracted,
                leader_map,
                [endpoint],
                spread_by=["low", "high"],
                census=edges,
            )
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = measured(_normalize_links(contracted))

    components = edges.coalesce(1).mapInArrow(
        _resolve_components_locally, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        component_map = checkpoint_to_shared_folder(components).withColumnRenamed(
            "node", "leader"
        )
        components = salted_join(
            leaders, component_map, ["leader"], "left", spread_by=["node"]
        )
        components = components.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_links(edges: DataFrame) -> DataFrame:
    endpoints = F.least("low", "high").alias("low"), F.greatest("low", "high").alias(
        "high"
    )
    return edges.filter("low != high").select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    low_has_min_hash = F.xxhash64(F.lit(seed), "low") < F.xxhash64(F.lit(seed), "high")
    min_hash_node = F.when(low_has_min_hash, F.col("low")).otherwise(F.col("high"))
    return (
        edges.select(
            F.explode(F.array("low", "high")).alias("node"),
            min_hash_node.alias("leader"),
        )
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, component_ids = find_connected_components(
            edges["low"].to_numpy(), edges["high"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": component_ids})
