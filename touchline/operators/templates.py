"""Coach-defined style clusters, where each template is a predefined centroid for one position.

``roster`` is a table with one row per player.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import vectors
from touchline.functions.style import squared_distance, style_point, style_vector
from touchline.operators.cellwise import map_cells
from touchline.operators.clustering import ITERATIONS
from touchline.operators.pools import by_position, pool_members
from touchline.operators.skew import lookup_join
from touchline.schema import STYLE_RATINGS
from touchline.sources.folders import checkpoint_to_shared_folder

# Holds either a centroid or a partial sum of member vectors, along with the member count.
CENTRE_SCHEMA = "cell string, id bigint, vector array<double>, members bigint"
BLOCK_SCHEMA = "cell string, id bigint, block binary"


def assign_templates(roster: DataFrame, templates: DataFrame) -> DataFrame:
    """``position, player_id, template_id, distance``: each player's nearest template per tag.

    Ties go to the lowest template id. Tags without templates are left out.
    """
    centres = templates.select("position", "template_id", style_point().alias("centre"))
    pairs = lookup_join(
        by_position(roster, style_point().alias("point")), centres, ["position"]
    )
    return (
        pairs.withColumn("distance", squared_distance("point", "centre"))
        .groupBy("player_id", "position")
        .agg(F.min(F.struct("distance", "template_id")).alias("nearest"))
        .select("position", "player_id", "nearest.template_id", "nearest.distance")
    )


def template_silhouettes(roster: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the member count, ``cost`` and mean ``silhouette`` of each non-empty template.

    A player's mean squared distance to a cluster equals the squared distance to its mean plus its
    variance, which avoids pairwise player comparisons.
    """
    points = roster.select("player_id", style_point().alias("point"))
    members = checkpoint_to_shared_folder(
        assign_templates(roster, templates).join(points, "player_id")
    )
    mean_exprs = ", ".join(f"avg(point.{name}) AS {name}" for name in STYLE_RATINGS)
    clusters = members.groupBy("position", F.col("template_id").alias("group_id")).agg(
        F.count("*").alias("size"),
        F.expr(f"struct({mean_exprs}) AS mean"),
        F.avg("distance").alias("mean_distance"),
    )
    # Use the same identity to derive the variance from the distances to the template.
    centres = templates.select("template_id", style_point()).toDF("group_id", "centre")
    variance = F.col("mean_distance") - squared_distance("mean", "centre")
    clusters = (
        clusters.join(centres, "group_id")
        .withColumn("variance", variance)
        .drop("centre")
    )

    is_own_cluster = F.col("group_id") == F.col("template_id")
    intra_cluster_distance = F.try_divide(
        F.col("to_group") * F.col("size"), F.col("size") - 1
    )
    player_distances = (
        lookup_join(members, checkpoint_to_shared_folder(clusters), ["position"])
        .withColumn("to_group", squared_distance("point", "mean") + F.col("variance"))
        .groupBy("player_id", "template_id", "position", "distance")
        .agg(
            F.max(F.when(is_own_cluster, intra_cluster_distance)).alias("within"),
            F.min(F.when(~is_own_cluster, F.col("to_group"))).alias("beyond"),
        )
    )
    silhouette = "coalesce(try_divide(beyond - within, greatest(within, beyond)), 0)"
    return player_distances.groupBy("template_id", "position").agg(
        F.count("*").alias("members"),
        F.sum("distance").alias("cost"),
        F.expr(f"avg(IF(beyond IS NULL, NULL, {silhouette})) AS silhouette"),
    )


def refine_templates(
    roster: DataFrame, templates: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Run k-means for all positions at once, using the templates as initial centroids.

    Returns each template's final ``centre`` value per ``rating`` and its ``members`` count from
    the last iteration. Templates with no members are left unchanged.
    """
    members = checkpoint_to_shared_folder(
        pool_members(roster).toDF("cell", "id", "vector")
    )
    centres = templates.select(
        F.col("position").alias("cell"),
        F.col("template_id").alias("id"),
        style_vector().cast("array<double>").alias("vector"),
        F.lit(0).cast("bigint").alias("members"),
    )
    centres = _run_kmeans(members, centres, iterations)
    ratings = F.explode(F.map_from_arrays(F.lit(list(STYLE_RATINGS)), "vector"))
    return centres.select(
        F.col("id").alias("template_id"),
        F.col("cell").alias("position"),
        ratings.alias("rating", "centre"),
        "members",
    )


def _run_kmeans(members: DataFrame, centres: DataFrame, iterations: int) -> DataFrame:
    """Run k-means, shuffling only the partial sums per centroid in each iteration.

    Player vectors are first packed into blocks, which makes each pass several times cheaper.
    """
    blocks = checkpoint_to_shared_folder(
        map_cells(members, centres, _pack_vector_blocks, BLOCK_SCHEMA)
    )
    sum_exprs = ", ".join(
        f"sum(get(vector, {index}))" for index in range(len(STYLE_RATINGS))
    )
    update_expr = (
        "IF(joined > 0, transform(sums, total -> total / joined), vector) AS vector"
    )
    for _ in range(iterations):
        totals = (
            map_cells(blocks, centres, _partial_sums, CENTRE_SCHEMA)
            .groupBy("id")
            .agg(
                F.expr(f"array({sum_exprs}) AS sums"), F.sum("members").alias("joined")
            )
        )
        centres = centres.join(totals, "id", "left")
        centres = checkpoint_to_shared_folder(
            centres.selectExpr("cell", "id", update_expr, "nvl(joined, 0) AS members")
        )
    return centres


def _pack_vector_blocks(
    members: pa.RecordBatch, centres: pa.RecordBatch | None
) -> Iterator[pa.RecordBatch]:
    """Serialise a batch of member vectors into one binary row, skipping pools without centroids."""
    if centres is not None:
        block = vectors.as_matrix(members["vector"]).astype(np.int32).tobytes()
        yield members.select(["cell", "id"])[:1].append_column(
            "block", pa.array([block])
        )


def _partial_sums(
    blocks: pa.RecordBatch, centres: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    centre_matrix = vectors.as_matrix(centres["vector"])
    ratings = (np.frombuffer(block.as_buffer(), np.int32) for block in blocks["block"])
    partials = [
        _sum_by_nearest_centre(
            flat.reshape(-1, centre_matrix.shape[1]).astype(float), centre_matrix
        )
        for flat in ratings
    ]
    sums, counts = map(sum, zip(*partials, strict=True))
    totals = {"vector": vectors.as_lists(sums), "members": counts}
    yield pa.record_batch({"cell": centres["cell"], "id": centres["id"], **totals})


def _sum_by_nearest_centre(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the points nearest to each centroid."""
    labels = vectors.nearest_centres(points, centres)
    k = len(centres)
    return vectors.sums_by_label(points, labels, k), np.bincount(labels, minlength=k)
