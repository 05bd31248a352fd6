"""Exact nearest candidates of any number of targets, compared block by block.

Candidates stream past the targets of their position in batches. A batch returns only each target's
best few, so pairs never become rows. While the targets fit a broadcast, no candidate is shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions import vectors
from touchline.functions.style import style_vector
from touchline.operators.cellwise import map_cells
from touchline.operators.pools import by_position
from touchline.operators.sizes import get_cached_size, measured
from touchline.schema import STYLE_RATINGS
from touchline.session import cell_size

HIT_SCHEMA = "target_id bigint, distance double, player_id bigint"


def nearest_candidates(
    targets: DataFrame,
    candidates: DataFrame,
    count: int,
    *,
    variances: Sequence[float | None] | None = None,
    below: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``target_id, distance, player_id`` and ``carry``, covering each target's ``count`` nearest.

    A candidate is another player who shares a tag and, if given, has less in the column ``below``.
    Each squared difference is divided by its rating's variance; one without variance is left out.
    A player may have several candidate rows. The caller picks among them and ranks the players.
    """
    limit = [F.col(below).alias("limit")] if below else []
    columns = [style_vector().alias("vector"), *limit]
    wanted, lots = _bucket_targets(
        by_position(targets, *columns).withColumnRenamed("player_id", "id")
    )
    offered = (
        by_position(candidates, *columns, *carry)
        .withColumnRenamed("player_id", "id")
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
        .withColumn("cell", _cell_key(F.col("lot")))
    )

    variances = variances or [1.0] * len(STYLE_RATINGS)
    divisors = np.array([variance or math.inf for variance in variances])
    search = partial(_search_block, count=count, divisors=divisors, carry=carry)
    schema = StructType(
        [*StructType.fromDDL(HIT_SCHEMA), *offered.select(*carry).schema]
    )
    return map_cells(offered, wanted, search, schema)


def _bucket_targets(wanted: DataFrame) -> tuple[DataFrame, int]:
    """Deal each position's targets into cells that one task can hold, and say into how many."""
    capacity = cell_size(wanted.sparkSession)
    wanted = measured(wanted.withColumn("cell", _cell_key(F.lit(0))))
    if get_cached_size(wanted).rows <= capacity:
        return wanted, 1
    largest = wanted.groupBy("position").count().agg(F.max("count")).first()[0]
    lots = math.ceil(largest / capacity)
    return (
        wanted.withColumn("cell", _cell_key(F.pmod(F.xxhash64("id"), F.lit(lots)))),
        lots,
    )


def _cell_key(lot: Column) -> Column:
    return F.concat_ws("/", F.hex("position"), lot)


def _search_block(
    offered: pa.RecordBatch,
    wanted: pa.RecordBatch | None,
    count: int,
    divisors: np.ndarray,
    carry: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    if wanted is None:
        return
    ids = offered["id"].to_numpy()
    points = vectors.as_matrix(offered["vector"])
    scaled = points / np.sqrt(divisors)
    # This many rows are sure to hold the best row of each of the nearest players.
    keep = min(count * np.unique(ids, return_counts=True)[1].max(), len(ids))
    step = max(1, vectors.DISTANCES_PER_BATCH // len(ids))
    for start in range(0, len(wanted), step):
        targets = wanted[start : start + step]
        allowed = targets["id"].to_numpy()[:, None] != ids
        if "limit" in offered.schema.names:
            allowed &= (
                offered["limit"].to_numpy() < targets["limit"].to_numpy()[:, None]
            )
        queries = vectors.as_matrix(targets["vector"])
        target, row = _prune_candidate_pairs(
            queries / np.sqrt(divisors), scaled, allowed, keep
        )

        distance = (np.square(queries[target] - points[row]) / divisors).cumsum(axis=1)[
            :, -1
        ]
        best = np.lexsort((ids[row], distance, target))
        best = best[np.arange(len(best)) - np.searchsorted(target, target) < keep]
        hits = {
            "target_id": targets["id"].take(target[best]),
            "distance": distance[best],
        }
        found = offered.select(["id", *carry]).take(row[best]).columns
        yield pa.record_batch(
            hits | dict(zip(["player_id", *carry], found, strict=True))
        )


def _prune_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, allowed: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """The allowed pairs that a matrix product cannot rule out of a query's ``keep`` nearest."""
    rough = np.where(allowed, vectors.relative_distances(queries, points), np.inf)
    magnitude = vectors.squared_norms(queries) + vectors.squared_norms(points).max()
    cutoff = (
        np.partition(rough, keep - 1)[:, keep - 1]
        + vectors.DOUBLE_PRECISION_TOLERANCE * magnitude
    )
    return np.nonzero(allowed & (rough <= cutoff[:, None]))
