"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots, in order. Similar vectors have nearly the same
pivots, so candidate pairs are vectors that appear in the same inverted list and share enough
pivots. Only candidates are verified by cosine similarity. Pairs are never shuffled: each task emits
a link count and one leader per vector, so its output is linear in the size of a duplicate group.

A pivot's core consists of the vectors that have it as their nearest pivot and lie within half the
threshold angle of it. By the triangle inequality they form a clique, so their links are counted
directly, and pairwise verification is needed only against vectors outside the core. The cost of a
very large group of near duplicates is therefore linear rather than quadratic.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.vectors import find_connected_components
from touchline.llm.linking import BLOCK_ROWS, assign_block_pairs, with_component_ids
from touchline.operators.batches import Batches, map_batches
from touchline.operators.sizes import measured
from touchline.operators.skew import lookup_join, salted_join
from touchline.session import get_parallelism
from touchline.sources.folders import checkpoint_to_shared_folder

MIN_COSINE = 0.98
# Pivot spacing in multiples of the threshold angle. Closer pivots could split a duplicate group.
PIVOT_SPACING = 3
# Maximum number of pivots in an inverted list key, so that the key fits in a 64-bit integer.
MAX_LIST_DEPTH = 4
VECTORS_PER_BATCH = 2048
# Prevents rounding errors from assigning a borderline vector to a core.
CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the index, which is fitted on up to ``sample_size`` vectors but covers them all.

    ``recall`` is the fraction of pairs exactly at the cosine threshold that must become candidates.
    Recall is higher for more similar pairs.
    """

    pivots: int = 1024
    permutation_length: int = 10
    sample_size: int = 4096
    recall: float = 0.995
    block_rows: int = BLOCK_ROWS


@dataclass(frozen=True)
class PivotIndex:
    """Unit-length pivots, the permutation length, and the minimum overlap for a candidate pair."""

    pivots: np.ndarray
    length: int
    min_shared: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_cosine: float, settings: IndexSettings
    ) -> Self:
        """Select well-spaced pivots from unit vectors and calibrate the minimum pivot overlap.

        Each pivot is the normalised centroid of a sampled vector and its near duplicates.
        """
        spacing_cosine = math.cos(
            min(PIVOT_SPACING * math.acos(min_cosine), math.pi / 3)
        )
        eligible, pivots = np.ones(len(sample), bool), []
        while eligible.any() and len(pivots) < settings.pivots:
            seed_idx = eligible.argmax()
            cosines = sample @ sample[seed_idx]
            cosines[seed_idx] = math.inf
            centroid = sample[cosines >= max(min_cosine, spacing_cosine)].sum(axis=0)
            pivots.append(centroid / np.linalg.norm(centroid))
            eligible &= cosines < spacing_cosine
        index = cls(
            np.array(pivots),
            min(settings.permutation_length, len(pivots)),
            min_shared=1,
        )

        sample_perms = index.permutations(sample)
        rotated_perms = index.permutations(_rotate_to_cosine(sample, min_cosine))
        overlap = (sample_perms[:, :, None] == rotated_perms[:, None, :]).sum(
            axis=(1, 2)
        )
        overlap_at_recall = np.quantile(overlap, 1 - settings.recall, method="lower")
        return cls(
            index.pivots,
            index.length,
            max(1, min(int(overlap_at_recall), index.length // 2)),
        )

    def permutations(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        distances = -(unit_vectors @ self.pivots.T)
        nearest = np.argpartition(distances, self.length - 1, axis=1)[:, : self.length]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)

    def cores(
        self, unit_vectors: np.ndarray, nearest_pivot: np.ndarray, min_cosine: float
    ) -> pa.Array:
        """Return each vector's ``nearest_pivot`` if within half the threshold angle, else null."""
        cosines = (unit_vectors * self.pivots[nearest_pivot]).sum(axis=1)
        return pa.array(
            nearest_pivot, mask=cosines < math.sqrt((1 + min_cosine) / 2) + CORE_MARGIN
        )

    def list_depth(self, num_vectors: int, block_rows: int) -> int:
        """Choose how many pivots per key keep inverted lists short. Candidates are unaffected."""
        max_depth = min(self.min_shared, MAX_LIST_DEPTH)
        for depth in range(1, max_depth):
            selectivity = math.comb(self.length, depth) / math.comb(
                len(self.pivots), depth
            )
            if num_vectors * selectivity <= block_rows:
                return depth
        return max_depth

    def lists(self, sorted_pivots: Column, depth: int) -> Column:
        """Return a vector's inverted list keys, given its pivot indices in ascending order.

        A candidate pair is matched in the list keyed by its lowest shared pivots. The remaining
        shared pivots must sort after those, so a vector's highest pivots need not be indexed.
        """
        position_sets = combinations(
            range(self.length - self.min_shared + depth), depth
        )
        pivot_sets = (
            [sorted_pivots[i].cast("long") for i in positions]
            for positions in position_sets
        )
        base = len(self.pivots)
        return F.array(
            *(
                reduce(lambda acc, pivot: acc * base + pivot, pivots)
                for pivots in pivot_sets
            )
        )

    def candidates(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a boolean mask of the posting pairs that share enough pivots.

        A pair matches only in its first common list. Pairs within the same core are excluded.
        """
        membership = np.zeros((len(self.pivots), len(right)), np.uint8)
        membership[_to_matrix(right["permutation"]), np.arange(len(right))[:, None]] = 1
        list_keys = left["list"].to_numpy()
        last_key_pivot = list_keys % len(self.pivots)
        overlap = np.zeros((len(left), len(right)), np.uint8)
        prefix_overlap = np.zeros_like(overlap)
        for pivot in _to_matrix(left["permutation"]).T:
            overlap += membership[pivot]
            prefix_overlap += membership[pivot] * (pivot <= last_key_pivot)[:, None]
        is_first_match = prefix_overlap == left["depth"].to_numpy()[:, None]
        same_list = list_keys[:, None] == right["list"].to_numpy()
        left_core, right_core = (
            side["core"].fill_null(-1).to_numpy() for side in (left, right)
        )
        same_core = (left_core[:, None] == right_core) & (right_core >= 0)
        return same_list & is_first_match & ~same_core & (overlap >= self.min_shared)


def group_near_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Assign each ``vec_id, embedding, label`` row to a group of near duplicates.

    Returns one row per input row. Vectors with the same label and dimension are linked if their
    double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts a row's direct
    links, ``component_id`` is the lowest id in its connected component, and ``kept`` is true if
    that is the row's own id.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows link to each other. A null id is never the ``component_id``
    of a group with a non-null id. Extra columns are ignored, and empty input produces empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(seed), "label", vector).alias(f"half_{seed}")
        for seed in (0, 1)
    )
    hashed = embeddings.select(
        "vec_id", "label", vector, F.when(is_valid, F.struct(*hashes)).alias("content")
    )
    members = checkpoint_to_shared_folder(hashed.select("vec_id", "content"))
    nodes = checkpoint_to_shared_folder(
        hashed.filter("content IS NOT NULL")
        .groupBy("content", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    matches = checkpoint_to_shared_folder(
        _search(nodes, min_cosine, settings or IndexSettings())
    )
    degrees = matches.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    links = matches.select(F.col("leader").alias("low"), F.col("node").alias("high"))
    groups = with_component_ids(nodes, links).join(degrees, "node", "left")
    n_links = F.col("copies") - 1 + F.coalesce("linked_rows", F.lit(0))
    groups = checkpoint_to_shared_folder(
        groups.select("content", n_links.alias("n_links"), "component_id")
    )

    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        members, groups, ["content"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _search(nodes: DataFrame, min_cosine: float, settings: IndexSettings) -> DataFrame:
    """Return each ``node``'s ``linked_rows`` count and ``leader`` per core or block pair."""
    schema = "node bigint, leader bigint, linked_rows bigint"
    num_nodes, max_label_count = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not num_nodes:
        return nodes.sparkSession.createDataFrame([], schema)
    index = PivotIndex.fit(
        _sample(nodes, num_nodes, settings.sample_size), min_cosine, settings
    )
    depth = index.list_depth(max_label_count, settings.block_rows)
    # Hash short lists into shared buckets so that each Python call gets a few hundred postings.
    num_buckets = math.ceil(max_label_count * index.length**depth / settings.block_rows)
    bucket_cols = ["label", "width", "shelf"]
    vectors = nodes.drop("content", "first_id").withColumn("width", F.size("embedding"))
    indexed = checkpoint_to_shared_folder(
        _with_permutations(vectors, index, min_cosine)
    )
    postings = (
        indexed.withColumn("ascending", F.sort_array("permutation"))
        .withColumn("list", F.explode(index.lists(F.col("ascending"), depth)))
        .withColumn("shelf", F.pmod(F.xxhash64("list"), F.lit(num_buckets)))
        .withColumn("depth", F.lit(depth))
        .drop("ascending")
    )
    block_pair = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        assign_block_pairs(postings, bucket_cols, settings.block_rows, clique="core")
        .withColumns(block_pair)
        .repartition(get_parallelism(nodes.sparkSession), *bucket_cols, *block_pair)
        .groupBy(*bucket_cols, *block_pair)
        .applyInArrow(
            lambda postings: _verify_candidates(postings, index, min_cosine), schema
        )
        .unionByName(_links_within_cores(indexed))
    )


def _links_within_cores(indexed: DataFrame) -> DataFrame:
    core_key = ["label", "width", "core"]
    members = indexed.filter("core IS NOT NULL").select(*core_key, "node", "copies")
    aggregates = F.min("node").alias("leader"), F.sum("copies").alias("size")
    joined = lookup_join(
        members, measured(members.groupBy(*core_key).agg(*aggregates)), core_key
    )
    return joined.selectExpr("node", "leader", "size - copies AS linked_rows")


def _sample(nodes: DataFrame, num_nodes: int, sample_size: int) -> np.ndarray:
    content_hash = F.col("content.half_0")
    prefiltered = nodes.filter(F.pmod(content_hash, F.lit(num_nodes)) < 2 * sample_size)
    vectors = (
        prefiltered.orderBy(content_hash)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    return _to_unit_vectors(vectors.combine_chunks())


def _with_permutations(
    nodes: DataFrame, index: PivotIndex, min_cosine: float
) -> DataFrame:
    def index_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_BATCH):
                chunk = batch.slice(start, VECTORS_PER_BATCH)
                unit_vectors = _to_unit_vectors(
                    chunk["embedding"], index.pivots.shape[1]
                )
                nearest = index.permutations(unit_vectors)
                permutations = pa.FixedSizeListArray.from_arrays(
                    nearest.ravel(), index.length
                )
                chunk = chunk.append_column(
                    "permutation", permutations.cast(pa.list_(pa.int32()))
                )
                yield chunk.append_column(
                    "core", index.cores(unit_vectors, nearest[:, 0], min_cosine)
                )

    schema = StructType(
        [*nodes.schema, *StructType.fromDDL("permutation array<int>, core int")]
    )
    return map_batches(nodes, index_batches, schema)


def _verify_candidates(
    postings: pa.Table, index: PivotIndex, min_cosine: float
) -> pa.Table:
    block = postings["block"].to_numpy()
    partner = postings["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    src = dst = np.empty(0, np.int64)
    if len(left) and len(right):
        candidates = index.candidates(postings.take(left), postings.take(right))
        if block[0] == partner[0]:
            candidates = np.triu(candidates, 1)
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        unit_vectors = _to_unit_vectors(postings["embedding"].combine_chunks())
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        left_idx, right_idx = np.nonzero(
            candidates[np.ix_(left_mask, right_mask)] & is_similar
        )
        src, dst = left[left_idx], right[right_idx]

    node_ids = postings["node"].to_numpy()
    copies = postings["copies"].to_numpy()
    linked_rows = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]]).astype(np.int64)
    linked, leaders = find_connected_components(src, dst)
    return pa.table(
        {
            "node": node_ids[linked],
            "leader": node_ids[leaders],
            "linked_rows": linked_rows[linked],
        }
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """L2-normalise vectors into double-precision rows, then pad or truncate them to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scale first to avoid overflow and underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _rotate_to_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector towards the next until its similarity to the original is ``cosine``."""
    orthogonal = np.roll(unit_vectors, 1, axis=0)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
