"""Near-duplicate text detection using SimHash and a pivot distance table.

Each distinct fingerprint gets a row of Hamming distances to 64 pivot fingerprints. By the triangle
inequality, the largest difference between two rows is a lower bound on the distance between their
fingerprints. Pairs are pruned by this bound, and the remaining candidates are verified exactly.

The table also provides blocking keys. The first pivots form a chain in which each step flips two
more bits, so the delta between consecutive distances depends only on those two bits. Fingerprints
within r bits differ in at most r deltas. With the deltas split into bands, they match on all but
r bands, which gives Spark an equi-join key (the cell). A cell that is oversized because of a large
group of near-duplicates is split further on its unused deltas. No matching pair is lost.
"""

import math
import random
from functools import reduce
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import constant_array, null_to_empty
from touchline.llm.linking import BLOCK_ROWS, assign_block_pairs, with_component_ids
from touchline.llm.rows import row_key, select_rows_by_key
from touchline.llm.text_batches import map_texts, append_columns
from touchline.operators.batches import Batches
from touchline.operators.sizes import get_cached_size, measured
from touchline.operators.skew import lookup_join, salted_join
from touchline.session import get_parallelism
from touchline.sources.folders import checkpoint_to_shared_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1

NUM_PIVOTS = 64
PIVOT_CHAIN_STEPS = 32
# Probability that two unrelated fingerprints have the same delta at a step of the pivot chain.
STEP_AGREEMENT = 3 / 8
# Bands are added until a cell holds about this many unrelated fingerprints.
CELL_ROWS = 32
MAX_CELLS_PER_FINGERPRINT = 64
# Distances are packed into 64-bit words, one byte each. The byte with the sign bit is unused.
DISTANCES_PER_WORD = 7


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if at most ``max_distance`` bits differ, and the component id is the
    lowest id in the connected component. Null texts and texts without words have fingerprint 0,
    which is linked like any other. Rows with a null id are linked too; a component with only such
    rows has a null id. Duplicate rows are preserved, extra columns are ignored, and empty input
    gives empty output.
    """
    fingerprints = checkpoint_to_shared_folder(
        _compute_fingerprints(docs, shingle_words)
    )
    components = _fingerprint_components(fingerprints, max_distance)
    grouped = salted_join(
        fingerprints, components, ["fingerprint"], spread_by=["doc_id"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per ``simhash_groups`` component: the one with the lowest id.

    Null ids sort last, and ties are broken by a hash of the row's content.
    """
    precedence = F.struct(F.isnull("doc_id").alias("unnamed"), row_key(docs))
    fingerprints = _compute_fingerprints(
        docs.select(precedence.alias("doc_id"), "text"), shingle_words
    )
    representatives = _fingerprint_components(fingerprints, max_distance).filter(
        "first_id = component_id"
    )
    return select_rows_by_key(
        docs, representatives.select("first_id.key", F.lit(1).alias("copies"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer. Only A to Z are lowercased.

    A bit is set if it is set in the XXH64 of more than half the shingles, duplicates included. A
    text with too few words for a full shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def fingerprint_cells(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per ``node`` and assigned ``cell``, with its ``packed`` pivot distances.

    Fingerprints within ``max_distance`` bits share a cell. Cells with more than ``block_rows``
    nodes are split for as long as that reduces the number of pairs in oversized cells.
    """
    if not 0 <= max_distance < PIVOT_CHAIN_STEPS:
        raise ValueError(
            f"The distance must be from 0 to {PIVOT_CHAIN_STEPS - 1}: {max_distance}"
        )
    pivot_distances = (
        F.bit_count(F.col("node").bitwiseXOR(pivot)) for pivot in _generate_pivots()
    )
    table = nodes.select(
        "node", F.array(*pivot_distances).cast("array<tinyint>").alias("distances")
    )
    table = measured(table.withColumn("packed", _pack_distances(F.col("distances"))))
    cells = _initial_cells(
        _choose_band_count(get_cached_size(table).rows, max_distance), max_distance
    )
    postings = table.select("*", F.inline(cells))
    finalized = []
    oversized, num_pairs = _find_oversized_cells(postings, max_distance, block_rows)
    while num_pairs:
        to_split = lookup_join(postings, oversized, ["cell"], "left_semi")
        refined = checkpoint_to_shared_folder(
            to_split.select(*table.columns, F.inline(_refine_cells(max_distance)))
        )
        still_oversized, remaining_pairs = _find_oversized_cells(
            refined, max_distance, block_rows
        )
        if remaining_pairs >= num_pairs:
            break
        finalized.append(lookup_join(postings, oversized, ["cell"], "left_anti"))
        postings = refined
        oversized = still_oversized
        num_pairs = remaining_pairs
    return reduce(DataFrame.unionByName, finalized, postings).drop("distances", "open")


def fingerprint_links(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``low, high`` pairs of distinct ``node`` fingerprints within ``max_distance`` bits.

    A pair appears once for each cell its fingerprints share.
    """
    postings = fingerprint_cells(nodes, max_distance, block_rows)
    postings = assign_block_pairs(postings, ["cell"], block_rows)

    low = postings.selectExpr(
        "cell", "block", "partner", "node AS low", "packed AS of_low"
    )
    high = postings.selectExpr(
        "cell",
        "partner AS block",
        "block AS partner",
        "node AS high",
        "packed AS of_high",
    )
    join_keys = ["cell", "block", "partner"]
    num_partitions = get_parallelism(nodes.sparkSession)
    low, high = (side.repartition(num_partitions, *join_keys) for side in (low, high))
    return (
        low.join(high, join_keys)
        .filter("low < high")
        .filter(_differ_by_at_most(F.col("of_low"), F.col("of_high"), max_distance))
        .filter(F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance)
        .select("low", "high")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.int64
            )
            yield append_columns(batch.drop_columns("text"), fingerprint=fingerprints)

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return map_texts(texts, fingerprint_batches, "fingerprint bigint")


def _fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its lowest doc id and its component id."""
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = checkpoint_to_shared_folder(
        by_fingerprint.agg(F.min("doc_id").alias("first_id"))
    )
    components = with_component_ids(nodes, fingerprint_links(nodes, max_distance))
    return checkpoint_to_shared_folder(
        components.withColumnRenamed("node", "fingerprint")
    )


def _generate_pivots() -> list[int]:
    """Return the pivot chain followed by random pivots, as signed 64-bit integers."""
    rng = random.Random(HASH_SEED)
    pivots = [rng.getrandbits(64)]
    for step in range(PIVOT_CHAIN_STEPS):
        pivots.append(pivots[-1] ^ (0b11 << 2 * step))
    pivots += [rng.getrandbits(64) for _ in range(NUM_PIVOTS - len(pivots))]
    return np.array(pivots, np.uint64).view(np.int64).tolist()


def _pack_distances(distances: Column) -> Column:
    words = (
        sum(
            F.shiftleft(distances[i].cast("long"), 8 * byte)
            for byte, i in enumerate(indices)
        )
        for indices in batched(range(NUM_PIVOTS), DISTANCES_PER_WORD)
    )
    return F.array(*words)


def _differ_by_at_most(left: Column, right: Column, limit: int) -> Column:
    """Check that two packed distance arrays differ by at most ``limit`` at every pivot.

    In each byte, 128 + limit plus or minus the difference keeps its high bit in both cases only
    if the difference is within the limit, so one word tests several pivots at once.
    """
    low_bits = int.from_bytes([1] * DISTANCES_PER_WORD)
    high_bits = F.lit(128 * low_bits)
    bias = F.lit((128 + limit) * low_bits)
    mask = high_bits
    for word in range(math.ceil(NUM_PIVOTS / DISTANCES_PER_WORD)):
        difference = left[word] - right[word]
        mask = mask.bitwiseAND(bias + difference).bitwiseAND(bias - difference)
    return mask == high_bits


def _choose_band_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the number of bands. More bands give more, smaller cells but the same links."""
    num_bands = max_distance + 1
    while (
        num_fingerprints
        * STEP_AGREEMENT ** (PIVOT_CHAIN_STEPS * (1 - max_distance / num_bands))
        > CELL_ROWS
        and math.comb(num_bands + 1, max_distance) <= MAX_CELLS_PER_FINGERPRINT
        and num_bands < PIVOT_CHAIN_STEPS
    ):
        num_bands += 1
    return num_bands


def _distance_delta(rung: Column | int) -> Column:
    return F.col("distances")[rung + 1] - F.col("distances")[rung]


def _initial_cells(num_bands: int, max_distance: int) -> Column:
    """Build one cell for each combination of ``max_distance`` excluded bands.

    ``cell`` is a hash of the remaining deltas, and ``open`` lists the excluded steps.
    """
    deltas = [_distance_delta(step) for step in range(PIVOT_CHAIN_STEPS)]
    cells = []
    for combination_id, excluded_bands in enumerate(
        combinations(range(num_bands), max_distance)
    ):
        open_steps = [
            step
            for step in range(PIVOT_CHAIN_STEPS)
            if step % num_bands in excluded_bands
        ]
        remaining = (
            delta for step, delta in enumerate(deltas) if step not in open_steps
        )
        cell = F.xxhash64(F.lit(combination_id), *remaining)
        cells.append(
            F.struct(
                cell.alias("cell"), constant_array(open_steps, "int").alias("open")
            )
        )
    return F.array(*cells)


def _find_oversized_cells(
    postings: DataFrame, max_distance: int, limit: int
) -> tuple[DataFrame, float]:
    """Return splittable cells with more than ``limit`` nodes and their total ordered pair count."""
    sizes = postings.filter(F.size("open") > max_distance).groupBy("cell").count()
    oversized = measured(sizes.filter(F.col("count") > limit))
    if not get_cached_size(oversized).rows:
        return oversized, 0.0
    return oversized, oversized.agg(F.sum(F.pow("count", 2))).first()[0]


def _refine_cells(max_distance: int) -> Column:
    """Build child cells by splitting the ``open`` steps into ``max_distance + 1`` bands.

    Linked fingerprints in the same cell match on at least one of these bands.
    """

    def build_child_cell(band: int) -> Column:
        steps = F.filter("open", lambda _, i: i % (max_distance + 1) == band)
        cell = F.xxhash64("cell", F.lit(band), F.transform(steps, _distance_delta))
        return F.struct(cell.alias("cell"), F.array_except("open", steps).alias("open"))

    return F.array(*map(build_child_cell, range(max_distance + 1)))
