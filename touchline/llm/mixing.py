"""Mix sources to target weights with a low-discrepancy schedule.

Each source's shuffled documents form a word stream, repeated as needed to meet its target and
split into equal blocks. Slots are assigned by mapping the van der Corput sequence through the
sources' cumulative shares, so any contiguous range of the mix is close to the target weights.
A source's n-th slot then holds its n-th block. No step assumes a small number of sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import (
    WORD_PATTERN,
    count_matches,
    null_to_empty,
    integer_divide,
)
from touchline.llm.rows import row_key, select_rows_by_key
from touchline.operators.ordered import OrderedGroups
from touchline.operators.skew import lookup_join
from touchline.session import get_parallelism
from touchline.sources.folders import checkpoint_to_shared_folder

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_WORDS = 1024
MAX_REPEATS = 3
# Bin size for the range join that matches points to sources.
POINTS_PER_STRETCH = 64


@dataclass(frozen=True)
class SourceMix:
    """A mixing plan for ``docs``.

    ``sources`` has one row per ``origin`` (the source as a struct) with its ``source_size``, ``weight``
    and ``target``. ``items`` has one narrow row per document, and ``placed`` has the scheduled pieces.
    """

    docs: DataFrame
    sources: DataFrame
    items: DataFrame
    placed: DataFrame

    @classmethod
    def plan(
        cls,
        docs_df: DataFrame,
        weights: Weights,
        *,
        volume: float = 1.0,
        max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ) -> Self:
        """Plan a mix of ``doc_id, source, text`` rows totaling ``volume`` times their word count.

        ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is
        assigned cyclically to the sources in code point order, nulls last. Targets are capped at
        ``max_repeats`` times the source size, and the excess is redistributed by weight. Each source
        contributes exactly its rounded target, and results are deterministic for any file layout.

        Null is treated as a regular source, and null or zero-word texts contribute nothing. Every row
        is a document, including duplicates and rows with null ids. Empty input produces an empty mix.
        """
        word_count = count_matches(null_to_empty("text"), WORD_PATTERN)
        items_df = checkpoint_to_shared_folder(
            docs_df.select(
                row_key(docs_df),
                F.struct("source").alias("origin"),
                word_count.alias("size"),
            )
            .withColumn("draw", F.xxhash64(F.lit(seed), "key"))
            .withColumn("item", F.monotonically_increasing_id())
        )
        sizes_df = checkpoint_to_shared_folder(
            items_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        sources_df = _with_targets(
            checkpoint_to_shared_folder(_with_weights(sizes_df, weights)),
            volume,
            max_repeats,
        )
        blocks_df = _split_into_blocks(items_df, sources_df, block_words)
        scheduled_df = blocks_df.join(
            _schedule_blocks(sources_df, block_words), ["origin", "block"]
        )
        return cls(docs_df, sources_df, items_df, scheduled_df)

    def pieces(self) -> DataFrame:
        """Return the pieces of the mix, to be read in ``slot`` and ``offset`` order.

        Each row covers ``n_words`` words of one document, starting at ``first_word``, in one ``epoch``
        of its source. Slot numbers are increasing but not consecutive.
        """
        return self.placed.select(
            "slot",
            "offset",
            "origin.source",
            "key.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and the number of words ``taken`` from it, including repeats."""
        usage_df = self.placed.groupBy("item").agg(F.sum("n_words").alias("taken"))
        return (
            lookup_join(self.items, self.sources, ["origin"])
            .join(usage_df, "item", "left")
            .fillna({"taken": 0})
            .select(
                "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
            )
        )

    def documents(self) -> DataFrame:
        """Return the full rows of ``docs``, repeated once per occurrence in the mix.

        A document truncated by its source's target is included if at least half of it is used.
        """
        copy_counts_df = (
            self.placed.groupBy("key", "item", "epoch", "size")
            .agg(F.sum("n_words").alias("taken"))
            .filter("2 * taken >= size")
            .groupBy("key")
            .agg(F.count("*").alias("copies"))
        )
        return select_rows_by_key(
            self.docs, checkpoint_to_shared_folder(copy_counts_df)
        )


def _with_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(f"Weights must be given, finite and not negative: {weights}")
    if isinstance(weights, Mapping):
        origins = (
            F.struct(F.lit(name).cast("string").alias("source")) for name in weights
        )
        weight_map = F.map_from_arrays(F.array(*origins), F.lit(values))
        return sizes_df.withColumn(
            "weight", F.coalesce(weight_map[F.col("origin")], F.lit(0.0))
        )
    flagged_df = sizes_df.withColumn("unnamed", F.isnull("origin.source"))
    ordered = OrderedGroups.in_slices(flagged_df, [], ["unnamed", "origin"])
    weight = F.lit(values)[((F.col("rank") - 1) % len(values)).cast("int")]
    ranked_df = ordered.with_running_totals(rank=F.lit(1)).rows
    return ranked_df.select(*sizes_df.columns, weight.alias("weight"))


def _with_targets(sources_df: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Add per-source word targets, iteratively redistributing the excess from capped sources."""
    weight = F.col("weight")
    max_words = max_repeats * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(weight * scale, max_words)
            return sources_df.withColumns(
                {"target": target, "budget": F.round(target).cast("long")}
            )
        scale = next_scale


def _schedule_blocks(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every ``origin``.

    The first 2 ** n van der Corput points are the multiples of 2 ** -n in bit-reversed order, so
    a source whose share spans a whole number of these steps gets exactly that many slots. Points
    beyond the last share are unused.
    """
    spark = sources_df.sparkSession
    quota = integer_divide(F.col("budget") + block_words - 1, block_words)
    quotas_df = sources_df.select("origin", quota.alias("quota")).filter("quota > 0")
    n_bits = ((quotas_df.agg(F.sum("quota")).first()[0] or 1) - 1).bit_length()

    start = F.col("stop") - F.col("quota")
    stop = F.col("stop")
    bin_bounds = (
        integer_divide(point, POINTS_PER_STRETCH) for point in (start, stop - 1)
    )
    ranges_df = (
        OrderedGroups.in_slices(quotas_df, [], ["origin"])
        .with_running_totals(stop=F.col("quota"))
        .rows.withColumn("stretch", F.explode(F.sequence(*bin_bounds)))
    )
    reversed_bits = (
        F.shiftleft(F.getbit("id", F.lit(bit)).cast("long"), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    point = F.col("point")
    slots_df = checkpoint_to_shared_folder(
        spark.range(0, 1 << n_bits, numPartitions=get_parallelism(spark))
        .select(F.col("id").alias("slot"), sum(reversed_bits, F.lit(0)).alias("point"))
        .withColumn("stretch", integer_divide(point, POINTS_PER_STRETCH))
        .join(ranges_df.hint("merge"), "stretch")
        .filter((start <= point) & (point < stop))
        .select("origin", "slot")
    )
    ranked = OrderedGroups.in_slices(
        slots_df, ["origin"], ["slot"]
    ).with_running_totals(rank=F.lit(1))
    return ranked.rows.select("origin", "slot", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(
    items_df: DataFrame, sources_df: DataFrame, block_words: int
) -> DataFrame:
    """Shuffle and repeat each source's documents, then split them into pieces at block boundaries."""
    shuffled = OrderedGroups.in_slices(
        items_df.filter("size > 0"), ["origin"], ["draw", "item"]
    )
    offsets_df = checkpoint_to_shared_folder(
        shuffled.with_running_totals(end=F.col("size")).rows
    )

    size = F.col("size")
    source_size = F.col("source_size")
    budget = F.col("budget")
    doc_offset = F.col("end") - size
    epochs = F.sequence(F.lit(0), integer_divide(budget - 1 - doc_offset, source_size))
    start = F.col("epoch") * source_size + doc_offset
    stop = F.least(start + size, budget)
    blocks = F.sequence(
        integer_divide(start, block_words), integer_divide(stop - 1, block_words)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        lookup_join(offsets_df, sources_df, ["origin"])
        .filter(doc_offset < budget)
        .withColumn("epoch", F.explode(epochs))
        .withColumn("block", F.explode(blocks))
        .select(
            *("key", "item", "size", "origin", "epoch", "block"),
            (piece_start - block_start).alias("offset"),
            (piece_start - start).alias("first_word"),
            (F.least(stop, block_start + block_words) - piece_start).alias("n_words"),
        )
    )
