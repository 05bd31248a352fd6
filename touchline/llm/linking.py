"""Shared helpers for near-duplicate detection: bounded candidate blocks and connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.sizes import measured
from touchline.operators.skew import lookup_join, salted_join
from touchline.sources.folders import checkpoint_to_shared_folder

BLOCK_ROWS = 1024


def assign_block_pairs(
    postings_df: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
    clique: str | None = None,
) -> DataFrame:
    """Hash each bucket's ``node``s into blocks and replicate each row once per ``partner`` block.

    Two nodes are compared where each one's ``block`` is the other's ``partner``. This spreads an
    oversized bucket's all-pairs comparison over many tasks with about ``block_rows`` nodes per side.

    Nodes sharing a non-null value in the ``clique`` column are known matches and need no comparison.
    An oversized bucket's largest clique gets dedicated blocks, paired only with the other blocks.
    """
    clique_id = F.col(clique) if clique else F.lit(None).cast("int")
    oversized_df = measured(
        _find_oversized_buckets(postings_df, bucket_cols, block_rows, clique_id)
    )
    in_largest_clique = clique_id == F.col("largest")
    n_blocks = F.coalesce("blocks", F.lit(1))
    n_clique_blocks = F.coalesce("clique_blocks", F.lit(0))
    salt = F.xxhash64("node")
    block = F.when(
        in_largest_clique, n_blocks + F.pmod(salt, n_clique_blocks)
    ).otherwise(F.pmod(salt, n_blocks))
    n_partners = F.when(in_largest_clique, n_blocks).otherwise(
        n_blocks + n_clique_blocks
    )
    return (
        lookup_join(postings_df, oversized_df, bucket_cols, "left")
        .filter(n_partners > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .drop("largest", "blocks", "clique_blocks")
    )


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` reachable from each ``node`` via ``low, high`` edges."""
    members_df = checkpoint_to_shared_folder(
        connected_components(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = salted_join(
        members_df,
        checkpoint_to_shared_folder(min_ids_df),
        ["component"],
        spread_by=["node"],
    )
    return nodes_df.join(
        labeled_df.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", F.coalesce("component_id", "first_id"))


def _find_oversized_buckets(
    postings_df: DataFrame, bucket_cols: Sequence[str], block_rows: int, clique: Column
) -> DataFrame:
    """Return each oversized bucket's ``largest`` clique, with block counts for it and the other nodes."""
    return (
        postings_df.select(*bucket_cols, clique.alias("clique"))
        .groupBy(*bucket_cols, "clique")
        .agg(F.count("*").alias("nodes"), F.count("clique").alias("members"))
        .groupBy(*bucket_cols)
        .agg(
            F.sum("nodes").alias("nodes"),
            F.max(F.struct("members", "clique")).alias("top"),
        )
        .filter(F.col("nodes") > block_rows)
        .select(
            *bucket_cols,
            F.col("top.clique").alias("largest"),
            F.ceil(F.col("top.members") / block_rows).alias("clique_blocks"),
            F.ceil((F.col("nodes") - F.col("top.members")) / block_rows).alias(
                "blocks"
            ),
        )
    )
