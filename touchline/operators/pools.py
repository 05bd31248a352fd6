"""Position pools: players grouped by position tag, and their distinct style vectors."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.positions import position_tags
from touchline.functions.style import count_missing_ratings, style_vector
from touchline.operators.skew import lookup_join

PLAYERS_PER_CLUSTER = 10


def rows_with_tag(players: DataFrame, tag: str) -> DataFrame:
    """Return rows whose position list contains this exact tag: 'LW' does not match 'LWB'."""
    return players.filter(F.array_contains(position_tags(), tag))


def listed_positions(roster: DataFrame) -> DataFrame:
    """Explode to one row per player and tag; ``ordinal`` is the tag's 0-based index in the list."""
    return roster.select(
        "player_id", F.posexplode(position_tags()).alias("ordinal", "position")
    )


def by_position(roster: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode each row by position tag, returning ``position``, ``player_id`` and ``columns``."""
    projected = roster.select(
        F.col("player_positions").alias("position"), "player_id", *columns
    )
    return projected.withColumn("position", F.explode(position_tags("position")))


def pool_members(
    roster: DataFrame, on_missing: Literal["zero", "skip", "error"] = "zero"
) -> DataFrame:
    """``position, player_id, vector`` for a roster with one row per player.

    A ``missing`` rating counts as zero, has its player skipped, or fails the job.
    """
    vector = style_vector()
    is_complete = count_missing_ratings() == 0
    if on_missing == "skip":
        roster = roster.filter(is_complete)
    elif on_missing == "error":
        error_message = F.concat(
            F.lit("A style rating is missing for player "), "player_id"
        )
        vector = F.when(is_complete, vector).otherwise(F.raise_error(error_message))
    elif on_missing != "zero":
        raise ValueError(f"Unknown way to treat missing ratings: {on_missing}")
    return by_position(roster, vector.alias("vector"))


def pool_sizes(roster: DataFrame, cluster_size: int = PLAYERS_PER_CLUSTER) -> DataFrame:
    """Count players, primary-position players and full clusters (``k``) per position."""
    return (
        listed_positions(roster)
        .groupBy("position")
        .agg(
            F.count("*").alias("player_count"),
            F.count_if(F.col("ordinal") == 0).alias("primary_count"),
        )
        .withColumn("k", F.floor(F.col("player_count") / cluster_size).cast("int"))
    )


def deduplicate_styles(members: DataFrame) -> DataFrame:
    """Deduplicate style vectors within each pool, so default ratings cannot cause skew.

    A style's ``id`` is its lowest player id and its ``weight`` is its player count.
    """
    return members.groupBy("position", "vector").agg(
        F.min("player_id").alias("id"), F.count("*").alias("weight")
    )


def expand_styles_to_players(styles: DataFrame, members: DataFrame) -> DataFrame:
    """Reverse ``deduplicate_styles`` by expanding each style to one row per ``player_id``.

    Most styles belong to a single player and need no join. ``styles`` is read several times.
    """
    singletons = styles.filter("weight = 1").withColumn("player_id", F.col("id"))
    shared = styles.filter("weight > 1")
    return singletons.unionByName(
        lookup_join(members, shared, ["position", "vector"], part_of=styles)
    )
