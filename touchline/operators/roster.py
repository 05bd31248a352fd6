"""Roster transformations: edition filters, latest records, roster updates and player history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.style import style_ratings
from touchline.operators.grouping import last_per_key
from touchline.operators.ordered import OrderedGroups
from touchline.operators.skew import hot_keys
from touchline.schema import (
    CURRENT_EDITION,
    EDITION_KEY,
    PLAYER_TYPES,
    SNAPSHOT_KEY,
    STYLE_RATINGS,
    TOP_DIVISION,
)

# Records are ordered by roster update, then by delivery order, and the latest takes precedence.
# Published rows have no update_id, so feed rows override them on a tie.
PRECEDENCE_COLUMNS = ("fifa_update", "update_id")


def filter_edition(rows: DataFrame, edition: int) -> DataFrame:
    """Filter rows to the given edition."""
    return rows.filter(F.col("fifa_version") == edition)


def latest_rows(players: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the row from the latest roster update for each player and edition.

    If the input is already partitioned by columns derived from that key, pass them as ``within``
    to avoid another shuffle.
    """
    return last_per_key(players, [*within, *EDITION_KEY], ["fifa_update"])


def deduplicate_hot_keys(players: DataFrame) -> DataFrame:
    """Keep only the latest row for player-edition keys that exceed the per-task row limit."""
    hot_keys_df = hot_keys(players, EDITION_KEY)
    if hot_keys_df is None:
        return players
    is_hot = F.struct(*EDITION_KEY) == F.col("_key")
    deduplicated = latest_rows(
        players.join(F.broadcast(hot_keys_df), is_hot, "left_semi")
    )
    return players.join(F.broadcast(hot_keys_df), is_hot, "left_anti").unionByName(
        deduplicated
    )


def current_roster(players: DataFrame, edition: int = CURRENT_EDITION) -> DataFrame:
    """Return the row from the latest roster update for each player in the given edition."""
    return last_per_key(
        filter_edition(players, edition), ["player_id"], ["fifa_update"]
    )


def career_rows(players: DataFrame) -> DataFrame:
    """Return ``latest_rows``, prepared for a downstream window over each player's editions.

    Both steps share one shuffle by player, unless a hot key requires deduplicating first.
    """
    if hot_keys(players, ["player_id"]) is None:
        players = players.repartition("player_id")
    return latest_rows(players)


def next_edition_value(column: str) -> Column:
    """Return a player's next-edition value in ``career_rows``, or null if absent that edition."""
    player_window = Window.partitionBy("player_id").orderBy("fifa_version")
    is_consecutive = F.lead("fifa_version").over(player_window) - 1 == F.col(
        "fifa_version"
    )
    return F.when(is_consecutive, F.lead(column).over(player_window))


def with_next_level(seasons: DataFrame) -> DataFrame:
    """Add ``next_league_level`` to the output of ``career_rows``."""
    return seasons.withColumn("next_league_level", next_edition_value("league_level"))


def pack_style_ratings(rows: DataFrame) -> DataFrame:
    """Replace the 40 rating columns with a ``style_ratings`` array at the same position."""
    first_column, *other_columns = STYLE_RATINGS
    packed = rows.withColumn(first_column, style_ratings()).drop(*other_columns)
    return packed.withColumnRenamed(first_column, "style_ratings")


def unpack_style_ratings(rows: DataFrame) -> DataFrame:
    """Replace ``style_ratings`` with the 40 rating columns, appended to the schema."""
    ratings = {
        name: F.get("style_ratings", index) for index, name in enumerate(STYLE_RATINGS)
    }
    return rows.withColumns(ratings).drop("style_ratings")


def narrow_ratings(rows: DataFrame) -> DataFrame:
    """Pack and downcast the ratings for a sort or shuffle, where each column takes eight bytes.

    Ratings are cast to ``tinyint`` only in rows where they all fit, so the cast is lossless.
    """
    in_range = "array_min(style_ratings) >= -128 AND array_max(style_ratings) <= 127"
    return pack_style_ratings(rows).withColumns(
        {
            "_narrow_ratings": F.expr(
                f"IF({in_range}, CAST(style_ratings AS array<tinyint>), NULL)"
            ),
            "style_ratings": F.expr(f"IF({in_range}, NULL, style_ratings)"),
        }
    )


def widen_ratings(rows: DataFrame) -> DataFrame:
    """Convert the output of ``narrow_ratings`` back to the ``pack_style_ratings`` schema."""
    ratings = F.coalesce("style_ratings", "_narrow_ratings")
    return rows.withColumn("style_ratings", ratings).drop("_narrow_ratings")


def revision_counts(players: DataFrame) -> DataFrame:
    """Count rows (including duplicates) and distinct roster updates per player and edition."""
    return players.groupBy(*EDITION_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fifa_update").alias("update_count"),
    )


def has_complete_key() -> Column:
    """Check that a feed row's player, edition and roster update keys are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in SNAPSHOT_KEY))


def rejected_updates(feed: DataFrame) -> DataFrame:
    """Return feed rows with an incomplete key, with a ``reason`` listing the null key columns."""
    missing_keys = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in SNAPSHOT_KEY)
    )
    return feed.filter(~has_complete_key()).withColumn(
        "reason", F.concat(F.lit("no "), missing_keys)
    )


def apply_roster_updates(
    players: DataFrame, feed: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Upsert the change feed into ``players`` and return one row per player in the edition."""
    records = players.unionByName(
        feed.filter(has_complete_key()), allowMissingColumns=True
    )
    latest_records = last_per_key(
        filter_edition(records, edition), ["player_id"], PRECEDENCE_COLUMNS
    )
    return latest_records.select(*PLAYER_TYPES)


def newer_records(
    feed: DataFrame, existing: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest feed row per key, if it is new or supersedes the ``existing`` row.

    Adds a ``replaced`` struct with the existing row's ``carry`` columns, or null for a new key.
    """
    replaced = F.struct(*PRECEDENCE_COLUMNS, *carry).alias("replaced")
    latest_updates = last_per_key(
        feed.filter(has_complete_key()), keys, PRECEDENCE_COLUMNS
    )
    existing_precedence = F.struct(*(f"replaced.{name}" for name in PRECEDENCE_COLUMNS))
    return latest_updates.join(
        existing.select(*keys, replaced), list(keys), "left"
    ).filter(
        F.isnull("replaced") | (F.struct(*PRECEDENCE_COLUMNS) > existing_precedence)
    )


def club_spells(players: DataFrame, edition: int = CURRENT_EDITION) -> DataFrame:
    """Return each player's continuous spells at one club and league level, numbered from 1.

    A gap between editions also ends a spell. The last spell is current if it ends in ``edition``.
    """
    order_columns = ["fifa_version", "fifa_update"]
    club_columns = ["club_team_id", "league_level"]
    snapshots = players.select("player_id", *order_columns, *club_columns).distinct()
    is_spell_start = F.expr("""previous IS NULL
        OR NOT previous.club_team_id <=> club_team_id
        OR NOT previous.league_level <=> league_level
        OR previous.fifa_version + 1L < fifa_version""")
    numbered = (
        OrderedGroups.of(snapshots, ["player_id"], order_columns, census=players)
        .with_previous("fifa_version", *club_columns)
        .with_next("fifa_version")
        .with_running_totals(spell_no=is_spell_start.cast("int"))
        .rows
    )
    spells = numbered.groupBy("player_id", "spell_no", *club_columns).agg(
        F.min(F.struct(*order_columns)).alias("opening"),
        F.max(F.struct(*order_columns)).alias("closing"),
        F.count("*").alias("snapshots"),
        F.bool_or(F.isnull("next") & (F.col("fifa_version") == edition)).alias(
            "is_current"
        ),
    )
    return spells.selectExpr(
        "player_id",
        "int(spell_no) AS spell_no",
        *club_columns,
        "opening.fifa_version AS from_version",
        "opening.fifa_update AS from_update",
        "closing.fifa_version AS to_version",
        "closing.fifa_update AS to_update",
        "snapshots",
        "is_current",
    )


def level_changes(snapshots: DataFrame) -> DataFrame:
    """Return the distinct snapshots where a player's league level changes, ignoring nulls."""
    non_null_levels = snapshots.filter("league_level IS NOT NULL").select(
        *SNAPSHOT_KEY, "league_level"
    )
    return (
        OrderedGroups.of(
            non_null_levels, ["player_id"], ["fifa_version", "fifa_update"]
        )
        .with_previous("league_level")
        .rows.filter("previous.league_level != league_level")
        .selectExpr(
            *SNAPSHOT_KEY,
            "previous.league_level AS old_level",
            "league_level AS new_level",
            f"league_level = {TOP_DIVISION} AS reached_top",
        )
    )
