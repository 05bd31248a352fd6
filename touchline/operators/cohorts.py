"""Training and scoring datasets for the forests, plus cohort retention and level transitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.roster import career_rows, filter_edition, with_next_level
from touchline.operators.skew import salted_join
from touchline.schema import (
    CURRENT_EDITION,
    EDITION_KEY,
    FOREST_FEATURES,
    MODEL_TYPES,
    SCORING_FILL_VALUES,
    TRAINING_EDITION,
    TRAINING_FILL_VALUES,
)


def model_input(players: DataFrame) -> DataFrame:
    """Select the model columns, casting features to double. Malformed numbers become null."""
    cast_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in MODEL_TYPES.items()
    )
    return players.selectExpr(*cast_exprs)


def fill_features(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``fill_values`` to double, replacing null and NaN with the fill value."""
    fill_exprs = (
        f"nanvl(coalesce(double({n}), {value}D), {value}D)"
        for n, value in fill_values.items()
    )
    return df.withColumns(dict(zip(fill_values, map(F.expr, fill_exprs), strict=True)))


def players_in(players: DataFrame, edition: int) -> DataFrame:
    """Return the distinct ``player_id`` values of an edition."""
    return filter_edition(players, edition).select("player_id").distinct()


def retained_rows(players: DataFrame, edition: int = TRAINING_EDITION) -> DataFrame:
    """Return an edition's rows, including duplicates, whose player is also in the next edition."""
    next_edition_ids = players_in(players, edition + 1)
    return salted_join(
        filter_edition(players, edition), next_edition_ids, ["player_id"], "left_semi"
    )


def training_set(
    players: DataFrame,
    edition: int = TRAINING_EDITION,
    fill_values: Mapping[str, float] = TRAINING_FILL_VALUES,
) -> DataFrame:
    """Return the typed, imputed rows of an edition's players who are retained in the next one."""
    return fill_features(retained_rows(model_input(players), edition), fill_values)


def scoring_set(
    players: DataFrame,
    edition: int = CURRENT_EDITION,
    fill_values: Mapping[str, float] = SCORING_FILL_VALUES,
) -> DataFrame:
    """Return the typed, imputed rows of an edition, including new players."""
    return fill_features(model_input(filter_edition(players, edition)), fill_values)


def next_outcomes(players: DataFrame, edition: int = TRAINING_EDITION) -> DataFrame:
    """Return each retained player's distinct ``next_league_level`` values, including null."""
    edition_player_ids = players_in(players, edition)
    return _next_levels(players, edition).join(
        edition_player_ids, "player_id", "left_semi"
    )


def labelled_training_set(
    players: DataFrame, edition: int = TRAINING_EDITION
) -> DataFrame:
    """Return the training rows, once for each non-null ``next_league_level`` of their player."""
    labels = _next_levels(players, edition).dropna()
    features = fill_features(
        model_input(filter_edition(players, edition)), TRAINING_FILL_VALUES
    )
    return salted_join(features, labels, ["player_id"])


def labelled_seasons(players: DataFrame) -> DataFrame:
    """Return imputed features and ``next_league_level`` (null if unknown) per player and edition."""
    seasons = with_next_level(
        career_rows(players).select(*EDITION_KEY, *FOREST_FEATURES)
    )
    return fill_features(seasons, SCORING_FILL_VALUES)


def edition_retention(players: DataFrame) -> DataFrame:
    """Compute retention per edition for cohorts defined by each player's first edition.

    Of the players ``present`` in an edition, ``retained`` counts those also in the next one and
    ``returned`` counts those who reappear after a gap.
    """
    player_window = Window.partitionBy("player_id").orderBy("fifa_version")
    version = F.col("fifa_version")
    player_editions = players.select(*EDITION_KEY).distinct()
    counts = (
        player_editions.select(
            F.min(version).over(player_window).alias("first_version"),
            version,
            (F.lead(version).over(player_window) - 1 == version).alias("stays"),
            (F.lag(version).over(player_window) + 1 < version).alias("is_back"),
        )
        .groupBy("first_version", "fifa_version")
        .agg(
            F.count("*").alias("present"),
            F.count_if("stays").alias("retained"),
            F.count_if("is_back").alias("returned"),
        )
    )
    # The whole cohort is present in its first edition.
    cohort_size = F.max("present").over(Window.partitionBy("first_version"))
    return counts.select(
        "first_version",
        "fifa_version",
        cohort_size.alias("cohort_size"),
        "present",
        "retained",
        "returned",
    ).withColumn("present_share", F.col("present") / F.col("cohort_size"))


def level_transitions(players: DataFrame) -> DataFrame:
    """Count players per league level transition between editions; level 0 means no league."""
    levels = (
        career_rows(players)
        .select(*EDITION_KEY, "league_level")
        .fillna({"league_level": 0})
    )
    from_level_window = Window.partitionBy("fifa_version", "from_level")
    return (
        with_next_level(levels)
        .filter("next_league_level IS NOT NULL")
        .withColumnsRenamed(
            {"league_level": "from_level", "next_league_level": "to_level"}
        )
        .groupBy("fifa_version", "from_level", "to_level")
        .agg(F.count("*").alias("player_count"))
        .withColumn(
            "share",
            F.col("player_count") / F.sum("player_count").over(from_level_window),
        )
    )


def _next_levels(players: DataFrame, edition: int) -> DataFrame:
    next_edition_players = filter_edition(players, edition + 1)
    return next_edition_players.selectExpr(
        "player_id", "league_level AS next_league_level"
    ).distinct()
