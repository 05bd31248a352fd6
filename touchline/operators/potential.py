"""Build scored profiles, potential cards, prospect rankings and rollups from model scores.

``estimates`` is a table of scores as described in ``evaluation``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scores import is_finite, is_missing, potential_flag
from touchline.operators.grouping import top_per_key
from touchline.operators.pools import by_position
from touchline.operators.requests import PlayerIds, filter_by_player_ids
from touchline.operators.roster import current_roster, filter_edition
from touchline.operators.sizes import measured
from touchline.operators.skew import tiled_join
from touchline.schema import (
    METADATA_COLUMNS,
    CURRENT_EDITION,
    POTENTIAL_PROFILE_COLUMNS,
    POTENTIAL_THRESHOLD,
    SIMILAR_CARD,
    SNAPSHOT_KEY,
    TOP_DIVISION,
)

PROSPECTS_PER_POSITION = 20

# Grouping columns for each rollup level.
ROLLUP_SCOPES = {
    "nation": ("nationality_id",),
    "league": ("league_name",),
    "club": ("league_name", "club_team_id"),
    "all": (),
}


def distinct_estimates(
    estimates: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Return an edition's distinct ``player_id, estimate`` pairs; null and NaN each count once."""
    with_player_id = filter_edition(estimates, edition).filter("player_id IS NOT NULL")
    return with_player_id.select("player_id", "estimate").distinct()


def best_estimates(estimates: DataFrame, edition: int = CURRENT_EDITION) -> DataFrame:
    """Return each player's lowest finite ``estimate`` in an edition."""
    finite = filter_edition(estimates, edition).filter(is_finite("estimate"))
    return finite.groupBy("player_id").agg(F.min("estimate").alias("estimate"))


def flagged_players(estimates: DataFrame, edition: int = CURRENT_EDITION) -> DataFrame:
    """Return the ``best_estimates`` at or below the potential threshold."""
    return best_estimates(estimates, edition).filter(
        F.col("estimate") <= POTENTIAL_THRESHOLD
    )


def scored_profiles(
    players: DataFrame, estimates: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Join an edition's distinct player rows to their distinct estimates, as ``prediction``.

    Both sides are deduplicated first, so duplicates cannot fan out in the join.
    """
    scores = distinct_estimates(estimates, edition).withColumnRenamed(
        "estimate", "prediction"
    )
    profiles = filter_edition(players, edition)
    return tiled_join(
        scores,
        profiles.distinct(),
        ["player_id"],
        left_census=estimates,
        right_census=profiles,
    )


def drop_bookkeeping_columns(profiles: DataFrame) -> DataFrame:
    """Drop the metadata columns without deduplicating the resulting rows."""
    return profiles.drop(*METADATA_COLUMNS)


def attach_names(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Join each score to every distinct ``short_name`` its player has had in any edition."""
    names = players.select("player_id", "short_name").distinct()
    return tiled_join(scores, names, ["player_id"], right_census=players)


def potential_cards(
    scored: DataFrame, *extra_columns: str, threshold: float = POTENTIAL_THRESHOLD
) -> DataFrame:
    """Select the potential profile columns, converting ``prediction`` to a 0/1 potential flag."""
    flagged = scored.withColumn("prediction", potential_flag("prediction", threshold))
    return flagged.select(*POTENTIAL_PROFILE_COLUMNS, *extra_columns)


def look_up_potential(scored: DataFrame, ids: PlayerIds) -> DataFrame:
    """Return the potential cards for the given players, omitting ids without a score.

    If ``ids`` is a DataFrame, it is deduplicated and its other columns (e.g. request id) are kept.
    """
    cards = potential_cards(scored)
    if not isinstance(ids, DataFrame):
        return filter_by_player_ids(cards, ids)
    passthrough_columns = [name for name in ids.columns if name != "player_id"]
    joined = tiled_join(ids.distinct(), measured(cards), ["player_id"], left_census=ids)
    return joined.select(*passthrough_columns, *POTENTIAL_PROFILE_COLUMNS)


def answer_requests(
    players: DataFrame, estimates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Run ``look_up_potential`` from the roster and scores, pruning unneeded rows and columns.

    Rows that share a snapshot key are identical, so keeping that key is enough to deduplicate.
    """
    requested_players = filter_by_player_ids(
        players.select(*SNAPSHOT_KEY, *POTENTIAL_PROFILE_COLUMNS[2:]), requests
    )
    return look_up_potential(scored_profiles(requested_players, estimates), requests)


def rank_prospects(
    players: DataFrame,
    estimates: DataFrame,
    count: int = PROSPECTS_PER_POSITION,
    edition: int = CURRENT_EDITION,
) -> DataFrame:
    """Return the top ``count`` flagged players per position, excluding top-division players."""
    in_top_division = F.col("league_level").eqNullSafe(TOP_DIVISION)
    eligible = current_roster(players, edition).filter(~in_top_division)
    prospects = eligible.join(flagged_players(estimates, edition), "player_id")
    exploded = by_position(prospects, "estimate", *SIMILAR_CARD[1:], "league_level")
    order_by = ["estimate", F.desc_nulls_last("potential"), "player_id"]
    ranked = top_per_key(exploded, ["position"], order_by, count)
    return ranked.select("position", "rank", "estimate", *SIMILAR_CARD, "league_level")


def roll_up_potential(
    players: DataFrame, estimates: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Aggregate total, scored and flagged player counts and flagged value by ``ROLLUP_SCOPES``."""
    scored = current_roster(players, edition).join(
        best_estimates(estimates, edition), "player_id", "left"
    )
    is_flagged = F.col("estimate") <= POTENTIAL_THRESHOLD
    flagged_value = F.when(
        is_flagged & ~is_missing("value_eur"), F.col("value_eur")
    ).otherwise(0.0)
    group_columns = ["nationality_id", "league_name", "club_team_id"]
    scope = (
        F.when(F.grouping("nationality_id") == 0, "nation")
        .when(F.grouping("club_team_id") == 0, "club")
        .when(F.grouping("league_name") == 0, "league")
        .otherwise("all")
    )
    totals = {
        "player_count": F.count("*"),
        "scored_count": F.count("estimate"),
        "flagged_count": F.count_if(is_flagged),
        "flagged_value_eur": F.sum(flagged_value),
    }
    return (
        scored.groupingSets(
            [list(names) for names in ROLLUP_SCOPES.values()], *group_columns
        )
        .agg(
            scope.alias("scope"), *(total.alias(name) for name, total in totals.items())
        )
        .select("scope", *group_columns, *totals)
    )
