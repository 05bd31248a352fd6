"""DuckDB SQL fragments shared by the ``*_sql`` modules. Tables are expressed as subqueries."""

from touchline import schema

RATINGS = ", ".join(schema.STYLE_RATINGS)
FEATURES = ", ".join(schema.FOREST_FEATURES)
PLAYER_COLUMNS = ", ".join(schema.PLAYER_TYPES)
PACKED_COLUMNS = PLAYER_COLUMNS.replace(RATINGS, f"[{RATINGS}] AS style_ratings")
SIMILAR_PROFILE_COLUMNS = ", ".join(schema.SIMILAR_CARD)

RAW_POSITIONS = (
    r"regexp_split_to_array(coalesce(player_positions, ''), ',[ \t\n\v\f\r]*')"
)
POSITIONS = f"""list_filter({RAW_POSITIONS},
    lambda tag, place: tag != '' AND list_position({RAW_POSITIONS}, tag) = place)"""
VECTOR = (
    "["
    + ", ".join(f"coalesce({name}, 0)::DOUBLE" for name in schema.STYLE_RATINGS)
    + "]"
)

LATEST_ROWS = f"""(
    SELECT *, {POSITIONS} AS tags FROM players
    QUALIFY row_number() OVER (PARTITION BY player_id, fifa_version ORDER BY fifa_update DESC) = 1
)"""
CURRENT_ROSTER = f"(SELECT * FROM {LATEST_ROWS} WHERE fifa_version = 23)"
POOL_MEMBERS = f"(SELECT unnest(tags) AS position, * FROM {CURRENT_ROSTER})"
WATCHLIST_FILTER = "player_id IN (SELECT player_id FROM watchlist)"
RETAINED_FILTER = "player_id IN (SELECT player_id FROM players WHERE fifa_version = 23)"
VALID_UPDATES = """(
    SELECT * FROM player_updates
    WHERE player_id IS NOT NULL AND fifa_version IS NOT NULL AND fifa_update IS NOT NULL
)"""
BEST_ESTIMATES = """(
    SELECT player_id, min(estimate) AS estimate FROM scout_estimates
    WHERE fifa_version = 23 AND isfinite(estimate) GROUP BY player_id
)"""


def squared_difference(left_alias: str, right_alias: str, rating: str) -> str:
    """Build SQL for the squared difference in one rating between two rows, treating nulls as 0."""
    return f"pow(coalesce({left_alias}.{rating}, 0)::DOUBLE - coalesce({right_alias}.{rating}, 0), 2)"


def distance(left_alias: str, right_alias: str) -> str:
    """Build SQL for the squared Euclidean distance between two rows' style ratings."""
    return " + ".join(
        squared_difference(left_alias, right_alias, name)
        for name in schema.STYLE_RATINGS
    )


def confusion_matrix_counts(score: str = "estimate", threshold: str = "1.5") -> str:
    """Build SQL for the TP, FP, FN and TN counts against ``next_league_level``."""
    return f"""
        count(*) FILTER ({score} <= {threshold} AND next_league_level = 1) AS tp,
        count(*) FILTER ({score} <= {threshold} AND next_league_level != 1) AS fp,
        count(*) FILTER ({score} > {threshold} AND next_league_level = 1) AS fn,
        count(*) FILTER ({score} > {threshold} AND next_league_level != 1) AS tn"""


def nearest_templates(members_table: str) -> str:
    """Build a subquery that finds the nearest style template for each player and position.

    ``members_table`` must contain ``player_id``, ``position`` and the style ratings.
    """
    return f"""(
        SELECT position, player_id, template_id, {distance("m", "t")} AS distance
        FROM {members_table} m JOIN style_templates t USING (position)
        QUALIFY row_number() OVER (
            PARTITION BY position, player_id ORDER BY distance, template_id) = 1
    )"""
