"""Brute-force DuckDB SQL equivalents of the ``similarity`` queries."""

from touchline.plans.sql_fragments import (
    BEST_ESTIMATES,
    CURRENT_ROSTER,
    LATEST_ROWS,
    POOL_MEMBERS,
    SIMILAR_PROFILE_COLUMNS,
    WATCHLIST_FILTER,
    distance,
    squared_difference,
)
from touchline.schema import STYLE_RATINGS

_TARGETS = f"(SELECT * FROM {CURRENT_ROSTER} WHERE {WATCHLIST_FILTER})"
_SHARED_POSITION_CONDITION = (
    "t.player_id != c.player_id AND list_has_any(t.tags, c.tags)"
)
_RANK = "row_number() OVER (PARTITION BY target_id ORDER BY distance, player_id)::INT AS rank"

TOP_SIMILAR = f"""
SELECT target_id, {_RANK}, distance, {SIMILAR_PROFILE_COLUMNS} FROM (
    SELECT t.player_id AS target_id, {distance("t", "c")} AS distance, c.*
    FROM {_TARGETS} t JOIN {CURRENT_ROSTER} c ON {_SHARED_POSITION_CONDITION}
) QUALIFY rank <= 20
"""

_VARIANCES = ", ".join(
    f"var_samp(coalesce({n}, 0)) OVER () AS var_{n}" for n in STYLE_RATINGS
)
_SCALED_DISTANCE = " + ".join(
    f"IF(c.var_{n} > 0, {squared_difference('t', 'c', n)} / c.var_{n}, 0)"
    for n in STYLE_RATINGS
)
SCALED_TOP_SIMILAR = f"""
SELECT target_id, {_RANK}, player_id, distance FROM (
    SELECT t.player_id AS target_id, c.player_id, {_SCALED_DISTANCE} AS distance
    FROM {_TARGETS} t JOIN (SELECT *, {_VARIANCES} FROM {CURRENT_ROSTER}) c ON {_SHARED_POSITION_CONDITION}
) QUALIFY rank <= 20
"""

CHEAPER_PROSPECTS = f"""
SELECT target_id, {_RANK}, distance, saving_eur, {SIMILAR_PROFILE_COLUMNS} FROM (
    SELECT t.player_id AS target_id, {distance("t", "c")} AS distance,
        t.value_eur - c.value_eur AS saving_eur, c.*
    FROM {_TARGETS} t JOIN {CURRENT_ROSTER} c ON {_SHARED_POSITION_CONDITION}
    WHERE c.value_eur < t.value_eur AND NOT isnan(t.value_eur)
        AND c.player_id IN (SELECT player_id FROM {BEST_ESTIMATES} WHERE estimate <= 1.5)
) QUALIFY rank <= 20
"""

HISTORICAL_COMPARABLES = f"""
WITH past AS (
    SELECT a.*, b.league_level AS next_league_level FROM {LATEST_ROWS} a JOIN {LATEST_ROWS} b
        ON a.player_id = b.player_id AND b.fifa_version = a.fifa_version + 1
    WHERE a.fifa_version < 23 AND b.league_level IS NOT NULL
)
SELECT target_id, {_RANK}, distance, player_id, fifa_version, age, league_level, next_league_level
FROM (
    SELECT t.player_id AS target_id, {distance("t", "c")} AS distance, c.*
    FROM {_TARGETS} t JOIN past c ON {_SHARED_POSITION_CONDITION}
    QUALIFY row_number() OVER (
        PARTITION BY target_id, c.player_id ORDER BY distance, c.fifa_version DESC) = 1
) QUALIFY rank <= 20
"""

SIMILAR_STYLE_PAIRS = f"""
SELECT a.player_id, b.player_id AS twin_id, {distance("a", "b")} AS distance,
    count(*)::INT AS shared_tags
FROM {POOL_MEMBERS} a JOIN {POOL_MEMBERS} b ON a.position = b.position AND a.player_id < b.player_id
WHERE distance <= 40 GROUP BY ALL
"""

STYLE_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([player_id, twin_id]) AS here, unnest([twin_id, player_id]) AS there
    FROM ({SIMILAR_STYLE_PAIRS})
), reached AS (
    SELECT player_id, player_id AS relative_id FROM {CURRENT_ROSTER}
    UNION SELECT player_id, there FROM reached JOIN links ON here = relative_id
)
SELECT player_id, min(relative_id) AS family_id, count(*) AS family_size
FROM reached GROUP BY player_id
"""
