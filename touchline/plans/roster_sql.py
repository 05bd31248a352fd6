"""DuckDB SQL equivalents of the ``roster`` queries."""

from itertools import product

from touchline.operators.exploration import (
    ATTRIBUTES,
    LEADERBOARDS,
    OUTCOMES,
    QUANTILES,
)
from touchline.plans.sql_fragments import LATEST_ROWS, PACKED_COLUMNS, POSITIONS
from touchline.schema import (
    FOREST_FEATURES,
    PLAYER_TYPES,
    STYLE_RATINGS,
    SUMMARY_SKILLS,
    STANDARD_POSITIONS,
)

LATEST_PLAYER_ROWS = f"""
SELECT {PACKED_COLUMNS}, row_count, update_count
FROM {LATEST_ROWS} JOIN (
    SELECT player_id, fifa_version, count(*) AS row_count,
        count(DISTINCT fifa_update) AS update_count
    FROM players GROUP BY ALL
) USING (player_id, fifa_version)
"""

QUALITY_AUDIT = f"""
SELECT fifa_version, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    count(DISTINCT player_id) AS player_count,
    count(DISTINCT player_id) FILTER (updates > 1) AS revised_players,
    count(*) FILTER (len(tags) = 0) AS without_tags,
    count(*) FILTER (NOT list_has_all({list(STANDARD_POSITIONS)}, tags)) AS odd_tags,
    count(*) FILTER ({" OR ".join(f"{n} IS NULL OR isnan({n})" for n in FOREST_FEATURES)})
        AS missing_features,
    count(*) FILTER ({" OR ".join(f"{n} IS NULL" for n in STYLE_RATINGS)}) AS missing_style,
    count(*) FILTER (league_level NOT BETWEEN 1 AND 5 OR overall NOT BETWEEN 1 AND 99
        OR potential NOT BETWEEN 1 AND 99) AS out_of_range
FROM (
    SELECT *, {POSITIONS} AS tags, count(*) OVER (PARTITION BY player_id, fifa_version) AS updates
    FROM (SELECT *, count(*) AS copies FROM players GROUP BY ALL)
) GROUP BY fifa_version
"""

_NUMERIC_PROFILE = """
SELECT '{0}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS min_number, max(x) AS max_number, NULL::TEXT AS min_text, NULL::TEXT AS max_text
FROM (SELECT {0}::DOUBLE AS x FROM players) WHERE NOT isnan(x)
"""
_TEXT_PROFILE = (
    "SELECT '{0}', count({0}), NULL, NULL, NULL, NULL, min({0}), max({0}) FROM players"
)
COLUMN_PROFILE = " UNION ALL ".join(
    (_TEXT_PROFILE if dtype == "string" else _NUMERIC_PROFILE).format(name)
    for name, dtype in PLAYER_TYPES.items()
    if dtype != "date"
)

_SUBJECTS = {
    "edition": "'all'",
    "main_position": "tags[1]",
    "age": "age::TEXT",
    "overall_band": "(floor(overall / 5) * 5)::BIGINT::TEXT",
    "league_level": "league_level::TEXT",
    "league": "league_name",
    "nationality": "nationality_name",
}
_MEANS = ", ".join(
    f"avg({name}) AS mean_{name}"
    for name in ("overall", "age", "value_eur", "wage_eur", *SUMMARY_SKILLS)
)
_BREAKDOWN = f"""
SELECT '{{0}}' AS section, fifa_version, subject, count(*)::DOUBLE AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY fifa_version) AS share, {_MEANS},
    avg(potential::BIGINT - overall) AS mean_headroom, avg(overall_gain) AS mean_overall_gain,
    count(*) FILTER (league_level = 1) / count(*) AS top_division_share,
    count(*) FILTER (club_team_id IS NULL) / count(*) AS free_agent_share,
    avg((next_league_level < league_level)::INT) AS promoted_share
FROM (SELECT *, {{1}} AS subject FROM seasons) GROUP BY fifa_version, subject
"""
_QUANTILES = ", ".join(
    f"ordered[greatest(({percentile} * len(ordered) + 99) // 100, 1)]::DOUBLE AS {name}"
    for name, percentile in QUANTILES.items()
)
_DISTRIBUTION = f"""
SELECT 'distribution' AS section, fifa_version, '{{0}}' AS subject, missing_share, {_QUANTILES}
FROM (
    SELECT fifa_version, avg(({{0}} IS NULL)::INT) AS missing_share,
        list({{0}} ORDER BY {{0}}) FILTER ({{0}} IS NOT NULL) AS ordered
    FROM seasons GROUP BY fifa_version
)
"""
_UNPIVOT = """
SELECT * FROM ({0})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (section, fifa_version, subject))))
"""
_CORRELATION = """
SELECT 'correlation', fifa_version, '{0}', 'with_{1}', nullif(corr({0}, {1}), 'NaN')
FROM seasons WHERE {0} IS NOT NULL AND {1} IS NOT NULL GROUP BY fifa_version
"""
_LEADERBOARD = """
SELECT 'leaders', fifa_version, concat_ws(' ', short_name, '#' || player_id), '{0}', {0}
FROM seasons WHERE {0} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fifa_version ORDER BY {0} DESC, player_id) <= 10
"""
_SECTIONS = [
    *(
        _UNPIVOT.format(_BREAKDOWN.format(*dimension))
        for dimension in _SUBJECTS.items()
    ),
    *(_UNPIVOT.format(_DISTRIBUTION.format(name)) for name in ATTRIBUTES),
    *(_CORRELATION.format(*pair) for pair in product(ATTRIBUTES, OUTCOMES)),
    *map(_LEADERBOARD.format, LEADERBOARDS),
]
EXPLORATORY_REPORT = f"""
WITH seasons AS MATERIALIZED (
    SELECT * REPLACE (
        IF(isfinite(value_eur), value_eur, NULL) AS value_eur,
        IF(isfinite(wage_eur), wage_eur, NULL) AS wage_eur),
        next_overall::BIGINT - overall AS overall_gain
    FROM {LATEST_ROWS} LEFT JOIN (
        SELECT player_id, fifa_version - 1 AS fifa_version, overall AS next_overall,
            league_level AS next_league_level
        FROM {LATEST_ROWS}
    ) USING (player_id, fifa_version)
)
{" UNION ALL ".join(_SECTIONS)}
"""

CLUB_SPELLS = """
WITH marked AS (
    SELECT *, lag(fifa_version) OVER career IS NULL
        OR fifa_version - lag(fifa_version) OVER career > 1
        OR club_team_id IS DISTINCT FROM lag(club_team_id) OVER career
        OR league_level IS DISTINCT FROM lag(league_level) OVER career AS begins
    FROM (SELECT DISTINCT * FROM players)
    WINDOW career AS (PARTITION BY player_id ORDER BY fifa_version, fifa_update)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (
        PARTITION BY player_id ORDER BY fifa_version, fifa_update)::INT AS spell_no
    FROM marked
)
SELECT player_id, spell_no, club_team_id, league_level,
    min(fifa_version) AS from_version,
    first(fifa_update ORDER BY fifa_version, fifa_update) AS from_update,
    max(fifa_version) AS to_version,
    last(fifa_update ORDER BY fifa_version, fifa_update) AS to_update,
    count(*) AS snapshots,
    spell_no = max(spell_no) OVER (PARTITION BY player_id) AND to_version = 23 AS is_current
FROM numbered GROUP BY player_id, spell_no, club_team_id, league_level
"""

EDITION_RETENTION = """
WITH careers AS (
    SELECT min(fifa_version) AS first_version, list(DISTINCT fifa_version) AS editions,
        count(*) OVER (PARTITION BY min(fifa_version)) AS cohort_size
    FROM players GROUP BY player_id
)
SELECT first_version, fifa_version, cohort_size, count(*) AS present,
    count(*) FILTER (list_contains(editions, fifa_version + 1)) AS retained,
    count(*) FILTER (fifa_version > first_version AND NOT list_contains(editions, fifa_version - 1))
        AS returned,
    count(*) / cohort_size AS present_share
FROM (SELECT *, unnest(editions) AS fifa_version FROM careers)
GROUP BY first_version, fifa_version, cohort_size
"""

LEVEL_TRANSITIONS = f"""
SELECT *, player_count / sum(player_count) OVER (PARTITION BY fifa_version, from_level) AS share
FROM (
    SELECT a.fifa_version, coalesce(a.league_level, 0) AS from_level,
        coalesce(b.league_level, 0) AS to_level, count(*) AS player_count
    FROM {LATEST_ROWS} a JOIN {LATEST_ROWS} b
        ON a.player_id = b.player_id AND b.fifa_version = a.fifa_version + 1
    GROUP BY ALL
)
"""
