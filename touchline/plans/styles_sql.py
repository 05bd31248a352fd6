"""DuckDB SQL equivalents of the queries in ``styles``."""

from touchline.plans.sql_fragments import (
    LATEST_ROWS,
    PACKED_COLUMNS,
    POOL_MEMBERS,
    RATINGS,
    POSITIONS,
    VECTOR,
)
from touchline.schema import STYLE_RATINGS, SUMMARY_SKILLS

_RATING_VALUES = f"""(
    SELECT player_id, fifa_version, tags, unnest(range({len(STYLE_RATINGS)})) AS slot,
        unnest({list(STYLE_RATINGS)}) AS rating, unnest([{RATINGS}])::BIGINT AS value
    FROM {LATEST_ROWS}
)"""

LEFT_WING_POOL = f"""
SELECT {PACKED_COLUMNS} FROM players WHERE fifa_version = 23 AND list_contains({POSITIONS}, 'LW')
"""

PLAYER_POSITIONS = f"""
SELECT player_id, (list_position(tags, position) - 1)::INT AS ordinal, position FROM {POOL_MEMBERS}
"""

POOL_SIZES = f"""
SELECT position, count(*) AS player_count, count(*) FILTER (position = tags[1]) AS primary_count,
    (count(*) // 10)::INT AS k
FROM {POOL_MEMBERS} GROUP BY position
"""

STYLE_VECTORS = f"""
SELECT player_id, fifa_version, {VECTOR} AS features,
    ({len(STYLE_RATINGS)} - list_count([{RATINGS}]))::INT AS filled_count
FROM {LATEST_ROWS}
"""

STYLE_DRIFT = f"""
SELECT player_id, fifa_version, count(change)::INT AS compared, sum(pow(change, 2)) AS distance,
    first(rating ORDER BY abs(change) DESC, slot) FILTER (change IS NOT NULL) AS top_rating,
    first(change ORDER BY abs(change) DESC, slot) FILTER (change IS NOT NULL) AS top_change
FROM (
    SELECT b.player_id, b.fifa_version, b.slot, b.rating, b.value - a.value AS change
    FROM {_RATING_VALUES} a JOIN {_RATING_VALUES} b
        ON a.player_id = b.player_id AND a.slot = b.slot AND b.fifa_version = a.fifa_version + 1
) GROUP BY ALL
"""

POOL_STYLE_PROFILE = f"""
SELECT fifa_version, position, rating, count(value) AS value_count,
    count(*) - count(value) AS null_count, avg(value) AS mean, stddev_samp(value) AS stddev,
    median(value::DOUBLE) AS median
FROM (SELECT *, unnest(tags) AS position FROM {_RATING_VALUES}) GROUP BY ALL
"""

_PERCENTILE = """IF({0} IS NULL, NULL,
    count({0}) OVER (PARTITION BY position ORDER BY {0}) / count({0}) OVER (PARTITION BY position)
) AS {0}_pct"""
POOL_PERCENTILES = f"""
SELECT position, player_id, {", ".join(map(_PERCENTILE.format, SUMMARY_SKILLS))} FROM {POOL_MEMBERS}
"""
