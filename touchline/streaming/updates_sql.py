"""DuckDB batch queries that reproduce the final results of the streaming jobs in ``updates``."""

from touchline.plans.sql_fragments import (
    VALID_UPDATES,
    PACKED_COLUMNS,
    POSITIONS,
    nearest_templates,
)

_CURRENT_RECORDS = f"""(
    SELECT * FROM {VALID_UPDATES} QUALIFY row_number() OVER (
        PARTITION BY player_id, fifa_version ORDER BY fifa_update DESC, update_id DESC) = 1
)"""
_MEMBERS = f"(SELECT unnest({POSITIONS}) AS position, * FROM {_CURRENT_RECORDS} WHERE fifa_version = 23)"

CURRENT_RECORDS = f"SELECT update_id, {PACKED_COLUMNS} FROM {_CURRENT_RECORDS}"

TEMPLATE_SIZES = f"""
SELECT template_id, position, count(player_id) AS members, coalesce(sum(distance), 0) AS cost
FROM style_templates LEFT JOIN {nearest_templates(_MEMBERS)} USING (template_id, position)
GROUP BY ALL
"""

LEVEL_CHANGES = f"""
SELECT player_id, fifa_version, fifa_update,
    lag(league_level) OVER (PARTITION BY player_id ORDER BY fifa_version, fifa_update) AS old_level,
    league_level AS new_level, league_level = 1 AS reached_top
FROM (
    SELECT * FROM {VALID_UPDATES} QUALIFY row_number() OVER (
        PARTITION BY player_id, fifa_version, fifa_update ORDER BY update_id DESC) = 1
) WHERE league_level IS NOT NULL
QUALIFY old_level != new_level
"""
