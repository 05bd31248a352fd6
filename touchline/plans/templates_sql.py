"""Brute-force DuckDB SQL equivalents of the queries in ``templates``."""

from touchline.plans.sql_fragments import (
    CURRENT_ROSTER,
    POOL_MEMBERS,
    SIMILAR_PROFILE_COLUMNS,
    WATCHLIST_FILTER,
    distance,
    nearest_templates,
)

NEAREST_TEMPLATE = f"SELECT * FROM {nearest_templates(POOL_MEMBERS)}"

PEERS_BY_POSITION = f"""
WITH placed AS ({NEAREST_TEMPLATE})
SELECT position, t.player_id AS target_id, p.player_id
FROM (SELECT * FROM placed WHERE {WATCHLIST_FILTER}) t JOIN placed p USING (position, template_id)
"""

MERGED_PEERS = f"""
SELECT target_id, player_id, count(*)::INT AS shared_groups FROM ({PEERS_BY_POSITION}) GROUP BY ALL
"""

TEMPLATE_PEERS = f"""
SELECT target_id, shared_groups, {SIMILAR_PROFILE_COLUMNS}
FROM ({MERGED_PEERS}) JOIN {CURRENT_ROSTER} USING (player_id)
"""

TEMPLATE_SILHOUETTE = f"""
WITH placed AS (
    SELECT * FROM ({NEAREST_TEMPLATE}) JOIN {CURRENT_ROSTER} USING (player_id)
), to_groups AS (
    SELECT position, p.player_id, p.template_id = q.template_id AS own,
        avg({distance("p", "q")}) FILTER (p.player_id != q.player_id) AS mean_distance
    FROM placed p JOIN placed q USING (position) GROUP BY position, p.player_id, own, q.template_id
), per_player AS (
    SELECT position, player_id, min(mean_distance) FILTER (own) AS a,
        min(mean_distance) FILTER (NOT own) AS b
    FROM to_groups GROUP BY ALL
)
SELECT template_id, position, count(*) AS members, sum(distance) AS cost, avg(CASE
    WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
    ELSE (b - a) / greatest(a, b)
END) AS silhouette
FROM placed JOIN per_player USING (position, player_id) GROUP BY ALL
"""
