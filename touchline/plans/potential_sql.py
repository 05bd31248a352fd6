"""DuckDB SQL equivalents of the ``potential`` queries."""

from touchline.plans.sql_fragments import (
    BEST_ESTIMATES,
    CURRENT_ROSTER,
    VALID_UPDATES,
    POOL_MEMBERS,
    SIMILAR_PROFILE_COLUMNS,
)
from touchline.schema import METADATA_COLUMNS, POTENTIAL_PROFILE_COLUMNS

SCORED_PROFILES = """
SELECT DISTINCT player_id, estimate AS prediction, p.* EXCLUDE (player_id)
FROM scout_estimates JOIN players p USING (player_id, fifa_version) WHERE fifa_version = 23
"""

POTENTIAL_CARDS = f"""
SELECT {", ".join(POTENTIAL_PROFILE_COLUMNS)}
FROM (SELECT * REPLACE (IF(prediction > 1.5, 0, 1) AS prediction) FROM ({SCORED_PROFILES}))
"""

POTENTIAL_ANSWERS = f"""
SELECT * FROM (SELECT DISTINCT request_id, player_id FROM scout_requests WHERE route = '/judge')
JOIN ({POTENTIAL_CARDS}) USING (player_id)
"""

EXPORTED_SCORES = (
    f"SELECT * EXCLUDE ({', '.join(METADATA_COLUMNS)}) FROM ({SCORED_PROFILES})"
)

NAMED_ESTIMATES = """
SELECT DISTINCT player_id, estimate, short_name
FROM scout_estimates e JOIN players USING (player_id) WHERE e.fifa_version = 23
"""

PROSPECT_RANKING = f"""
SELECT position, row_number() OVER (
    PARTITION BY position ORDER BY estimate, potential DESC NULLS LAST, player_id
)::INT AS rank, estimate, {SIMILAR_PROFILE_COLUMNS}, league_level
FROM {POOL_MEMBERS} JOIN {BEST_ESTIMATES} USING (player_id)
WHERE estimate <= 1.5 AND league_level IS DISTINCT FROM 1
QUALIFY rank <= 20
"""

_TOTALS = """
    count(*) AS player_count, count(estimate) AS scored_count,
    count(*) FILTER (estimate <= 1.5) AS flagged_count,
    coalesce(sum(value_eur) FILTER (estimate <= 1.5 AND NOT isnan(value_eur)), 0)
        AS flagged_value_eur
"""
POTENTIAL_ROLLUP = f"""
WITH scored AS (SELECT * FROM {CURRENT_ROSTER} LEFT JOIN {BEST_ESTIMATES} USING (player_id))
SELECT 'nation' AS scope, nationality_id, NULL AS league_name, NULL AS club_team_id, {_TOTALS}
FROM scored GROUP BY nationality_id
UNION ALL SELECT 'league', NULL, league_name, NULL, {_TOTALS} FROM scored GROUP BY league_name
UNION ALL SELECT 'club', NULL, league_name, club_team_id, {_TOTALS}
FROM scored GROUP BY league_name, club_team_id
UNION ALL SELECT 'all', NULL, NULL, NULL, {_TOTALS} FROM scored HAVING count(*) > 0
"""

REQUEST_OUTCOMES = f"""
SELECT DISTINCT request_id, route, player_id, CASE
    WHEN route IS NULL OR route NOT IN ('/data', '/judge') THEN 'bad_route'
    WHEN player_id IS NULL THEN 'no_id'
    WHEN player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player'
    WHEN fifa_version IS NULL THEN 'not_current'
    WHEN route = '/data' AND len(tags) = 0 THEN 'no_position'
    ELSE 'ok'
END AS status
FROM scout_requests LEFT JOIN {CURRENT_ROSTER} USING (player_id)
"""

UNKNOWN_REQUESTED_PLAYERS = """
SELECT route, player_id, count(DISTINCT request_id) AS request_count FROM scout_requests
WHERE route IN ('/data', '/judge') AND player_id IS NOT NULL
    AND player_id NOT IN (SELECT player_id FROM players WHERE fifa_version = 23)
GROUP BY ALL
"""

RECORDS_IN_FORCE = f"""
WITH records AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY player_id ORDER BY fifa_update DESC, update_id DESC NULLS LAST
    ) AS place
    FROM (FROM players UNION ALL BY NAME FROM {VALID_UPDATES}) WHERE fifa_version = 23
)
SELECT request_id, route, q.player_id,
    CASE WHEN place IS NULL THEN 'none' WHEN update_id IS NULL THEN 'roster' ELSE 'feed' END
        AS source,
    place IS DISTINCT FROM 1 AND (q.player_id IN (SELECT player_id FROM records)) IS TRUE
        AS superseded,
    fifa_update, update_id, {SIMILAR_PROFILE_COLUMNS.removeprefix("player_id, ")}, league_level
FROM scout_requests q LEFT JOIN records r
    ON q.player_id = r.player_id AND coalesce(received_at, '-infinity') <= requested_at
WHERE route IN ('/data', '/judge')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place) = 1
"""

MOST_REQUESTED_PLAYERS = """
SELECT * FROM (
    SELECT route, player_id, count(*) AS approx_requests FROM scout_requests
    WHERE route IN ('/data', '/judge') AND player_id IS NOT NULL GROUP BY ALL
) QUALIFY approx_requests >= 0.0015::DOUBLE * sum(approx_requests) OVER (PARTITION BY route)
"""
