"""DuckDB batch queries that reproduce the final results of the streaming jobs in ``requests``."""

from touchline.plans.sql_fragments import CURRENT_ROSTER, RETAINED_FILTER

POTENTIAL_RESPONSES = f"""
WITH cards AS (
    SELECT player_id, short_name, overall, club_name,
        bool_or(estimate IS NULL OR estimate <= 1.5)::INT AS prediction
    FROM {CURRENT_ROSTER} JOIN scout_estimates USING (player_id, fifa_version) GROUP BY ALL
)
SELECT DISTINCT request_id, player_id, prediction IS NOT NULL AS found, prediction, short_name,
    overall, club_name
FROM scout_requests LEFT JOIN cards USING (player_id) WHERE route = '/judge'
"""

DAILY_REQUEST_COUNTS = f"""
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, route,
    count(*) AS request_count,
    count(*) FILTER (player_id IS NULL OR NOT {RETAINED_FILTER}) AS missed_count,
    count(DISTINCT player_id) AS player_count
FROM (SELECT DISTINCT * FROM scout_requests WHERE route IN ('/data', '/judge')) GROUP BY ALL
"""
