"""DuckDB batch query that reproduces the final result of the streaming job in ``estimates``."""

from touchline.plans.sql_fragments import LATEST_ROWS, confusion_matrix_counts

MATRIX_BY_EDITION = f"""
SELECT e.fifa_version, {confusion_matrix_counts()}, (tp + tn) / count(*) AS accuracy
FROM (SELECT DISTINCT * FROM scout_estimates WHERE isfinite(estimate)) e
JOIN (SELECT *, league_level AS next_league_level FROM {LATEST_ROWS}) p
    ON p.player_id = e.player_id AND p.fifa_version = e.fifa_version + 1
WHERE next_league_level IS NOT NULL GROUP BY e.fifa_version
"""
