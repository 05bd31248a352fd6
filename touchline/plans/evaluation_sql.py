"""DuckDB reference queries for ``evaluation``."""

from touchline.plans.sql_fragments import (
    LATEST_ROWS,
    RETAINED_FILTER,
    confusion_matrix_counts,
)

_PAIRS = """(
    SELECT DISTINCT player_id, estimate, league_level AS next_league_level
    FROM scout_estimates e JOIN players p USING (player_id)
    WHERE e.fifa_version = 22 AND p.fifa_version = 23
        AND player_id IN (SELECT player_id FROM players WHERE fifa_version = 22)
)"""
_LABELLED_PAIRS = f"(SELECT * FROM {_PAIRS} WHERE isfinite(estimate) AND next_league_level IS NOT NULL)"
_RATES = "tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall"

OUTCOME_PAIRS = f"""
SELECT *, CASE
    WHEN estimate IS NULL OR next_league_level IS NULL THEN 'excluded'
    WHEN estimate <= 1.5 THEN IF(next_league_level = 1, 'tp', 'fp')
    ELSE IF(next_league_level = 1, 'fn', 'tn')
END AS cell FROM {_PAIRS}
"""

BACKTEST = f"""
SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, {_RATES},
    2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM (
    SELECT {confusion_matrix_counts()},
        count(*) FILTER (estimate IS NULL OR next_league_level IS NULL) AS excluded
    FROM {_PAIRS}
)
"""

BACKTEST_BY_SEGMENT = f"""
WITH scored AS (SELECT * FROM {LATEST_ROWS} WHERE fifa_version = 22), segments AS (
    SELECT player_id, 'position' AS dimension, unnest(tags) AS segment FROM scored
    UNION ALL SELECT player_id, 'nationality', nationality_name FROM scored
    UNION ALL SELECT player_id, 'age', age::TEXT FROM scored
)
SELECT dimension, segment, {confusion_matrix_counts()}, {_RATES}
FROM {_LABELLED_PAIRS} JOIN segments USING (player_id) GROUP BY dimension, segment
"""

ROLLING_BACKTEST = f"""
WITH cases AS (
    SELECT e.fifa_version, b.league_level AS next_league_level,
        unnest(['estimate', 'same_level']) AS predictor, unnest([estimate, a.league_level]) AS guess
    FROM (SELECT DISTINCT * FROM scout_estimates WHERE isfinite(estimate)) e
    JOIN {LATEST_ROWS} a ON a.player_id = e.player_id AND a.fifa_version = e.fifa_version
    JOIN {LATEST_ROWS} b ON b.player_id = e.player_id AND b.fifa_version = e.fifa_version + 1
    WHERE a.league_level IS NOT NULL AND b.league_level IS NOT NULL
)
SELECT fifa_version, predictor, {confusion_matrix_counts("guess")},
    sqrt(avg(pow(guess - next_league_level, 2))) AS rmse, avg(abs(guess - next_league_level)) AS mae
FROM cases GROUP BY fifa_version, predictor
"""

_ROC_AREA = """
SELECT '{0}' AS definition,
    (SELECT count(*) FROM {0} WHERE positive) AS positives,
    (SELECT count(*) FROM {0} WHERE NOT positive) AS negatives,
    avg(((a.score > b.score)::INT + (a.score >= b.score)::INT) / 2) AS auc
FROM {0} a JOIN {0} b ON a.positive AND NOT b.positive
"""
ROC_AREAS = f"""
WITH has_league AS (
    SELECT estimate AS score, level > 0.5 AS positive FROM (
        SELECT DISTINCT player_id, estimate, coalesce(league_level, 0) AS level
        FROM scout_estimates JOIN players USING (player_id, fifa_version)
        WHERE fifa_version = 22 AND {RETAINED_FILTER} AND NOT isnan(estimate)
    )
), top_division AS (
    SELECT -estimate AS score, next_league_level = 1 AS positive FROM {_PAIRS}
    WHERE NOT isnan(estimate)
)
{_ROC_AREA.format("has_league")} UNION ALL {_ROC_AREA.format("top_division")}
"""

THRESHOLD_CURVE = f"""
SELECT *, {_RATES}, fp / nullif(fp + tn, 0) AS false_positive_rate FROM (
    SELECT DISTINCT estimate AS threshold,
        count(*) FILTER (next_league_level = 1) OVER (ORDER BY estimate) AS tp,
        count(*) FILTER (next_league_level != 1) OVER (ORDER BY estimate) AS fp,
        count(*) FILTER (next_league_level = 1) OVER () - tp AS fn,
        count(*) FILTER (next_league_level != 1) OVER () - fp AS tn
    FROM {_LABELLED_PAIRS}
)
"""

ESTIMATE_CALIBRATION = f"""
SELECT ceil(estimate * 4) / 4 AS band, count(*) AS pair_count, avg(estimate) AS mean_estimate,
    avg(next_league_level) AS mean_next_level, avg((next_league_level = 1)::INT) AS top_share
FROM {_LABELLED_PAIRS} GROUP BY band
"""
