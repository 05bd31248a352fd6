"""DuckDB SQL equivalents of the ``features`` queries."""

from touchline.plans.sql_fragments import FEATURES, RETAINED_FILTER
from touchline.schema import FOREST_FEATURES, MODEL_COLUMNS


def filled_rows(level_fill: int, default_fill: int) -> str:
    """Build a subquery of the full roster's model columns with null and NaN features imputed."""
    fill_values = {
        name: level_fill if name == "league_level" else default_fill
        for name in FOREST_FEATURES
    }
    fill_exprs = (
        f"IF({n} IS NULL OR isnan({n}), {v}, {n})::DOUBLE AS {n}"
        for n, v in fill_values.items()
    )
    return f"""(
        SELECT * REPLACE ({", ".join(fill_exprs)}) FROM (SELECT {", ".join(MODEL_COLUMNS)} FROM players)
    )"""


_MODEL_ROWS = (
    f"(SELECT * FROM players WHERE fifa_version IN (22, 23) AND {RETAINED_FILTER})"
)

TRAINING_SET = (
    f"SELECT * FROM {filled_rows(0, 6)} WHERE fifa_version = 22 AND {RETAINED_FILTER}"
)

SCORING_SET = f"SELECT *, [{FEATURES}] AS features FROM {filled_rows(0, 0)} WHERE fifa_version = 23"

NEXT_SEASON_LABELS = f"""
SELECT * FROM ({TRAINING_SET}) JOIN (
    SELECT DISTINCT player_id, league_level AS next_league_level FROM players
    WHERE fifa_version = 23 AND league_level IS NOT NULL
) USING (player_id)
"""

POSITION_INDEX = f"""
SELECT player_id, fifa_version, player_positions, (dense_rank() OVER (
    PARTITION BY fifa_version ORDER BY player_positions IS NULL, frequency DESC, player_positions
) - 1)::DOUBLE AS player_positions_idx
FROM (
    SELECT *, count(*) OVER (PARTITION BY fifa_version, player_positions) AS frequency
    FROM {_MODEL_ROWS}
)
"""

_DRIFT = """
SELECT '{0}' AS feature,
    count(*) FILTER (training AND missing) AS training_filled,
    count(*) FILTER (NOT training AND missing) AS scoring_filled,
    avg(x) FILTER (training) AS training_mean, avg(x) FILTER (NOT training) AS scoring_mean,
    max(gap) AS max_gap
FROM (
    SELECT *, abs(
        sum(training::INT) OVER (ORDER BY x) / nullif(sum(training::INT) OVER (), 0)
        - sum(1 - training::INT) OVER (ORDER BY x) / nullif(sum(1 - training::INT) OVER (), 0)
    ) AS gap
    FROM (
        SELECT fifa_version = 22 AS training, {0} IS NULL OR isnan({0}) AS missing,
            IF(missing, IF(training AND '{0}' != 'league_level', 6, 0), {0})::DOUBLE AS x
        FROM {1}
    )
)
"""
FEATURE_DRIFT = " UNION ALL ".join(
    _DRIFT.format(name, _MODEL_ROWS) for name in FOREST_FEATURES
)
