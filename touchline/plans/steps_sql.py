"""DuckDB SQL equivalents of the queries in ``steps`` that other modules do not cover."""

from touchline.plans.evaluation_sql import BACKTEST
from touchline.plans.features_sql import TRAINING_SET, filled_rows
from touchline.plans.sql_fragments import (
    CURRENT_ROSTER,
    FEATURES,
    SIMILAR_PROFILE_COLUMNS,
    RETAINED_FILTER,
    VECTOR,
    WATCHLIST_FILTER,
)
from touchline.plans.templates_sql import NEAREST_TEMPLATE
from touchline.schema import METADATA_COLUMNS, MODEL_TYPES

_TYPED_COLUMNS = ", ".join(
    f"{name}::{dtype} AS {name}" for name, dtype in MODEL_TYPES.items()
)

CURRENT_EDITION_ROWS = "SELECT * FROM players WHERE fifa_version = 23"

DISTINCT_ROWS = "SELECT DISTINCT * FROM players"

WATCHLIST_ROWS = f"SELECT * FROM players WHERE {WATCHLIST_FILTER}"

WATCHLIST_CURRENT_ROWS = (
    f"SELECT * EXCLUDE (tags) FROM {CURRENT_ROSTER} WHERE {WATCHLIST_FILTER}"
)

MODEL_INPUT = f"SELECT {_TYPED_COLUMNS} FROM players"

RETAINED_COHORT = f"{MODEL_INPUT} WHERE fifa_version = 22 AND {RETAINED_FILTER}"

FILLED_FOR_TRAINING = f"SELECT * FROM {filled_rows(0, 6)}"

FILLED_FOR_SCORING = f"SELECT * FROM {filled_rows(0, 0)}"

TRAINING_VECTORS = (
    f"SELECT player_id, [{FEATURES}] AS features, league_level FROM ({TRAINING_SET})"
)

NEXT_OUTCOMES = """
SELECT DISTINCT player_id, league_level AS next_league_level FROM players
WHERE fifa_version = 23 AND player_id IN (SELECT player_id FROM players WHERE fifa_version = 22)
"""

CONFUSION_MATRIX = f"SELECT tp, fp, fn, tn, excluded FROM ({BACKTEST})"

CLASSIFICATION_METRICS = f"""
SELECT accuracy, precision, recall, f1, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM ({BACKTEST})
"""

EXPORTED_COLUMNS = f"""
SELECT * EXCLUDE ({", ".join(METADATA_COLUMNS)}) FROM players WHERE fifa_version = 23
"""

FLAGGED_ESTIMATES = (
    "SELECT *, IF(estimate > 1.5, 0, 1) AS prediction FROM scout_estimates"
)

SIMILAR_PROFILES = f"SELECT {SIMILAR_PROFILE_COLUMNS} FROM {CURRENT_ROSTER}"

CURRENT_STYLE_VECTORS = f"SELECT player_id, {VECTOR} AS features FROM {CURRENT_ROSTER}"

GROUPED_PROFILES = f"""
SELECT position, template_id, {SIMILAR_PROFILE_COLUMNS}
FROM ({NEAREST_TEMPLATE}) JOIN {CURRENT_ROSTER} USING (player_id)
"""
