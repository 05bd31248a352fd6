"""Table schemas, column sets used by the jobs, and domain constants."""

from collections.abc import Mapping

# The random forest is trained on one edition and scores the next.
TRAINING_EDITION = 22
CURRENT_EDITION = 23

# League levels run from 1 (the top division) to 5. A score is an expected level, so lower is
# better, and a player "has potential" if the score does not exceed the threshold.
TOP_DIVISION = 1
LEVEL_RANGE = (1, 5)
RATING_RANGE = (1, 99)
POTENTIAL_THRESHOLD = 1.5

# Routes for potential and similarity requests.
POTENTIAL_ROUTE = "/judge"
SIMILARITY_ROUTE = "/data"
ROUTES = (POTENTIAL_ROUTE, SIMILARITY_ROUTE)

# Standard position tags. A non-standard tag still gets its own pool.
STANDARD_POSITIONS = tuple("GK CB LB RB LWB RWB CDM CM CAM LM RM LW RW CF ST".split())

# The 40 ratings that describe a playing style, in table order; the first six summarise the rest.
STYLE_RATINGS = (
    "pace",
    "shooting",
    "passing",
    "dribbling",
    "defending",
    "physic",
    "attacking_crossing",
    "attacking_finishing",
    "attacking_heading_accuracy",
    "attacking_short_passing",
    "attacking_volleys",
    "skill_dribbling",
    "skill_curve",
    "skill_fk_accuracy",
    "skill_long_passing",
    "skill_ball_control",
    "movement_acceleration",
    "movement_sprint_speed",
    "movement_agility",
    "movement_reactions",
    "movement_balance",
    "power_shot_power",
    "power_jumping",
    "power_stamina",
    "power_strength",
    "power_long_shots",
    "mentality_aggression",
    "mentality_interceptions",
    "mentality_positioning",
    "mentality_vision",
    "mentality_penalties",
    "mentality_composure",
    "defending_marking_awareness",
    "defending_standing_tackle",
    "defending_sliding_tackle",
    "goalkeeping_diving",
    "goalkeeping_handling",
    "goalkeeping_kicking",
    "goalkeeping_positioning",
    "goalkeeping_reflexes",
)
SUMMARY_SKILLS = STYLE_RATINGS[:6]

# Input features for every random forest, in feature vector order.
FOREST_FEATURES = (
    "overall",
    "potential",
    "value_eur",
    "age",
    "height_cm",
    "weight_kg",
    "league_level",
)

# Fill values for null or NaN features during training and scoring.
TRAINING_FILL_VALUES = {**dict.fromkeys(FOREST_FEATURES, 6.0), "league_level": 0.0}
SCORING_FILL_VALUES = dict.fromkeys(FOREST_FEATURES, 0.0)

# Columns of the training and scoring tables.
MODEL_COLUMNS = (
    "player_id",
    "fifa_version",
    "player_positions",
    *FOREST_FEATURES,
    "club_joined_date",
    "club_contract_valid_until_year",
)

# Columns excluded from exports.
METADATA_COLUMNS = (
    "fifa_version",
    "fifa_update",
    "fifa_update_date",
    "club_team_id",
    "club_position",
    "club_jersey_number",
    "club_loaned_from",
    "nationality_id",
    "nation_team_id",
    "nation_position",
    "nation_jersey_number",
)

# Profile columns returned for a similar player.
SIMILAR_CARD = (
    "player_id",
    "short_name",
    "player_positions",
    "overall",
    "potential",
    "value_eur",
    "wage_eur",
    "age",
    "club_name",
)

# Profile columns returned for a potential request.
POTENTIAL_PROFILE_COLUMNS = (
    "player_id",
    "prediction",
    "short_name",
    "long_name",
    "player_positions",
    "overall",
    "potential",
    "value_eur",
    "wage_eur",
    "age",
    "club_name",
    "league_name",
    "nationality_name",
)

# A player has one current row per edition, and one snapshot per roster update within it.
EDITION_KEY = ("player_id", "fifa_version")
SNAPSHOT_KEY = (*EDITION_KEY, "fifa_update")

# Every roster column with its Spark type, in table order.
PLAYER_TYPES = {
    "player_id": "bigint",
    "fifa_version": "int",
    "fifa_update": "int",
    "fifa_update_date": "date",
    "short_name": "string",
    "long_name": "string",
    "player_positions": "string",
    "overall": "int",
    "potential": "int",
    "value_eur": "double",
    "wage_eur": "double",
    "age": "int",
    "height_cm": "int",
    "weight_kg": "int",
    "league_name": "string",
    "league_level": "int",
    "club_team_id": "bigint",
    "club_name": "string",
    "club_position": "string",
    "club_jersey_number": "int",
    "club_loaned_from": "string",
    "club_joined_date": "date",
    "club_contract_valid_until_year": "int",
    "nationality_id": "bigint",
    "nationality_name": "string",
    "nation_team_id": "bigint",
    "nation_position": "string",
    "nation_jersey_number": "int",
    **dict.fromkeys(STYLE_RATINGS, "int"),
    "notes": "string",
}
MODEL_TYPES = {
    name: "double" if name in FOREST_FEATURES else PLAYER_TYPES[name]
    for name in MODEL_COLUMNS
}

# Schemas of the tables in a data folder.
TABLE_TYPES = {
    "players": PLAYER_TYPES,
    "player_files": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "player_updates": {
        "update_id": "bigint",
        "received_at": "timestamp",
        **PLAYER_TYPES,
    },
    "scout_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "route": "string",
        "player_id": "bigint",
    },
    "scout_estimates": {
        "player_id": "bigint",
        "fifa_version": "int",
        "estimate": "double",
    },
    "style_templates": {
        "template_id": "bigint",
        "position": "string",
        **dict.fromkeys(STYLE_RATINGS, "int"),
    },
    "watchlist": {"player_id": "bigint", "added_on": "date"},
}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
