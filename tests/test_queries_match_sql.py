"""Compare every exact, deterministic query with its reference SQL run in DuckDB."""

import pytest

from tests.comparing import assert_tables_equal, run_sql
from touchline.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    potential,
    potential_sql,
    roster,
    roster_sql,
    similarity,
    similarity_sql,
    steps,
    steps_sql,
    styles,
    styles_sql,
    templates,
    templates_sql,
)

QUERIES = [
    (ingest.csv_sink, ingest_sql.ROSTER_AFTER_CSV_ROUND_TRIP),
    (ingest.infer_file_schema, ingest_sql.INFERRED_FILE_SCHEMA),
    (ingest.validate_player_files, ingest_sql.FILE_VALIDATION),
    (ingest.load_player_files, ingest_sql.LOADED_RECORDS),
    (ingest.merge_roster_updates, ingest_sql.MERGED_ROSTER),
    (roster.latest_player_rows, roster_sql.LATEST_PLAYER_ROWS),
    (roster.panel_quality_audit, roster_sql.QUALITY_AUDIT),
    (roster.column_profile, roster_sql.COLUMN_PROFILE),
    (roster.exploratory_analysis, roster_sql.EXPLORATORY_REPORT),
    (roster.club_spells, roster_sql.CLUB_SPELLS),
    (roster.edition_retention, roster_sql.EDITION_RETENTION),
    (roster.level_transitions, roster_sql.LEVEL_TRANSITIONS),
    (features.training_set, features_sql.TRAINING_SET),
    (features.scoring_set, features_sql.SCORING_SET),
    (features.next_season_labels, features_sql.NEXT_SEASON_LABELS),
    (features.position_index, features_sql.POSITION_INDEX),
    (features.feature_drift, features_sql.FEATURE_DRIFT),
    (evaluation.outcome_pairs, evaluation_sql.OUTCOME_PAIRS),
    (evaluation.backtest, evaluation_sql.BACKTEST),
    (evaluation.backtest_by_segment, evaluation_sql.BACKTEST_BY_SEGMENT),
    (evaluation.rolling_backtest, evaluation_sql.ROLLING_BACKTEST),
    (evaluation.roc_auc, evaluation_sql.ROC_AREAS),
    (evaluation.threshold_curve, evaluation_sql.THRESHOLD_CURVE),
    (evaluation.estimate_calibration, evaluation_sql.ESTIMATE_CALIBRATION),
    (potential.potential_lookup, potential_sql.POTENTIAL_ANSWERS),
    (potential.export_scores, potential_sql.EXPORTED_SCORES),
    (potential.attach_names, potential_sql.NAMED_ESTIMATES),
    (potential.prospect_ranking, potential_sql.PROSPECT_RANKING),
    (potential.potential_rollup, potential_sql.POTENTIAL_ROLLUP),
    (potential.request_outcomes, potential_sql.REQUEST_OUTCOMES),
    (potential.unknown_requested_players, potential_sql.UNKNOWN_REQUESTED_PLAYERS),
    (potential.requests_as_of, potential_sql.RECORDS_IN_FORCE),
    (potential.most_requested_players, potential_sql.MOST_REQUESTED_PLAYERS),
    (styles.position_pool, styles_sql.LEFT_WING_POOL),
    (styles.player_positions, styles_sql.PLAYER_POSITIONS),
    (styles.pool_sizes, styles_sql.POOL_SIZES),
    (styles.style_vectors, styles_sql.STYLE_VECTORS),
    (styles.style_drift, styles_sql.STYLE_DRIFT),
    (styles.pool_style_profile, styles_sql.POOL_STYLE_PROFILE),
    (styles.pool_percentiles, styles_sql.POOL_PERCENTILES),
    (similarity.top_similar, similarity_sql.TOP_SIMILAR),
    (similarity.scaled_top_similar, similarity_sql.SCALED_TOP_SIMILAR),
    (similarity.cheaper_prospects, similarity_sql.CHEAPER_PROSPECTS),
    (similarity.historical_comparables, similarity_sql.HISTORICAL_COMPARABLES),
    (similarity.style_twins, similarity_sql.SIMILAR_STYLE_PAIRS),
    (similarity.style_families, similarity_sql.STYLE_COMPONENTS),
    (templates.nearest_template, templates_sql.NEAREST_TEMPLATE),
    (templates.template_peers, templates_sql.TEMPLATE_PEERS),
    (templates.template_silhouette, templates_sql.TEMPLATE_SILHOUETTE),
    (steps.edition_filter, steps_sql.CURRENT_EDITION_ROWS),
    (steps.distinct_rows, steps_sql.DISTINCT_ROWS),
    (steps.player_lookup, steps_sql.WATCHLIST_ROWS),
    (steps.first_match, steps_sql.WATCHLIST_CURRENT_ROWS),
    (steps.model_input, steps_sql.MODEL_INPUT),
    (steps.retained_cohort, steps_sql.RETAINED_COHORT),
    (steps.fill_training, steps_sql.FILLED_FOR_TRAINING),
    (steps.fill_scoring, steps_sql.FILLED_FOR_SCORING),
    (steps.forest_features, steps_sql.TRAINING_VECTORS),
    (steps.next_outcomes, steps_sql.NEXT_OUTCOMES),
    (steps.confusion_matrix, steps_sql.CONFUSION_MATRIX),
    (steps.classification_metrics, steps_sql.CLASSIFICATION_METRICS),
    (steps.scored_profiles, potential_sql.SCORED_PROFILES),
    (steps.export_columns, steps_sql.EXPORTED_COLUMNS),
    (steps.potential_flag, steps_sql.FLAGGED_ESTIMATES),
    (steps.potential_card, potential_sql.POTENTIAL_CARDS),
    (steps.similar_card, steps_sql.SIMILAR_PROFILES),
    (steps.style_features, steps_sql.CURRENT_STYLE_VECTORS),
    (steps.attach_clusters, steps_sql.GROUPED_PROFILES),
    (steps.cluster_peers, templates_sql.PEERS_BY_POSITION),
    (steps.peer_union, templates_sql.MERGED_PEERS),
]

pytestmark = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


def test_matches_sql_on_sample_data(spark, small_dir, query, sql):
    assert_tables_equal(query(spark, small_dir), run_sql(small_dir, sql))


def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, tight_limits, query, sql
):
    assert_tables_equal(query(spark, awkward_dir), run_sql(awkward_dir, sql))


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_tables_equal(query(spark, empty_dir), run_sql(empty_dir, sql))
