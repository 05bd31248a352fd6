"""Hand-computed test cases for error-prone business rules, plus error bounds for the sketches."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.builders import frame, make_player
from tests.comparing import rows, run_sql
from touchline.functions.scores import potential_flag
from touchline.jobs.forecast import run_backtest
from touchline.operators import cohorts, evaluation, pools, potential, profiling, roster
from touchline.plans.features import approx_feature_quantiles
from touchline.plans.roster import approx_distinct_players
from touchline.schema import FOREST_FEATURES

# Fields: player ID, edition, short name, positions, value, league level, estimate.
PANEL = [
    (1, 22, "A", "LW, ST", 100.0, 1, 1.0),
    (1, 23, "A", "LW, ST", 110.0, 1, 1.5),
    (2, 22, "B", "LWB", None, 2, 1.5),
    (2, 23, "B2", "LWB", None, 2, 1.6),
    (3, 22, "C", "CM", 50.0, 3, 2.5),
    (3, 23, "C", "CM,LW", 60.0, 1, None),
    (4, 22, "D", "CB", 40.0, 4, 4.0),
    (4, 23, "D", "CB", 40.0, 4, None),
    (5, 22, "E", "GK", 10.0, None, 0.0),
    (5, 23, "E", "GK", 10.0, None, None),
    (6, 22, "F", "ST", 20.0, 1, 1.0),
    (7, 23, "G", "RM, LM, LW", 30.0, 2, None),
    (8, 22, "H", "CB", 5.0, 2, 4.0),
    (8, 23, "H", None, 5.0, 4, None),
    (8, 23, "H", None, 5.0, 4, None),
]


@pytest.fixture(scope="module")
def players(spark):
    records = [
        make_player(
            i, edition, tags=tags, short_name=name, value_eur=value, league_level=level
        )
        for i, edition, name, tags, value, level, _ in PANEL
    ]
    return frame(spark, records)


@pytest.fixture(scope="module")
def estimates(spark):
    records = [
        make_player(*row[:2], estimate=row[-1]) for row in PANEL if row[-1] is not None
    ]
    return frame(spark, records, "scout_estimates")


def test_training_set_uses_retained_players_and_imputes_differently_from_scoring(
    players,
):
    columns = "player_id", "value_eur", "league_level"
    training = rows(cohorts.training_set(players).select(*columns))
    assert training == [
        (1, 100, 1),
        (2, 6, 2),
        (3, 50, 3),
        (4, 40, 4),
        (5, 10, 0),
        (8, 5, 2),
    ]
    scoring = rows(cohorts.scoring_set(players).select(*columns))
    assert len(scoring) == 8 and {(2, 0, 2), (5, 10, 0), (7, 30, 2)} < set(scoring)


def test_non_numeric_feature_is_cast_to_null(players):
    malformed_df = players.withColumn("overall", players.short_name)
    assert rows(cohorts.model_input(malformed_df).select("overall").distinct()) == [
        (None,)
    ]


def test_position_pool_requires_exact_tag_match(players):
    wingers = pools.rows_with_tag(roster.filter_edition(players, 23), "LW")
    assert rows(wingers.select("player_id")) == [(1,), (3,), (7,)]


def test_position_tags_preserve_order_case_and_trailing_spaces(spark):
    positions = pools.listed_positions(
        frame(spark, [make_player(1, tags=", ST,\t lw,ST,, LW ,")])
    )
    assert rows(positions) == [(1, 0, "ST"), (1, 1, "lw"), (1, 2, "LW ")]


def test_backtest_computes_metrics_and_writes_report(players, estimates, tmp_path):
    metrics = run_backtest(players, estimates, str(tmp_path))
    assert rows(metrics) == [(1, 1, 1, 2, 1, 0.6, 0.5, 0.5, 0.5)]
    profile = players.sparkSession.read.json(str(tmp_path / "pair_profile"))
    column_stats = rows(
        profile.select("column_name", "value_count", "min_number", "max_number")
    )
    assert column_stats == [("estimate", 6, 0, 4), ("next_league_level", 5, 1, 4)]


def test_roc_auc_differs_by_label_definition(players, estimates):
    aucs = rows(evaluation.estimate_roc_areas(players, estimates))
    assert aucs == [
        ("has_league", 5, 1, 1.0),
        ("top_division", 2, 3, pytest.approx(5 / 6)),
    ]


def test_potential_flag_handles_threshold_boundary_and_missing_scores(spark):
    scores = [
        {"player_id": i, "estimate": s}
        for i, s in enumerate([1.5, 1.51, None, math.nan])
    ]
    estimates = frame(spark, scores, "scout_estimates")
    for keep_null, expected in ((False, [1, 0, 1, 0]), (True, [1, 0, None, 0])):
        flagged = estimates.select(
            "player_id", potential_flag("estimate", keep_null=keep_null)
        )
        assert [flag for _, flag in rows(flagged)] == expected


def test_missing_rating_modes_zero_fill_skip_or_raise(spark):
    df = frame(spark, [make_player(1), make_player(2, pace=None)])
    assert rows(pools.pool_members(df).selectExpr("vector[0]")) == [(0,), (50,)]
    assert rows(pools.pool_members(df, "skip").select("player_id")) == [(1,)]
    with pytest.raises(PySparkException, match="missing for player 2"):
        pools.pool_members(df, "error").collect()


def test_potential_lookup_for_single_player(players, estimates):
    scored = potential.scored_profiles(players, estimates)
    results_by_id = {
        i: rows(potential.look_up_potential(scored, i)) for i in (1, 2, 3, 404)
    }
    flags = {i: [row[:3] for row in results] for i, results in results_by_id.items()}
    assert flags == {1: [(1, 1, "A")], 2: [(2, 0, "B2")], 3: [], 404: []}


def test_attach_names_returns_both_names_for_renamed_player(players, estimates):
    named_estimates = potential.attach_names(
        potential.distinct_estimates(estimates), players
    )
    assert rows(named_estimates) == [(1, 1.5, "A"), (2, 1.6, "B"), (2, 1.6, "B2")]


def test_position_lists_are_indexed_by_frequency_then_alphabetically(players):
    indexed = profiling.index_by_frequency(
        cohorts.training_set(players), "player_positions"
    )
    index_mapping = rows(
        indexed.select("player_positions_idx", "player_positions").distinct()
    )
    assert index_mapping == list(enumerate(["CB", "CM", "GK", "LW, ST", "LWB"]))


def test_edition_gap_ends_club_spell(spark):
    career = [
        (19, 2, 1),
        (20, 2, 1),
        (22, 2, 1),
        (23, 2, None),
        (23, 3, None),
        (23, 4, 1),
    ]
    snapshots = frame(
        spark,
        [make_player(1, *version, club_team_id=club) for *version, club in career],
    )
    spells = roster.club_spells(snapshots).drop("player_id", "league_level")
    assert rows(spells) == [
        (1, 1, 19, 2, 20, 2, 2, False),
        (2, 1, 22, 2, 22, 2, 1, False),
        (3, None, 23, 2, 23, 3, 2, False),
        (4, 1, 23, 4, 23, 4, 1, True),
    ]


def test_approx_quantile_rank_error_is_within_one_percent(spark, medium_dir):
    players_pdf = run_sql(medium_dir, "SELECT * FROM players").to_pandas()
    quantiles = (
        approx_feature_quantiles(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values("cut")
    )
    assert (
        len(quantiles) == players_pdf.fifa_version.nunique() * len(FOREST_FEATURES) * 31
    )
    for (edition, feature), group in quantiles.groupby(["fifa_version", "feature"]):
        values = np.sort(
            players_pdf[players_pdf.fifa_version == edition][feature].dropna()
        )
        assert (
            group.cut_value.is_monotonic_increasing
            and group.cut_value.isin(values).all()
        )
        lower_rank, upper_rank = (
            values.searchsorted(group.cut_value, side) for side in ("left", "right")
        )
        assert (lower_rank / len(values) <= group.cut / 32 + 0.01).all()
        assert (upper_rank / len(values) >= group.cut / 32 - 0.01).all()


def test_approx_distinct_count_is_within_five_percent(spark, medium_dir):
    exact_sql = """
        SELECT nationality_id, fifa_version, count(*), count(DISTINCT player_id) FROM players
        WHERE nationality_id IS NOT NULL GROUP BY nationality_id, ROLLUP (fifa_version)
    """
    approx_counts = rows(approx_distinct_players(spark, medium_dir))
    for approx_row, exact_row in zip(
        approx_counts, rows(run_sql(medium_dir, exact_sql)), strict=True
    ):
        assert approx_row == (*exact_row[:3], pytest.approx(exact_row[3], rel=0.05))
