"""Test reports on a four-player dataset against hand-calculated expected values."""

from datetime import UTC, datetime
from math import sqrt

import pytest

from tests.builders import make_file_lines, make_player, style, write_tables
from tests.comparing import rows
from touchline.plans.catalog import named_queries

YOUNG_PLAYER_FIELDS = {"age": 20, "nationality_name": "A"}
PLAYERS = [
    make_player(1, 21, league_level=2),
    make_player(1, 22, league_level=2, **YOUNG_PLAYER_FIELDS),
    make_player(1, 23, league_level=1, value_eur=100),
    make_player(2, 22, league_level=1, **YOUNG_PLAYER_FIELDS, **style(49)),
    make_player(2, 23, league_level=2, value_eur=40, **style(52)),
    make_player(3, 21, league_level=3),
    make_player(3, 23, league_level=3, value_eur=70, **style(56)),
    make_player(4, 22, league_level=3),
]
ESTIMATES = [(1, 21, 3.0), (1, 22, 1.5), (2, 22, 1.2), (2, 23, 1.0), (3, 23, 2.0)]
# Request n is made on day n.
REQUESTS = [
    ("/data", 1),
    ("/judge", 1),
    ("/data", 1),
    ("/data", 4),
    ("/data", 9),
    ("data", 1),
]
# (arrival day, player_id, fifa_update). The second entry is an older, late-arriving update.
ARRIVALS = [(2, 1, 5), (3, 1, 4), (9, 9, 1)]
PACE_VARIANCE = 28 / 3

# Expected values for the leading columns of every row, keyed by query name.
EXPECTED = {
    "threshold_curve": [(1.2, 0, 1, 1, 0, 0, 0, 1), (1.5, 1, 1, 0, 0, 0.5, 1, 1)],
    "estimate_calibration": [(1.25, 1, 1.2, 2, 0), (1.5, 1, 1.5, 1, 1)],
    "backtest_by_segment": [
        (*segment, 1, 1, 0, 0, 0.5, 1)
        for segment in (("age", "20"), ("nationality", "A"), ("position", "CM"))
    ],
    "rolling_backtest": [
        (21, "estimate", 0, 0, 0, 1, 1, 1),
        (21, "same_level", 0, 0, 0, 1, 0, 0),
        (22, "estimate", 1, 1, 0, 0, sqrt((0.25 + 0.64) / 2), 0.65),
        (22, "same_level", 0, 1, 1, 0, 1, 1),
    ],
    "edition_retention": [
        (21, 21, 2, 2, 1, 0, 1),
        (21, 22, 2, 1, 1, 0, 0.5),
        (21, 23, 2, 2, 0, 1, 1),
        (22, 22, 2, 2, 1, 0, 1),
        (22, 23, 2, 1, 0, 0, 0.5),
    ],
    "level_transitions": [(21, 2, 2, 1, 1), (22, 1, 2, 1, 1), (22, 2, 1, 1, 1)],
    "potential_rollup": [
        (scope, None, None, None, 3, 2, 1, 40)
        for scope in ("all", "club", "league", "nation")
    ],
    "prospect_ranking": [("CM", 1, 1.0, 2)],
    "request_outcomes": [
        (request_id, *REQUESTS[request_id - 1], status)
        for request_id, status in enumerate(
            "ok ok ok not_current unknown_player bad_route".split(), 1
        )
    ],
    "unknown_requested_players": [("/data", 4, 1), ("/data", 9, 1)],
    "requests_as_of": [
        (1, "/data", 1, "roster", True, 2, None),
        (2, "/judge", 1, "feed", False, 5, 2),
        (3, "/data", 1, "feed", False, 5, 2),
        (4, "/data", 4, "none", False, None, None),
        (5, "/data", 9, "none", True, None, None),
    ],
    "style_drift": [
        (1, 22, 40, 0, "pace"),
        (1, 23, 40, 0, "pace"),
        (2, 23, 40, 9, "pace", 3),
    ],
    "pool_percentiles": [("CM", 1, 1 / 3, 1), ("CM", 2, 2 / 3, 1), ("CM", 3, 1, 1)],
    "template_silhouette": [
        (1, "CM", 2, 4, (32 / 36 + 12 / 16) / 2),
        (2, "CM", 1, 1, 0),
    ],
    "scaled_top_similar": [(1, 1, 2, 4 / PACE_VARIANCE), (1, 2, 3, 36 / PACE_VARIANCE)],
    "cheaper_prospects": [(1, 1, 4, 60, 2)],
    "historical_comparables": [(1, 1, 1, 2, 22, 20, 1, 2)],
    "panel_quality_audit": [
        (edition, count, count, count, 0, 0, 0, count, 0, 0)
        for edition, count in ((21, 2), (22, 3), (23, 3))
    ],
    "validate_player_files": [("a.csv", 4, 1, 1, 1, 1, 66)],
}

# One expected sample row for each of these queries, which return many rows.
EXPECTED_SAMPLE_ROWS = {
    "feature_drift": ("league_level", 0, 0, 1.5, 2, 1 / 3),
    "pool_style_profile": (23, "CM", "pace", 3, 0, 158 / 3, sqrt(PACE_VARIANCE), 52),
}


def day(day_of_month):
    return datetime(2023, 1, day_of_month, tzinfo=UTC)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # The malformed lines are synthetic test data.
    lines = ("player_id,fifa_version,age", "1,23,20", "1,23,20", "x,23,20", "", "2,23")
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        players=PLAYERS,
        player_files=make_file_lines("a.csv", *lines),
        player_updates=[
            make_player(
                player_id,
                update=update,
                update_id=arrival_day,
                received_at=day(arrival_day),
            )
            for arrival_day, player_id, update in ARRIVALS
        ],
        scout_estimates=[
            {"player_id": player_id, "fifa_version": edition, "estimate": estimate}
            for player_id, edition, estimate in ESTIMATES
        ],
        scout_requests=[
            {
                "request_id": n,
                "requested_at": day(n),
                "route": route,
                "player_id": player_id,
            }
            for n, (route, player_id) in enumerate(REQUESTS, 1)
        ],
        style_templates=[
            {"template_id": template_id, "position": "CM", **style(pace)}
            for template_id, pace in ((1, 50), (2, 57))
        ],
        watchlist=[{"player_id": 1}],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    result = rows(named_queries()[name](spark, data_dir))
    for actual, expected in zip(result, EXPECTED[name], strict=True):
        assert actual[: len(expected)] == pytest.approx(expected)


@pytest.mark.parametrize("name", EXPECTED_SAMPLE_ROWS)
def test_query_result_contains_sample_row(spark, data_dir, name):
    assert pytest.approx(EXPECTED_SAMPLE_ROWS[name]) in rows(
        named_queries()[name](spark, data_dir)
    )


def test_exploratory_report_includes_mean_value_per_edition(spark, data_dir):
    report = rows(named_queries()["exploratory_analysis"](spark, data_dir))
    assert any({23, "all", "mean_value_eur", 70} <= set(row) for row in report)
