"""Tests for lookups against stored scores and clusters, and for yearly model promotion."""

from datetime import UTC, datetime

import numpy as np

from tests.builders import frame, make_player, style, write_tables
from tests.comparing import rows
from touchline.jobs.promotion import ForestRegistry
from touchline.jobs.scores import ScoreStore
from touchline.operators.cohorts import labelled_seasons
from touchline.operators.roster import current_roster
from touchline.plans import clusters, forecast
from touchline.schema import FOREST_FEATURES

NOW = datetime(2023, 1, 1, tzinfo=UTC)
STRONG_FEATURES = {**dict.fromkeys(FOREST_FEATURES, 1), **style(rest=80)}
WEAK_FEATURES = {**dict.fromkeys(FOREST_FEATURES, 4), **style(rest=20)}
SQUAD = [
    make_player(i, edition, **(STRONG_FEATURES if i < 10 else WEAK_FEATURES))
    for i in range(20)
    for edition in (22, 23)
]


def write_lookup_tables(folder, route, requested_ids, updates):
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOW,
            "route": route,
            "player_id": player_id,
        }
        for request_id, player_id in enumerate(requested_ids)
    ]
    update_rows = [
        {**row, "update_id": i, "received_at": NOW} for i, row in enumerate(updates)
    ]
    return write_tables(
        folder, players=SQUAD, player_updates=update_rows, scout_requests=requests
    )


def test_stored_scores_and_profiles_reflect_updates(spark, tmp_path):
    updates = [
        make_player(1, short_name="New", **STRONG_FEATURES),
        make_player(2, **WEAK_FEATURES),
        make_player(50, **STRONG_FEATURES),
    ]
    data_dir = write_lookup_tables(
        tmp_path, "/judge", [1, 1, 2, 15, 50, 404, None], updates
    )
    result = forecast.stored_potential_lookup(spark, data_dir)
    assert rows(
        result.select("player_id", "found", "prediction", "short_name", "overall")
    ) == [
        (1, True, 1, "New", 1),
        (2, True, 0, None, 4),
        (15, True, 0, None, 4),
        (50, True, 1, None, 1),
        (404, False, None, None, None),
    ]


def test_single_id_lookup_reads_one_bucket_per_table(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    players = frame(spark, SQUAD)
    store.initialise(players, current_roster(players))
    assert len(list(tmp_path.glob("*/*/_bucket=*"))) == 16
    assert len(store.look_up(3).inputFiles()) == 2


def test_stored_clusters_reflect_updates_and_flag_unknown_players(spark, tmp_path):
    new_players = [
        make_player(50, tags="NEW"),
        make_player(51, tags="NEW", **WEAK_FEATURES),
        make_player(52, tags=None),
    ]
    data_dir = write_lookup_tables(
        tmp_path,
        "/data",
        [2, 50, 52, 404, None],
        [make_player(2, **WEAK_FEATURES), *new_players],
    )
    result = clusters.stored_cluster_lookup(spark, data_dir)
    assert rows(result.select("target_id", "status", "player_id", "overall")) == [
        *((2, "ok", peer, 4) for peer in (2, *range(10, 20))),
        (50, "ok", 50, None),
        (50, "ok", 51, 4),
        (52, "no_position", None, None),
        (404, "unknown_player", None, None),
    ]


def test_serves_model_with_lower_holdout_error(spark, small_dir):
    result = forecast.retrain_and_promote(spark, small_dir).toPandas()
    holdout = result.query("fifa_version == 22")
    mse_by_role = {
        role: np.square(holdout[f"{role}_score"] - holdout.next_league_level).mean()
        for role in ("incumbent", "candidate")
    }
    best_role = min(mse_by_role, key=mse_by_role.get)
    assert set(result.serving) == {best_role} and set(holdout.player_id % 5) == {0}
    assert (result.prediction == (result[f"{best_role}_score"] <= 1.5)).all()


def test_retrain_replaces_untrained_incumbent_and_is_idempotent(spark, tmp_path):
    registry = ForestRegistry(spark, str(tmp_path))
    seasons = labelled_seasons(frame(spark, SQUAD))
    assert rows(registry.retrain(seasons)) == rows(registry.retrain(seasons))
    assert rows(registry.decisions.read()) == [(21, 22, None, 0.0, "candidate")]
    assert rows(registry.serving.read()) == [(21,), (22,)]
    assert rows(registry.flags.read().drop("score")) == [
        (i, int(i < 10)) for i in range(20)
    ]
