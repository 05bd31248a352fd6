"""End-to-end CLI tests, from CSV input to query results."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.cli import main
from touchline.plans.potential_sql import EXPORTED_SCORES
from touchline.plans.styles_sql import POOL_SIZES
from touchline.schema import FOREST_FEATURES
from touchline.sources.tables import table_path
from touchline.streaming.updates_sql import LEVEL_CHANGES


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a command with keyword arguments as CLI options and return the saved table."""

    def run_command(command, **options):
        output_path = tmp_path_factory.mktemp("result") / "table"
        cli_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *cli_args, f"--save={output_path}"])
        return pq.read_table(output_path)

    return run_command


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory with one CSV of 40 strikers in four styles, the first ten in the top division."""
    header = "player_id,fifa_version,fifa_update,short_name,player_positions,pace,"
    header += ",".join(FOREST_FEATURES)
    strong_features = "80,85,9000000,24,185,80,1"
    weak_features = "50,55,100000,30,175,70,4"
    lines = [
        f"{i},{edition},2,P{i},ST,{i % 2 + 30 * (i // 10)},{strong_features if i < 10 else weak_features}"
        for i in range(40)
        for edition in (22, 23)
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "roster.csv").write_text("\n".join([header, *lines]))
    return tmp_path / "inbox"


def test_forecast_then_look_up(run, inbox, tmp_path):
    assert run("forecast", files=inbox, output=tmp_path / "out").num_rows == 40
    for player_id, expected_flag in ((3, 1), (33, 0)):
        (profile,) = rows(
            run("lookup", scores=tmp_path / "out" / "profiles", player_id=player_id)
        )
        assert profile[:3] == (player_id, expected_flag, f"P{player_id}")
    with pytest.raises(SystemExit, match="already exists"):
        run("forecast", files=inbox, output=tmp_path / "out")


def test_load_cluster_and_search(run, inbox, tmp_path):
    players_path = tmp_path / "loaded"
    clusters_path = tmp_path / "clusters"
    assert run("load", files=inbox, store=players_path).num_rows == 80
    assert run("cluster", players=players_path, store=clusters_path).num_rows == 40
    peers = run("similar", players=players_path, store=clusters_path, player_id=12)
    assert sorted(peers["player_id"].to_pylist()) == list(range(10, 20))
    nearest = run("top-similar", players=inbox / "roster.csv", player_id=12, count=2)
    assert rows(nearest.select(["rank", "player_id"])) == [(1, 10), (2, 14)]
    with pytest.raises(SystemExit, match="either"):
        run("similar", players=players_path)


def test_train_then_score(run, tiny_dir, tmp_path):
    options = {"players": table_path(tiny_dir, "players"), "store": tmp_path}
    with pytest.raises(SystemExit, match="No forest"):
        run("score", **options)
    assert set(run("train", **options)["tree_id"].to_pylist()) == set(range(10))
    snapshots = run_sql(tiny_dir, "SELECT DISTINCT * FROM players")
    assert run("score", **options).num_rows == snapshots.num_rows


def test_export_of_provided_scores(run, tiny_dir, tmp_path):
    players_path, estimates_path = (
        table_path(tiny_dir, name) for name in ("players", "scout_estimates")
    )
    exported = run(
        "export",
        players=players_path,
        estimates=estimates_path,
        output=tmp_path / "out",
    )
    assert_tables_equal(exported, run_sql(tiny_dir, EXPORTED_SCORES))


def test_updates_propagate_to_roster_scores_and_clusters(run, tiny_dir, tmp_path):
    players_path, updates_path = (
        table_path(tiny_dir, name) for name in ("players", "player_updates")
    )
    merged = run(
        "merge", players=players_path, updates=updates_path, store=tmp_path
    ).to_pandas()
    inserted_ids = set(
        merged.query("fifa_version == 23 and action == 'inserted'").player_id
    )
    run("cluster", players=players_path, store=tmp_path)
    scores, clusters = (
        run(
            command, players=players_path, updates=updates_path, store=tmp_path
        ).to_pandas()
        for command in ("refresh-scores", "refresh-clusters")
    )
    assert inserted_ids == set(scores.query("change == 'new'").player_id)
    assert set(clusters[clusters.player_id.isin(inserted_ids)].change) == {"new"}


def test_streams_and_named_queries(run, inbox, tiny_dir, tmp_path):
    assert run("watch", inbox=inbox, store=tmp_path / "rows").num_rows == 80
    changes = run(
        "stream", job="level-changes", data=tiny_dir, store=tmp_path / "changes"
    )
    assert_tables_equal(changes, run_sql(tiny_dir, LEVEL_CHANGES))
    assert_tables_equal(
        run("query", name="pool_sizes", data=tiny_dir), run_sql(tiny_dir, POOL_SIZES)
    )
