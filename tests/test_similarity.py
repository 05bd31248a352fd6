"""Compare cell-indexed similarity search and template refinement with brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import frame, make_player, style, write_tables
from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.functions.style import style_vector
from touchline.operators import similarity
from touchline.operators.grouping import last_per_key
from touchline.operators.neighbours import NeighbourSearch
from touchline.plans import similarity as similarity_plans
from touchline.plans import similarity_sql, templates
from touchline.plans.sql_fragments import VECTOR
from touchline.schema import STYLE_RATINGS
from touchline.session import CELL_SIZE, ROWS_PER_TASK
from touchline.sources.tables import read_table

RANKING_COLUMNS = ("target_id", "rank", "distance", "player_id")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense pools with near-duplicates across cell boundaries, default ratings and extreme outliers."""
    players = brute_force.generate_random_players(500, ["CM", "CM, ST", "CM"], 12, 3)
    players += [make_player(1000 + i, tags="ST, CM") for i in range(60)]
    players += [make_player(2000 + i, **style(2**25 + i)) for i in range(3)] + [
        make_player(-1, tags="GK")
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), players=players)


def test_distance_ties_are_broken_by_player_id(spark):
    roster = frame(spark, [make_player(i) for i in range(30)])
    neighbour_ids = [i for i in range(21) if i != 4]
    expected = [
        (4, rank, 0.0, neighbour_id)
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]
    assert rows(similarity.most_similar(roster, 4).select(*RANKING_COLUMNS)) == expected
    assert rows(similarity.most_similar(roster, 404)) == []


def test_batch_search_matches_brute_force(spark, crowded_dir, any_limits):
    roster = read_table(spark, crowded_dir, "players")
    expected = brute_force.find_nearest_players(brute_force.read_pools(crowded_dir))
    assert (
        rows(similarity.most_similar(roster, roster).select(*RANKING_COLUMNS))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (similarity_plans.style_twins, similarity_sql.SIMILAR_STYLE_PAIRS),
        (similarity_plans.style_families, similarity_sql.STYLE_COMPONENTS),
    ],
    ids=["twins", "families"],
)
def test_near_duplicates_are_found_across_cell_boundaries(
    spark, crowded_dir, configure, query, sql
):
    configure({CELL_SIZE: "30", ROWS_PER_TASK: "200"})
    assert_tables_equal(query(spark, crowded_dir), run_sql(crowded_dir, sql))


def test_near_duplicate_distance_threshold_is_inclusive(spark):
    roster = frame(
        spark,
        [
            make_player(1),
            make_player(2, **style(rest=51)),
            make_player(3, **style(44, 48, 49)),
        ],
    )
    assert rows(similarity.near_duplicate_pairs(roster)) == [(1, 2, 40.0, 1)]


@pytest.mark.parametrize(("cell_size", "least_recall"), [("8192", 1.0), ("90", 0.93)])
def test_precomputed_neighbours_meet_minimum_recall(
    spark, small_dir, configure, cell_size, least_recall
):
    configure({CELL_SIZE: cell_size})
    pools = brute_force.read_pools(small_dir)
    pair_distances = brute_force.within_pool_distances(pools)
    exact = brute_force.find_nearest_players(pools)
    kth_distances = {target: distance for target, _, distance, _ in exact}

    neighbours_by_target = {target: [] for target in kth_distances}
    for target, rank, neighbour_id, distance in rows(
        similarity_plans.all_top_similar(spark, small_dir)
    ):
        neighbours_by_target[target].append((distance, neighbour_id))
        assert (rank, distance) == (
            len(neighbours_by_target[target]),
            pair_distances[target][neighbour_id],
        )
    assert all(
        0 < len(top_k) <= 20 and top_k == sorted(set(top_k))
        for top_k in neighbours_by_target.values()
    )
    hits = sum(
        d <= kth_distances[target]
        for target, top_k in neighbours_by_target.items()
        for d, _ in top_k
    )
    assert hits >= least_recall * len(exact)


def test_fraction_of_pairs_compared_decreases_with_pool_size(
    spark, medium_dir, configure
):
    configure({CELL_SIZE: "400"})
    players = read_table(spark, medium_dir, "players")
    # Build three pools by sampling 1/16, 1/4 and all of the players.
    members = (
        last_per_key(players, ["player_id"], ["fifa_version", "fifa_update"])
        .withColumn("one_in", F.explode(F.lit([16, 4, 1])))
        .filter("pmod(xxhash64(player_id, one_in), one_in) = 0")
        .withColumns({"position": F.expr("string(one_in)"), "vector": style_vector()})
        .selectExpr("position", "player_id AS id", "vector")
    )
    search = NeighbourSearch(members, members, 21)
    calibration = search.calibrate(0.95)
    assert calibration.agg(F.min("estimated_recall")).first()[0] >= 0.95

    exact_cost = dict(rows(search.effort()))
    approx_cost = dict(rows(search.effort(calibration)))
    assert exact_cost["16"] > 1.2 * exact_cost["4"] > 1.2**2 * exact_cost["1"]
    assert approx_cost["16"] > 1.5 * approx_cost["4"] > 1.5**2 * approx_cost["1"]
    assert approx_cost["1"] < 0.05


@pytest.mark.parametrize(
    ("data", "rows_per_task"), [("small_dir", 100_000), ("awkward_dir", 10)]
)
def test_refined_templates_match_reference_kmeans(
    spark, request, configure, data, rows_per_task
):
    data_dir = request.getfixturevalue(data)
    configure({ROWS_PER_TASK: str(rows_per_task)})
    pools = brute_force.read_pools(data_dir)
    initial_centroids_sql = (
        f"SELECT position, template_id, {VECTOR} FROM style_templates"
    )
    expected = []
    for position, (ids, centroids) in brute_force.read_pools(
        data_dir, initial_centroids_sql
    ).items():
        labels = np.array([])
        if position in pools:
            labels, centroids = brute_force.run_lloyd(pools[position].points, centroids)
        for cluster_idx, template_id in enumerate(ids):
            ratings = zip(STYLE_RATINGS, centroids[cluster_idx], strict=True)
            expected += [
                (template_id, position, *rating, (labels == cluster_idx).sum())
                for rating in ratings
            ]
    assert rows(templates.refine_templates(spark, data_dir)) == sorted(expected)
