"""Tests for style clusters: structure, quality relative to standard k-means, and persistence."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.builders import frame, make_player, style, write_tables
from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.jobs.clusters import ClusterStore, find_similar_players
from touchline.operators.cells import CellIndex
from touchline.operators.clustering import StyleClusters, nearest_clusters
from touchline.operators.pools import deduplicate_styles, pool_members
from touchline.operators.roster import current_roster
from touchline.plans import clusters, steps
from touchline.session import CELL_SIZE
from touchline.sources.tables import read_table


def labels_by_pool(assignments_df, pools):
    assignments = rows(assignments_df.select("position", "player_id", "cluster"))
    cluster_by_member = {
        (position, player_id): cluster for position, player_id, cluster in assignments
    }
    assert (
        len(cluster_by_member)
        == len(assignments)
        == sum(len(pool.ids) for pool in pools.values())
    )
    return {
        position: np.array([cluster_by_member[position, i] for i in pool.ids])
        for position, pool in pools.items()
    }


@pytest.mark.parametrize("cell_size", ["8192", "200", "80"])
def test_clusters_converge_with_cost_close_to_reference_kmeans(
    spark, small_dir, configure, cell_size
):
    configure({CELL_SIZE: cell_size})
    pools = brute_force.read_pools(small_dir)
    labels = labels_by_pool(clusters.style_clusters(spark, small_dir), pools)
    for position, pool in pools.items():
        assert sorted(set(labels[position])) == list(range(max(len(pool.ids) // 10, 1)))
        centroids = [
            pool.points[labels[position] == label].mean(0)
            for label in sorted(set(labels[position]))
        ]
        assert (
            brute_force.distances(pool.points, np.array(centroids)).argmin(1)
            == labels[position]
        ).all()
    total_cost = sum(
        brute_force.kmeans_cost(pool.points, labels[position])
        for position, pool in pools.items()
    )
    assert total_cost <= 1.05 * brute_force.reference_kmeans_cost(pools)


def test_cluster_count_at_pool_size_boundaries(spark):
    pool_sizes = [1, 9, 19, 20, 29, 30]
    players = [
        row
        for size in pool_sizes
        for row in brute_force.generate_random_players(
            size, [f"P{size:02}"], 9, 6, first_id=100 * size
        )
    ]
    players += [make_player(-i, tags="SAME") for i in range(30)]
    assignments_df = StyleClusters.fit(
        pool_members(frame(spark, players))
    ).assignments()
    actual = rows(assignments_df.groupBy("position", "k").max("cluster"))
    assert [row[1:] for row in actual] == [
        (1, 0),
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 2),
        (3, 0),
    ]


def test_duplicate_ratings_share_a_cluster_and_cell_size_is_bounded(
    spark, tight_limits
):
    players = brute_force.generate_random_players(400, ["CM"], 9, 6)
    players += [make_player(1000 + i) for i in range(200)] + [
        make_player(-1, **style(2**31 - 1, -(2**31)))
    ]
    members_df = pool_members(frame(spark, players))
    cell_sizes = rows(
        CellIndex.build(deduplicate_styles(members_df)).points.groupBy("cell").count()
    )
    assert sum(size for _, size in cell_sizes) == 402
    assert max(size for _, size in cell_sizes) <= 40
    cluster_by_player = dict(
        rows(StyleClusters.fit(members_df).assignments().select("player_id", "cluster"))
    )
    assert len(cluster_by_player) == 601
    assert len({cluster_by_player[1000 + i] for i in range(200)}) == 1
    assert list(cluster_by_player.values()).count(cluster_by_player[-1]) == 1
    assert (
        set(cluster_by_player.values())
        == set(range(max(cluster_by_player.values()) + 1))
        <= set(range(60))
    )


def test_excess_cells_are_merged_into_nearest_cluster(spark, configure):
    configure({CELL_SIZE: "20"})
    players = [
        make_player(i, **style(i % 30, rest=20 if i < 30 else 80)) for i in range(60)
    ]
    assignments_df = StyleClusters.fit(
        pool_members(frame(spark, players)), cluster_size=30
    ).assignments()
    sizes_df = assignments_df.groupBy(assignments_df.player_id < 30, "cluster").count()
    assert sorted(row[1:] for row in rows(sizes_df)) == [(0, 30), (1, 30)]


def test_clusters_do_not_depend_on_partitioning(spark, configure):
    configure({CELL_SIZE: "100"})
    members_df = pool_members(
        frame(spark, brute_force.generate_random_players(200, ["CM"], 9, 6))
    )
    expected = StyleClusters.fit(members_df).assignments().toArrow()
    configure({"spark.sql.shuffle.partitions": "13"})
    assert_tables_equal(
        StyleClusters.fit(members_df.repartition(5)).assignments(), expected
    )


def test_similar_players_returns_members_of_target_cluster(spark, tmp_path):
    players = [
        make_player(i, tags="ST", **style(i % 10, rest=20 if i < 10 else 80))
        for i in range(20)
    ]
    roster_df = frame(
        spark, [*players, make_player(50, tags=None), make_player(60, tags="GK")]
    )
    single_result_df = find_similar_players(roster_df, 13, str(tmp_path / "one"))
    assert rows(single_result_df.select("target_id", "player_id")) == [
        (13, i) for i in range(10, 20)
    ]

    watchlist_df = frame(
        spark, [{"player_id": i} for i in (2, 2, 50, 404, None)], "watchlist"
    )
    batch_result_df = find_similar_players(
        roster_df, watchlist_df, str(tmp_path / "many")
    )
    assert rows(batch_result_df.select("target_id", "player_id")) == [
        (2, i) for i in range(10)
    ]
    assert rows(spark.read.json(str(tmp_path / "many" / "unknown_ids"))) == [(404,)]


def test_similar_players_are_symmetric_and_close(spark, small_dir):
    distances = brute_force.within_pool_distances(brute_force.read_pools(small_dir))
    requests = run_sql(
        small_dir, "SELECT player_id FROM scout_requests WHERE route = '/data'"
    )
    targets = {player_id for (player_id,) in rows(requests) if player_id in distances}
    actual = rows(
        clusters.similar_players(spark, small_dir).select("target_id", "player_id")
    )
    pairs = set(actual)
    assert len(pairs) == len(actual)
    assert (
        {target for target, _ in pairs}
        == {t for t, peer in pairs if t == peer}
        == targets
    )
    assert all((peer, target) in pairs for target, peer in pairs if peer in targets)
    assert all(
        (t, peer) in pairs
        for t in targets
        for peer, d in distances[t].items()
        if d == 0
    )
    assert 10 <= len(pairs) / len(targets) <= 40
    peer_distances = [
        distances[target][peer] for target, peer in pairs if target != peer
    ]
    assert (
        np.mean(peer_distances)
        < np.mean([d for t in targets for d in distances[t].values()]) / 2
    )


def test_member_counts_match_nearest_centroid_assignment(spark, small_dir, configure):
    configure({CELL_SIZE: "100"})
    pools = brute_force.read_pools(small_dir)
    centroids = defaultdict(list)
    actual = rows(clusters.style_centroids(spark, small_dir))
    for position, cluster, pool_size, num_members, centroid in actual:
        assert (cluster, pool_size) == (
            len(centroids[position]),
            len(pools[position].ids),
        )
        centroids[position].append((num_members, centroid))
    total_cost = 0
    for position, pool in pools.items():
        num_members, pool_centroids = zip(*centroids[position], strict=True)
        distances = brute_force.distances(pool.points, np.array(pool_centroids))
        assert (
            tuple(np.bincount(distances.argmin(1), minlength=len(num_members)))
            == num_members
        )
        total_cost += distances.min(1).sum()
    assert total_cost <= 1.05 * brute_force.reference_kmeans_cost(pools)


def test_nearest_centroid_is_exact_across_cells(spark, tight_limits):
    rng = np.random.default_rng(3)
    centroids = rng.normal(50, 9, (300, 3))
    points = rng.integers(0, 99, (400, 3))
    actual_df = nearest_clusters(
        spark.createDataFrame(
            [("CM", i, row) for i, row in enumerate(points.tolist())]
            + [("GK", 0, [1, 2, 3])],
            "position string, id bigint, vector array<int>",
        ),
        spark.createDataFrame(
            [("CM", i, row) for i, row in enumerate(centroids.tolist() * 2)],
            "position string, cluster int, centre array<double>",
        ),
    )
    expected_clusters = brute_force.distances(points, centroids).argmin(1)
    assert rows(actual_df) == [
        ("CM", i, cluster) for i, cluster in enumerate(expected_clusters)
    ]


def test_previous_edition_players_are_assigned_to_nearest_fitted_centroid(
    spark, tmp_path
):
    current_players = [
        make_player(i, **style(i % 10, rest=20 if i < 10 else 80)) for i in range(20)
    ]
    previous_players = [
        make_player(100, 22, **style(rest=30)),
        make_player(101, 22, **style(rest=70)),
    ]
    data_dir = write_tables(tmp_path, players=current_players + previous_players)
    centroids = rows(steps.kmeans_fit(spark, data_dir))
    cluster_by_rating = {centroid[1]: cluster for _, cluster, centroid in centroids}
    expected = [("CM", 100, cluster_by_rating[20]), ("CM", 101, cluster_by_rating[80])]
    assert rows(steps.kmeans_assign(spark, data_dir)) == expected


def test_size_sweep_costs(spark, small_dir):
    pools = brute_force.read_pools(small_dir)
    cost_by_size = defaultdict(float)
    actual = rows(clusters.cluster_size_sweep(spark, small_dir))
    assert [row[:2] for row in actual] == [
        (position, s) for position in sorted(pools) for s in (10, 30, 100)
    ]
    for position, size, pool_size, k, total_cost, cost in actual:
        points = pools[position].points
        assert (pool_size, k) == (len(points), max(len(points) // size, 1))
        assert total_cost == pytest.approx(
            brute_force.kmeans_cost(points, np.zeros(len(points)))
        )
        assert cost == total_cost if k == 1 else cost < total_cost
        cost_by_size[size] += cost
    for size, summed_cost in cost_by_size.items():
        assert summed_cost <= 1.05 * brute_force.reference_kmeans_cost(pools, size)


def test_interrupted_fit_resumes_without_refitting_completed_pools(
    spark, tmp_path, monkeypatch
):
    roster_df = frame(
        spark,
        brute_force.generate_random_players(90, ["CM", "CM, ST", "CM, ST", "GK"], 9, 6),
    )
    original_fit = StyleClusters.fit
    fitted_pools = []
    failing_pools = {"ST"}

    def spy_fit(members_df, *args):
        pools = {position for (position,) in rows(members_df.select("position"))}
        if pools & failing_pools:
            raise InterruptedError
        fitted_pools.extend(pools)
        return original_fit(members_df, *args)

    monkeypatch.setattr(StyleClusters, "fit", spy_fit)
    store = ClusterStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        store.fit(roster_df)
    assert fitted_pools and not store.assignments.read().isEmpty()
    failing_pools.clear()
    store.fit(roster_df)
    store.fit(roster_df)

    assert sorted(fitted_pools) == ["CM", "GK", "ST"]
    expected_df = original_fit(pool_members(roster_df)).assignments()
    assert_tables_equal(
        store.assignments.read().select(*expected_df.columns), expected_df
    )


def test_refresh_reassigns_only_changed_players(spark, awkward_dir):
    points_before, points_after = (
        {
            (position, i): point
            for position, pool in pools.items()
            for i, point in zip(*pool, strict=True)
        }
        for pools in (
            brute_force.read_pools(awkward_dir),
            brute_force.read_pools(awkward_dir, brute_force.POOLS_AFTER_UPDATES_SQL),
        )
    )
    centroids = defaultdict(list)
    for position, _, centroid in rows(steps.kmeans_fit(spark, awkward_dir)):
        centroids[position].append(centroid)

    report = rows(clusters.refresh_style_clusters(spark, awkward_dir))
    assert [row[:2] for row in report] == sorted(points_after)
    assert {row[2] for row in report} == {"new", "changed", "same"}
    for position, player_id, change, old_cluster, cluster in report:
        old_point = points_before.get((position, player_id))
        new_point = points_after[position, player_id]
        assert change == (
            "new"
            if old_point is None
            else "same" if (old_point == new_point).all() else "changed"
        )
        assert (old_cluster is None) == (change == "new")
        nearest_cluster = brute_force.distances(
            [new_point], np.array(centroids[position])
        ).argmin()
        assert cluster == (old_cluster if change == "same" else nearest_cluster)


def test_refresh_updates_store_and_preserves_centroids(spark, tmp_path):
    players = [
        make_player(i, **style(i % 10, rest=20 if i < 10 else 80)) for i in range(20)
    ]
    store = ClusterStore(spark, str(tmp_path))
    store.fit(frame(spark, players))
    updated_df = frame(
        spark,
        [make_player(0, **style(rest=79)), make_player(1, tags="NEW"), *players[2:]],
    )
    store.refresh(updated_df)

    peers_df = store.similar_players(updated_df, 0).select("player_id")
    assert rows(peers_df) == [(i,) for i in (0, *range(10, 20))]
    reassigned_df = store.assignments.read().filter("player_id = 1")
    assert rows(reassigned_df.select("position", "cluster")) == [("NEW", None)]
    assert rows(store.refresh(updated_df).select("change").distinct()) == [("same",)]
    assert sorted(centroid[:2] for *_, centroid in rows(store.centres.read())) == [
        [4.5, 20],
        [4.5, 80],
    ]


def test_unfitted_store_raises_on_lookup_and_refresh(spark, tiny_dir, tmp_path):
    roster_df = current_roster(read_table(spark, tiny_dir, "players"))
    with pytest.raises(FileNotFoundError):
        ClusterStore(spark, str(tmp_path)).similar_players(roster_df, 1)
    with pytest.raises(FileNotFoundError):
        ClusterStore(spark, str(tmp_path)).refresh(roster_df)
