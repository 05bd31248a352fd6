"""Tests that block-wise k-means does not replicate each player to every candidate cell."""

from datetime import UTC, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.builders import write_tables
from tests.comparing import rows
from touchline.plans.catalog import named_queries
from touchline.session import CELL_SIZE

NOW = datetime(2023, 1, 1, tzinfo=UTC)
NUM_PLAYERS = 300
STYLE_SCHEMA = """
    position string, id bigint, vector array<int>, weight bigint, pool_size bigint,
    block int, blocks int, clusters array<int>
"""


@pytest.fixture(scope="module")
def one_pool_dir(tmp_path_factory):
    current_players, previous_players, updates = (
        brute_force.generate_random_players(NUM_PLAYERS, ["CM"], 9, 40, seed)
        for seed in range(3)
    )
    return write_tables(
        tmp_path_factory.mktemp("one-pool"),
        players=current_players
        + [{**row, "fifa_version": 22} for row in previous_players],
        player_updates=[
            {**row, "update_id": i, "received_at": NOW} for i, row in enumerate(updates)
        ],
        scout_requests=[
            {"request_id": 1, "requested_at": NOW, "route": "/data", "player_id": 1}
        ],
    )


@pytest.fixture
def dealt_rows(spark, monkeypatch):
    """Record the row count of every DataFrame on which `repartition` is called."""
    dataframe_class = type(spark.range(0))
    row_counts = []
    original_repartition = dataframe_class.repartition

    def count_and_repartition(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_class, "repartition", count_and_repartition)
    return row_counts


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and reports its shuffle write size in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure(action):
        bytes_before = get_total_shuffle_bytes()
        action()
        return get_total_shuffle_bytes() - bytes_before

    return measure


@pytest.mark.parametrize(
    "name",
    [
        "cluster_size_sweep",
        "stored_cluster_lookup",
        "refresh_style_clusters",
        "kmeans_assign",
        "style_centroids",
        "stream_similar_players",
        "style_clusters",
        "similar_players",
        "kmeans_fit",
    ],
)
def test_repartitioned_row_count_is_bounded(
    spark, one_pool_dir, configure, dealt_rows, name
):
    configure({CELL_SIZE: "60"})
    assert rows(named_queries()[name](spark, one_pool_dir))
    assert sum(dealt_rows) <= 7 * NUM_PLAYERS
