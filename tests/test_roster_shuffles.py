"""Tests that roster operations minimise shuffle count and row size without altering the data."""

import re

import pytest

from tests.builders import frame, make_player, style, write_tables
from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.jobs.ingest import RosterStore
from touchline.operators.roster import (
    latest_rows,
    pack_style_ratings,
    deduplicate_hot_keys,
)
from touchline.operators.style_statistics import pool_style_profile
from touchline.plans import ingest, ingest_sql, roster, roster_sql, styles, styles_sql
from touchline.schema import PLAYER_TYPES, SNAPSHOT_KEY, STYLE_RATINGS
from touchline.session import STORE_BUCKETS

# Synthetic ratings covering the tinyint bounds, out-of-range values and nulls.
EDGE_CASE_STYLES = [
    style(),
    style(-128, 127, 0),
    style(128),
    style(None, -129),
    style(2**31 - 1, -(2**31)),
    style(None, 7, None),
    style(rest=None),
]
# Records with a null edition are excluded from the profile.
KNOWN_EDITIONS_PROFILE_SQL = (
    f"FROM ({styles_sql.POOL_STYLE_PROFILE}) WHERE fifa_version IS NOT NULL"
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write each edge-case style as an unchanged, duplicate, superseded, updated and inserted record."""
    players = [make_player(50, edition=None), make_player(51, update=None, tags=None)]
    updates = []
    for i, (ratings, old_ratings) in enumerate(
        zip(EDGE_CASE_STYLES, reversed(EDGE_CASE_STYLES), strict=True)
    ):
        players += [make_player(i, 22, **ratings)] * 2 + [
            make_player(i, 22, 1, "GK", **old_ratings)
        ]
        players += [make_player(i, 23, tags="CM, LW", **old_ratings)]
        updates += [
            make_player(i, 23, update_id=i, **ratings),
            make_player(i, 24, update_id=10 + i, **ratings),
        ]
    updates += [updates[0], make_player(None, update_id=20)]
    return write_tables(
        tmp_path_factory.mktemp("odd"), players=players, player_updates=updates
    )


@pytest.fixture
def shuffles_of(capsys, configure):
    """Return a function that lists each shuffle's input columns, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_columns(df):
        capsys.readouterr()
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


def assert_ratings_are_narrow(shuffles):
    rating_shuffles = [
        columns for columns in shuffles if columns & {"style_ratings", *STYLE_RATINGS}
    ]
    assert rating_shuffles and all(
        "_narrow_ratings" in columns for columns in rating_shuffles
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(ingest.merge_roster_updates, ingest_sql.MERGED_ROSTER, id="merge"),
        pytest.param(
            roster.latest_player_rows, roster_sql.LATEST_PLAYER_ROWS, id="latest"
        ),
        pytest.param(
            styles.pool_style_profile, KNOWN_EDITIONS_PROFILE_SQL, id="profile"
        ),
    ],
)
def test_ratings_of_any_magnitude_are_preserved(spark, odd_dir, any_limits, query, sql):
    assert_tables_equal(query(spark, odd_dir), run_sql(odd_dir, sql))


def test_roster_upsert_shuffles_narrow_ratings(spark, odd_dir, shuffles_of):
    assert_ratings_are_narrow(shuffles_of(ingest.merge_roster_updates(spark, odd_dir)))


def test_roster_write_uses_one_shuffle(spark, tmp_path, monkeypatch, shuffles_of):
    players = frame(spark, [make_player(i) for i in range(20)])
    shuffles = []
    original_write = type(players).write.fget

    def explain_and_write(df):
        shuffles.extend(shuffles_of(df))
        return original_write(df)

    monkeypatch.setattr(type(players), "write", property(explain_and_write))
    RosterStore(spark, str(tmp_path)).initialise(players)
    assert len(shuffles) == 1
    assert_ratings_are_narrow(shuffles)


def test_bucketed_write_spreads_across_tasks_with_bounded_file_count(
    spark, tmp_path, configure
):
    num_tasks, num_buckets = 12, 4
    configure(
        {
            STORE_BUCKETS: str(num_buckets),
            "spark.sql.shuffle.partitions": str(num_tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    store = RosterStore(spark, str(tmp_path))
    store.initialise(frame(spark, [make_player(i) for i in range(250)]))
    assert num_tasks <= len(store.roster.read().inputFiles()) < num_tasks + num_buckets
    assert rows(store.roster.read(among=7).select("player_id")) == [(7,)]


def test_hot_keys_are_deduplicated_before_write(spark, tmp_path, tight_limits):
    revisions = [make_player(1, update=update) for update in range(50)]
    duplicates = [make_player(2, edition=None)] * 50
    players = frame(
        spark, [*revisions, *duplicates, make_player(1, 22, 1), make_player(1, 22, 2)]
    )
    remaining_keys = rows(deduplicate_hot_keys(players).select(*SNAPSHOT_KEY))
    assert remaining_keys == [(1, 22, 1), (1, 22, 2), (1, 23, 49), (2, None, 2)]
    store = RosterStore(spark, str(tmp_path))
    store.initialise(players)
    assert_tables_equal(store.roster.read().select(*PLAYER_TYPES), latest_rows(players))


def test_latest_player_rows_shuffles_narrow_ratings(spark, odd_dir, shuffles_of):
    assert_ratings_are_narrow(shuffles_of(roster.latest_player_rows(spark, odd_dir)))


def test_style_profile_shuffles_narrow_rows(spark, odd_dir, monkeypatch, shuffles_of):
    dataframe_class = type(spark.range(0))
    shuffles = []
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        shuffles.extend(shuffles_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    styles.pool_style_profile(spark, odd_dir)
    assert_ratings_are_narrow(shuffles)
    assert not any("notes" in columns for columns in shuffles)


def test_style_profile_accepts_packed_and_unpacked_ratings(spark):
    seasons = frame(
        spark, [make_player(i, **ratings) for i, ratings in enumerate(EDGE_CASE_STYLES)]
    )
    assert_tables_equal(
        pool_style_profile(pack_style_ratings(seasons)), pool_style_profile(seasons)
    )
