"""Test that streaming matches batch results across micro-batch splits, restarts and crashes."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table, make_player
from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.operators.roster import current_roster, pack_style_ratings
from touchline.session import ROWS_PER_TASK
from touchline.sources.tables import read_table, read_tables, stream_table, table_path
from touchline.streaming import (
    estimates,
    estimates_sql,
    requests,
    requests_sql,
    updates,
    updates_sql,
)
from touchline.streaming.base import STATE_DEFAULTS
from touchline.streaming.files import FileIngest, watch_folder

# Each entry: job class, input tables (streaming source first), named query and reference SQL.
JOBS = [
    (
        requests.PotentialAnswers,
        ["scout_requests", "players", "scout_estimates"],
        requests.stream_potential_lookup,
        requests_sql.POTENTIAL_RESPONSES,
    ),
    (
        requests.RequestCounts,
        ["scout_requests", "players"],
        requests.stream_request_counts,
        requests_sql.DAILY_REQUEST_COUNTS,
    ),
    (
        updates.RosterUpsert,
        ["player_updates"],
        updates.stream_roster_upsert,
        updates_sql.CURRENT_RECORDS,
    ),
    (
        updates.TemplateSizes,
        ["player_updates", "style_templates"],
        updates.stream_template_sizes,
        updates_sql.TEMPLATE_SIZES,
    ),
    (
        updates.LevelChanges,
        ["player_updates"],
        updates.stream_level_changes,
        updates_sql.LEVEL_CHANGES,
    ),
    (
        estimates.RunningBacktest,
        ["scout_estimates", "players"],
        estimates.stream_backtest,
        estimates_sql.MATRIX_BY_EDITION,
    ),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job_class", "tables", "query", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)


def crash_after_writing(job, stream):
    """Inject a failure after the next micro-batch writes its output but before Spark commits it."""
    original_apply = job.apply

    def apply_then_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise InterruptedError("planned crash")

    job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.catch_up(stream)


def run_with_interruptions(
    spark, data_dir, work_dir, job_class, source_table, *static_tables
):
    """Stream a table in three batches, restarting after the first and crashing in the second."""
    table = pq.read_table(table_path(data_dir, source_table))
    source_dir = work_dir / f"{source_table}.parquet"
    source_dir.mkdir()
    batches = [table.take(list(range(start, len(table), 3))) for start in range(3)]
    new_job = partial(
        job_class,
        spark,
        str(work_dir / "job"),
        *read_tables(spark, data_dir, *static_tables),
    )
    new_stream = partial(
        stream_table, spark, str(work_dir), source_table, files_per_batch=1
    )

    pq.write_table(batches[0], source_dir / "0.parquet")
    new_job().catch_up(new_stream())
    pq.write_table(batches[1], source_dir / "1.parquet")
    pq.write_table(batches[2], source_dir / "2.parquet")
    crash_after_writing(new_job(), new_stream())
    job = new_job()
    job.catch_up(new_stream())
    return job


@parametrize_jobs
def test_query_matches_sql(spark, tiny_dir, job_class, tables, query, sql):
    assert_tables_equal(query(spark, tiny_dir), run_sql(tiny_dir, sql))
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


@parametrize_jobs
def test_job_recovers_with_exactly_once_semantics(
    spark, awkward_dir, tmp_path, configure, job_class, tables, query, sql
):
    configure({ROWS_PER_TASK: "10", "spark.sql.shuffle.partitions": "2"})
    job = run_with_interruptions(spark, awkward_dir, tmp_path, job_class, *tables)
    result = job.result()
    if job_class is updates.RosterUpsert:
        result = pack_style_ratings(result)
        null_key_filter = (
            "WHERE player_id IS NULL OR fifa_version IS NULL OR fifa_update IS NULL"
        )
        expected = run_sql(
            awkward_dir,
            f"SELECT DISTINCT update_id FROM player_updates {null_key_filter}",
        )
        assert_tables_equal(job.quarantine.read().select("update_id"), expected)
    assert_tables_equal(result, run_sql(awkward_dir, sql))


def test_similarity_responses_match_batch_search(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    tables = "scout_requests", "players"
    job = run_with_interruptions(
        spark, awkward_dir, tmp_path, requests.SimilarityAnswers, *tables
    )
    requests_df, players_df = read_tables(spark, awkward_dir, *tables)
    similar_df = job.clusters.similar_players(current_roster(players_df), requests_df)
    peers = rows(similar_df.select("target_id", "player_id"))
    lookups = rows(
        requests_df.filter("route = '/data'")
        .select("request_id", "player_id")
        .distinct()
    )
    expected = [
        (request, i, [p for target, p in peers if target == i])
        for request, i in lookups
    ]
    assert rows(job.result()) == expected
    assert rows(requests.stream_similar_players(spark, awkward_dir)) == expected


def test_updates_are_scored_once_by_a_single_model(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    tables = "player_updates", "players"
    job = run_with_interruptions(
        spark, awkward_dir, tmp_path, updates.UpdateScoring, *tables
    )
    updates_df = read_table(spark, awkward_dir, "player_updates").dropDuplicates(
        ["update_id"]
    )
    scored_df = job.forest.score(
        updates_df.filter("fifa_version = 23 AND player_id IS NOT NULL"), "score"
    )
    expected = scored_df.selectExpr(
        "update_id", "player_id", "score", "int(score <= 1.5) prediction"
    )
    assert len(list((tmp_path / "job" / "model").glob("forest-*"))) == 1
    assert_tables_equal(job.result(), expected)
    assert_tables_equal(updates.stream_update_scoring(spark, awkward_dir), expected)


def test_late_rows_insert_update_and_retract_level_changes(spark, tmp_path):
    source_dir = tmp_path / "player_updates.parquet"
    source_dir.mkdir()
    job = updates.LevelChanges(spark, str(tmp_path / "job"))

    def process_batch(*records):
        batch = [
            make_player(1, update=u, league_level=level, update_id=i)
            for i, u, level in records
        ]
        pq.write_table(
            make_arrow_table("player_updates", batch),
            source_dir / f"{records[0][0]}.parquet",
        )
        changes = job.catch_up(stream_table(spark, str(tmp_path), "player_updates"))
        return rows(
            changes.select("fifa_update", "old_level", "new_level", "reached_top")
        )

    assert process_batch((1, 1, 3), (2, 5, 1)) == [(5, 3, 1, True)]
    assert process_batch((3, 3, 2)) == [(3, 3, 2, False), (5, 2, 1, True)]
    assert process_batch((4, 3, None), (5, 5, 3)) == []


def test_new_files_are_ingested_exactly_once(spark, tmp_path, configure):
    # Tiny input splits spread each file across several tasks. The malformed line is synthetic.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    inbox = tmp_path / "inbox"
    (inbox / "later").mkdir(parents=True)
    new_job = partial(FileIngest, spark, str(tmp_path / "job"))
    new_stream = partial(watch_folder, spark, str(inbox))

    assert rows(new_job().catch_up(new_stream())) == []
    (inbox / "a.csv").write_text(
        "player_id,fifa_version,overall\n1,23,75.5\n1,23,75.5\nx,23,1\n"
    )
    new_job().catch_up(new_stream())
    (inbox / "later" / "a.csv").write_text(
        "overall,fifa_version,player_id\r\n\r\nn/a,22.0,2\r\n"
    )
    crash_after_writing(new_job(), new_stream())

    job = new_job()
    ingested = job.catch_up(new_stream()).selectExpr(
        "substring_index(file_name, 'inbox/', -1)",
        "player_id",
        "fifa_version",
        "overall",
    )
    assert rows(ingested) == [("a.csv", 1, 23, 75.5)] * 2 + [
        ("later/a.csv", 2, 22, None)
    ]
    assert rows(job.quarantine.read().drop("file_name")) == [
        ("x,23,1", "no usable player_id")
    ]
