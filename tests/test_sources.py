"""Tests for CSV ingestion, exports, and the tables and directories that jobs persist.

The malformed CSV data in this module is synthetic.
"""

import csv
from collections import defaultdict
from datetime import date
from types import SimpleNamespace

import pytest

from tests.builders import make_file_lines, frame, make_player, write_tables
from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.functions.parsing import parse_sql
from touchline.jobs.forecast import export_scores
from touchline.jobs.ingest import RosterStore, load_roster_files
from touchline.operators.roster import pack_style_ratings
from touchline.plans import forecast, ingest, ingest_sql
from touchline.session import STORE_BUCKETS
from touchline.sources import folders, store
from touchline.sources.roster_files import RosterFiles
from touchline.sources.store import KeyedTable, StoredTable
from touchline.sources.tables import read_table, read_tables

# Each raw field with its expected value when parsed as int, bigint, double and date.
PARSED_FIELDS = [
    (" 23 ", 23, 23, 23.0, None),
    ("23.0", 23, 23, 23.0, None),
    ("+2.5E6", 2_500_000, 2_500_000, 2.5e6, None),
    ("-.5e1", -5, -5, -5.0, None),
    ("75.5", None, None, 75.5, None),
    ("2147483648", None, 2**31, 2.0**31, None),
    ("9007199254740993.0", None, 2**53 + 1, 2.0**53, None),
    ("9223372036854775808", None, None, 2.0**63, None),
    ("9007199254740992.5", None, None, 2.0**53, None),
    ("22.99999999999999999", None, None, 23.0, None),
    ("1e-400", None, None, 0.0, None),
    ("2300e-2", 23, 23, 23.0, None),
    ("0e-5", 0, 0, 0.0, None),
    ("1e-30", None, None, 1e-30, None),
    ("1e-999999999", None, None, 0.0, None),
    ("2020-02-29", None, None, None, date(2020, 2, 29)),
    *(
        (text, None, None, None, None)
        for text in ("", "NaN", "1e999", "70+2", "5f", "7\n")
    ),
    *(
        (text, None, None, None, None)
        for text in ("2021-02-30", "2021-2-3", "31/07/2020")
    ),
]


def test_fields_are_parsed_leniently(spark):
    raw_df = frame(
        spark, [{"line": text} for text, *_ in PARSED_FIELDS], "player_files"
    )
    dtypes = ("int", "bigint", "double", "date")
    parsed_df = raw_df.selectExpr(
        "line", *(f"{parse_sql('line', t)} AS as_{t}" for t in dtypes)
    )
    assert rows(parsed_df) == sorted(PARSED_FIELDS)


def test_string_scan_matches_csv_module(spark, awkward_dir):
    lines_by_file = defaultdict(list)
    for name, _, line in rows(read_table(spark, awkward_dir, "player_files")):
        lines_by_file[name].append(line)
    expected = [
        sorted(
            (name.replace("Overall", "Overall_"), v)
            for name, v in record.items()
            if name and v
        )
        for header, *lines in lines_by_file.values()
        for record in csv.DictReader(
            [header, *(line for line in lines if line != header)]
        )
    ]
    scanned = ingest.csv_scan_strings(spark, awkward_dir).toArrow().to_pylist()
    actual = [
        sorted(item for item in row.items() if item[1] is not None) for row in scanned
    ]
    assert sorted(actual) == sorted(expected)


def test_schema_inference_widens_types_across_files(spark):
    lines = make_file_lines("a", "i,l,d,day,mixed,none", "1,1,1,2021-01-01,1,")
    lines += make_file_lines("b", "mixed,d,l,i", "2021-01-01,2.5,3000000000,-2")
    inferred_df = RosterFiles(frame(spark, lines, "player_files")).as_inferred()
    expected_types = {"d": "double", "day": "date", "i": "int", "l": "bigint"}
    assert dict(inferred_df.dtypes) == {
        **expected_types,
        "mixed": "string",
        "none": "string",
    }
    assert rows(inferred_df) == [
        (1.0, date(2021, 1, 1), 1, 1, "1", None),
        (2.5, None, -2, 3_000_000_000, "2021-01-01", None),
    ]


def test_schema_inference_preserves_all_values(spark, tiny_dir):
    scans = (
        scan(spark, tiny_dir)
        for scan in (ingest.csv_scan_strings, ingest.csv_scan_inferred)
    )
    raw_nulls, typed_nulls = (
        [column.null_count for column in scan.toArrow()] for scan in scans
    )
    assert typed_nulls == raw_nulls
    files = RosterFiles(
        frame(spark, make_file_lines("a", "x", "1.5", "NaN", "1e999"), "player_files")
    )
    assert str(rows(files.as_inferred())) == "[(1.5,), (inf,), (nan,)]"


def test_malformed_and_headerless_files_do_not_affect_results(
    spark, tiny_dir, tmp_path
):
    lines = read_table(spark, tiny_dir, "player_files").toArrow().to_pylist()
    lines += make_file_lines("wide", ",".join(f"name{n}" for n in range(2000)), "1,2,3")
    for i in range(100):
        lines += make_file_lines(
            f"bare{i}", ",".join(f"{i}.{n}" for n in range(69)), "1,23"
        )
    malformed_dir = write_tables(tmp_path, player_files=lines)
    for query in (ingest.load_player_files, forecast.potential_forecast):
        assert_tables_equal(query(spark, malformed_dir), query(spark, tiny_dir))


def test_load_roster_files_is_idempotent(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "25",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    inbox = tmp_path / "inbox"
    output = tmp_path / "loaded"
    inbox.mkdir()
    (inbox / "a.csv").write_text(
        'player_id,fifa_version,short_name\n1,23," A, ""B"""\n2,22\n?,\n'
    )
    (inbox / "b.csv").write_text(
        "﻿foot,fifa_version,player_id\nLeft,23,3\n,22.0,2\n", "utf-8"
    )
    (output / "players" / "0000000000-snapshot-unfinished").mkdir(parents=True)

    for _ in range(2):
        loaded_df = load_roster_files(spark, str(inbox), str(output))
        expected = [
            (1, 23, ' A, "B"', None),
            (2, 22, None, None),
            (3, 23, None, "Left"),
        ]
        assert (
            rows(loaded_df.select("player_id", "fifa_version", "short_name", "foot"))
            == expected
        )
        ((file_name, *error_details),) = rows(
            StoredTable(spark, str(output / "quarantine")).read()
        )
        assert file_name.endswith("/a.csv")
        assert error_details == ["?,", "no usable player_id; no usable fifa_version"]
    partitions = {path.name for path in output.glob("players/*/fifa_version=*")}
    assert partitions == {"fifa_version=22", "fifa_version=23"}


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    players, updates = read_tables(spark, awkward_dir, "players", "player_updates")
    for batch in (
        updates.filter("update_id >= 150"),
        updates.filter("update_id < 170"),
        updates,
    ):
        roster_store = RosterStore(spark, str(tmp_path))
        roster_store.initialise(players)
        roster_store.merge(batch)
    expected = run_sql(awkward_dir, ingest_sql.MERGED_ROSTER)
    assert_tables_equal(pack_style_ratings(roster_store.roster.read()), expected)
    null_key_df = updates.filter(
        "player_id IS NULL OR fifa_version IS NULL OR fifa_update IS NULL"
    )
    assert_tables_equal(
        roster_store.quarantine.read().drop("reason"), null_key_df.distinct()
    )


def test_export_writes_single_file_and_refuses_to_overwrite(spark, tmp_path):
    players = frame(spark, [make_player(i) for i in range(40)]).repartition(4)
    scores = players.selectExpr("player_id", "fifa_version", "1.5D AS estimate")
    export_scores(players, scores, str(tmp_path / "out"), single_file=True)
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    lines = csv_path.read_text().splitlines()
    assert lines[0].startswith("player_id,prediction,short_name,") and len(lines) == 41
    with pytest.raises(FileExistsError):
        export_scores(players, scores, str(tmp_path / "out"))


def test_keyed_table_preserves_rows_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    table = KeyedTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    expected = {}
    assert not table.exists() and rows(table.read()) == []
    for version in range(5):
        previous_rows = sorted(expected.items())
        updates = spark.range(version, version + 3).selectExpr(
            "id", f"{version} AS version"
        )
        for _ in range(2 if version == 3 else 1):
            table.upsert(updates, version, delete=spark.range(version - 3, version - 2))
        expected |= dict.fromkeys(range(version, version + 3), version)
        expected.pop(version - 3, None)
        assert rows(table.read()) == sorted(expected.items())
        assert rows(table.read(before=version)) == previous_rows
    unused = sorted(folder.rpartition("/")[2][:18] for folder in table.unused_folders())
    assert unused == [f"{version:010d}-changes" for version in (0, 1, 2, 3, 3)]


def test_single_key_lookup_and_compaction_touch_one_bucket(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = KeyedTable(
        spark, str(tmp_path), "player_id bigint, version int", ["player_id"]
    )
    players = spark.range(-8, 8).toDF("player_id")
    table.replace(players.selectExpr("*", "0 AS version"))
    configure({STORE_BUCKETS: "3"})
    for version, player_id in enumerate((4, -3, -3), 1):
        updates = players.filter(f"player_id = {player_id}")
        table.upsert(updates.selectExpr("*", f"{version} AS version"))
    assert dict(rows(table.read())) == dict.fromkeys(range(-8, 8), 0) | {4: 1, -3: 3}
    assert rows(table.read(among=-3)) == [(-3, 3)]
    assert rows(table.read(before=3, among=-3)) == [(-3, 2)]
    (compacted_file,) = tmp_path.glob("*-folded-*/*/*.parquet")
    (scanned_file,) = table.read(among=-3).inputFiles()
    assert scanned_file.endswith(str(compacted_file))


def test_large_bucket_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure(
        {STORE_BUCKETS: "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    )
    table = KeyedTable(
        spark, str(tmp_path), "player_id bigint, value bigint", ["player_id"]
    )
    players = spark.range(0, 80_000, 1, 16).selectExpr(
        "id AS player_id", "xxhash64(id) AS value"
    )
    table.replace(players)
    rows_per_file = (
        table.read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(row_count for _, row_count in rows(rows_per_file)) <= 10_000
    assert rows(table.read()) == rows(players)
    assert rows(table.read(among=7)) == rows(players.filter("player_id = 7"))


def test_appends_are_compacted_without_duplicating_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 2, 2, 3, 4, 5, 6):
        table.append(spark.range(version, version + 1), version)
    assert rows(table.read()) == [(version,) for version in range(7)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert rows(table.read()) == [(0,), (1,)]


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert folders.new_run_path(spark, "x").startswith(checkpoint_dir)
    assert folders.new_run_path(spark, "x") != folders.new_run_path(spark, "x")


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
