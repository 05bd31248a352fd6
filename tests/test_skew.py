"""Tests that hot keys are split without changing results and that broadcast size limits hold."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_tables_equal, rows
from touchline.operators import batches, sizes, skew
from touchline.operators.components import connected_components
from touchline.operators.ordered import OrderedGroups
from touchline.session import BROADCAST_ROWS, ROWS_PER_TASK


@pytest.fixture
def events(spark, configure):
    """6,000 skewed rows: one third with key 0, one third with a null key and the rest with unique keys."""
    configure(
        {
            ROWS_PER_TASK: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 6000, 1, 12).selectExpr(key_expr, "id")


def largest_share(df):
    partition_sizes = [
        count for _, count in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_key_detection_includes_null_key(events):
    assert {row._key.key for row in skew.hot_keys(events, ["key"]).collect()} == {
        0,
        None,
    }
    assert skew.hot_keys(events, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, events, how):
    lookup_df = spark.range(0, 3000).selectExpr("int(id) AS key", "-id AS value")
    unsalted = events.join(lookup_df, "key", how)
    salted = skew.salted_join(events, lookup_df, ["key"], how, spread_by=["id"])
    assert_tables_equal(salted, unsalted)
    assert largest_share(salted) < 0.3 < largest_share(unsalted)


def test_salted_join_distributes_duplicate_rows(spark, events):
    lookup_df = spark.range(1).selectExpr("id AS key")
    assert (
        largest_share(skew.salted_join(events.select("key"), lookup_df, ["key"])) < 0.5
    )


def test_tiled_join_distributes_key_skewed_on_both_sides(events):
    left = events.filter("id < 900")
    right = left.withColumnRenamed("id", "other")
    tiled = skew.tiled_join(left, right, ["key"])
    assert_tables_equal(tiled, left.join(right, "key"))
    assert largest_share(tiled) < 0.25


@pytest.mark.parametrize(
    "prepare", [lambda df: df, sizes.measured], ids=["lazy", "measured"]
)
def test_fits_broadcast_enforces_row_and_byte_limits(spark, configure, prepare):
    configure({BROADCAST_ROWS: "100"})
    many_rows = spark.range(101)
    wide_rows = spark.range(70).selectExpr("repeat('x', 1000000) AS text")
    assert sizes.fits_broadcast(prepare(spark.range(100)))
    assert not sizes.fits_broadcast(prepare(many_rows))
    assert not sizes.fits_broadcast(prepare(wide_rows))
    assert sizes.fits_broadcast(many_rows.filter("id > 0"), part_of=prepare(many_rows))
    assert not sizes.fits_broadcast(
        many_rows.filter("id >= 0"), part_of=prepare(many_rows)
    )


def test_size_estimate_includes_nested_data_and_handles_nulls(spark):
    exprs = [
        "id AS `a.b`",
        "string(NULL)",
        "struct(array('é', NULL), array(1))",
        "map('key', 1)",
    ]
    df = spark.range(3).selectExpr(*exprs)
    # Slots: four columns; two arrays with three elements in total; a map's two single-element arrays.
    slots = 4 + 5 + 4
    string_bytes = len("ékey".encode())
    assert sizes.get_cached_size(sizes.measured(df)) == (
        3,
        3 * (slots * sizes.SLOT_BYTES + string_bytes),
    )
    assert sizes.get_cached_size(sizes.measured(df.limit(0))) == (0, 0)
    assert sizes.get_cached_size(df) is None


def test_hot_key_detection_scans_input_once(spark, events):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        skew.hot_keys(events.mapInArrow(count_rows, events.schema), ["key"]).count()
        == 2
    )
    assert rows_read.value == 6000


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scan_matches_window_functions(events, keys):
    groups = OrderedGroups.of(events, keys, ["id"])
    scanned = (
        groups.with_previous("id")
        .with_next("id")
        .with_running_totals(total=F.col("id"))
        .rows
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected = events.withColumns(
        {
            "previous": F.lag("id").over(window),
            "next": F.lead("id").over(window),
            "total": F.sum("id").over(window),
        }
    )
    actual = scanned.selectExpr(
        "key", "id", "previous.id AS previous", "next.id AS next", "total"
    )
    assert groups.sliced
    assert_tables_equal(actual, expected)


def test_batch_prefetching_and_coalescing_preserve_all_rows(
    events, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(batches, "READ_AHEAD_BYTES", 1000)
    monkeypatch.setattr(batches, "OUTPUT_BATCH_BYTES", 300)
    assert_tables_equal(batches.map_batches(events, iter, events.schema), events)


def test_connected_components_on_chain_star_and_pair_graphs(spark, configure):
    configure({ROWS_PER_TASK: "150"})
    chain = spark.range(0, 1000).selectExpr("id AS low", "id + 1 AS high")
    star = spark.range(2001, 2700).selectExpr("id AS low", "2000L AS high")
    pairs = spark.range(3000, 3100, 2).selectExpr("id AS low", "id + 1 AS high")
    components = connected_components(chain.union(star).union(pairs).union(pairs))
    component_stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [
        (0, 1000, 1001),
        (2000, 2699, 700),
        *((i, i + 1, 2) for i in range(3000, 3100, 2)),
    ]
    assert rows(component_stats.drop("component")) == expected
