"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from touchline.operators.requests import MAX_LISTED_IDS, filter_by_player_ids
from touchline.operators.roster import current_roster
from touchline.plans import (
    evaluation,
    features,
    potential,
    roster,
    similarity,
    styles,
    templates,
)
from touchline.session import BROADCAST_ROWS
from touchline.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def whole_plan_of(spark, tiny_dir, plan_of, monkeypatch):
    """Return a function that captures the plans of a query's result and all its checkpoints."""
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_and_checkpoint)
    return lambda query: "\n".join([plan_of(query(spark, tiny_dir)), *plans])


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_training_set_uses_one_semi_join_of_two_pruned_scans(spark, tiny_dir, plan_of):
    plan = plan_of(features.training_set(spark, tiny_dir))
    assert re.findall(r"Join type: (\w+)", plan) == ["LeftSemi"]
    assert "EqualTo(fifa_version,22)" in plan and "EqualTo(fifa_version,23)" in plan
    assert sorted(map(len, scanned_columns(plan))) == [2, 12]


def test_column_pruning_and_window_group_limit_precede_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(styles.player_positions(spark, tiny_dir))
    required_columns = {"player_id", "fifa_version", "fifa_update", "player_positions"}
    assert scanned_columns(plan) == [required_columns]
    operators = parse_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_id_filter_uses_pushdown_for_few_ids_and_semi_join_for_many(
    spark, tiny_dir, plan_of
):
    roster_df = current_roster(read_table(spark, tiny_dir, "players"))
    assert "EqualTo(player_id,1001)" in plan_of(filter_by_player_ids(roster_df, 1001))
    assert "In(player_id, [0,1])" in plan_of(
        filter_by_player_ids(roster_df, spark.range(2).toDF("player_id"))
    )
    many_ids = spark.range(MAX_LISTED_IDS + 1).toDF("player_id")
    assert "LeftSemi" in plan_of(filter_by_player_ids(roster_df, many_ids))


def test_templates_are_broadcast_only_within_row_limit(
    spark, tiny_dir, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    operators = parse_operators(plan_of(templates.nearest_template(spark, tiny_dir)))
    assert "BroadcastHashJoin" in operators and operators.count("Exchange") == 1
    configure({BROADCAST_ROWS: "10"})
    assert "Broadcast" not in plan_of(templates.nearest_template(spark, tiny_dir))


def test_global_running_total_window_is_partitioned_by_slice(spark, tiny_dir, plan_of):
    plan = plan_of(evaluation.threshold_curve(spark, tiny_dir))
    partition_specs = re.findall(
        r"windowspecdefinition\(([^(]*), threshold#\d+ ASC", plan
    )
    assert partition_specs and all("_slice" in keys for keys in partition_specs)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.threshold_curve,
        evaluation.roc_auc,
        features.position_index,
        potential.potential_lookup,
        potential.prospect_ranking,
        roster.club_spells,
        potential.requests_as_of,
        styles.pool_percentiles,
        templates.template_silhouette,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(whole_plan_of, query):
    plan = whole_plan_of(query)
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        similarity.top_similar,
        similarity.scaled_top_similar,
        similarity.cheaper_prospects,
        similarity.historical_comparables,
    ],
)
def test_top_k_searches_avoid_joining_targets_to_full_position_pools(
    whole_plan_of, query
):
    plan = whole_plan_of(query)
    assert parse_operators(plan).count("MapInArrow") == 1
    assert not re.search(
        r"CartesianProduct|NestedLoop|SinglePartition|keys \[1]: \[position", plan
    )


def test_potential_lookup_prunes_notes_and_rating_columns(whole_plan_of):
    columns = set().union(*scanned_columns(whole_plan_of(potential.potential_lookup)))
    assert "short_name" in columns and not columns & {"notes", "pace"}
