"""Queries that fit, refresh and look up style clusters."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.clusters import ClusterStore, find_similar_players
from touchline.operators.clustering import StyleClusters, clustering_costs
from touchline.operators.pools import pool_members
from touchline.operators.requests import requests_for_route
from touchline.operators.roster import current_roster, apply_roster_updates
from touchline.schema import SIMILARITY_ROUTE
from touchline.sources.folders import new_run_path
from touchline.sources.store import overwrite_table
from touchline.sources.tables import read_table, read_tables

SWEPT_CLUSTER_SIZES = (10, 30, 100)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players who share a style cluster with each requested player."""
    players, requests = read_tables(spark, data_dir, "players", "scout_requests")
    roster = current_roster(players)
    similarity_requests = requests_for_route(requests, SIMILARITY_ROUTE)
    return find_similar_players(
        roster, similarity_requests, new_run_path(spark, "similar-players")
    )


def style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit style clusters of about ten players within each position and persist the assignments."""
    store = ClusterStore(spark, new_run_path(spark, "clusters"))
    store.fit(current_roster(read_table(spark, data_dir, "players")))
    return store.assignments.read().drop("vector")


def style_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the style clusters and persist their centroids for assigning new players."""
    members = pool_members(current_roster(read_table(spark, data_dir, "players")))
    return overwrite_table(
        StyleClusters.fit(members).centroids(), new_run_path(spark, "centroids")
    )


def refresh_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the clusters, then reassign players updated by the feed without refitting."""
    players, feed = read_tables(spark, data_dir, "players", "player_updates")
    store = ClusterStore(spark, new_run_path(spark, "clusters"))
    store.fit(current_roster(players))
    return store.refresh(apply_roster_updates(players, feed))


def stored_cluster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the clusters, refresh them from the feed, and serve the similarity requests."""
    players, feed = read_tables(spark, data_dir, "players", "player_updates")
    store = ClusterStore(spark, new_run_path(spark, "clusters"))
    store.fit(current_roster(players))
    store.refresh(apply_roster_updates(players, feed))
    requests = read_table(spark, data_dir, "scout_requests")
    return store.look_up(requests_for_route(requests, SIMILARITY_ROUTE))


def cluster_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's clustering cost for target cluster sizes of 10, 30 and 100 players."""
    members = pool_members(current_roster(read_table(spark, data_dir, "players")))
    return clustering_costs(members, SWEPT_CLUSTER_SIZES)
