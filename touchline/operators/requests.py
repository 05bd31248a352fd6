"""Filter, validate and summarise user requests and the player ids they reference."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.positions import position_tags
from touchline.operators.grouping import last_per_key
from touchline.operators.skew import salted_join
from touchline.schema import CURRENT_EDITION, ROUTES, SIMILARITY_ROUTE

# A single player id, a collection of ids, or a DataFrame with a player_id column.
PlayerIds = int | Collection[int] | DataFrame

MAX_LISTED_IDS = 5000
MIN_REQUEST_SHARE = 0.0015


def id_table(spark: SparkSession, ids: PlayerIds) -> DataFrame:
    """Return the distinct, non-null ids as a DataFrame with a ``player_id`` column."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col("player_id").try_cast("bigint")).dropna().distinct()
    unique_ids = {ids} if isinstance(ids, int) else set(ids)
    id_array = F.expr(f"array({_to_sql_literals(unique_ids)})").cast("array<bigint>")
    return spark.tvf.explode(id_array).toDF("player_id")


def collect_ids(ids: PlayerIds, limit: int = MAX_LISTED_IDS) -> list[int] | None:
    """Return the distinct ids as a list, or None if there are more than ``limit``."""
    if isinstance(ids, DataFrame):
        ids = [row.player_id for row in id_table(ids.sparkSession, ids).take(limit + 1)]
    unique_ids = [ids] if isinstance(ids, int) else sorted(set(ids))
    return unique_ids if len(unique_ids) <= limit else None


def filter_by_player_ids(df: DataFrame, ids: PlayerIds) -> DataFrame:
    """Filter to the given players, using predicate pushdown for few ids and a semi join if not."""
    id_list = collect_ids(ids)
    if id_list is None:
        return df.join(id_table(df.sparkSession, ids), "player_id", "left_semi")
    return df.filter(
        f"player_id IN ({_to_sql_literals(id_list)})" if id_list else "false"
    )


def requests_for_route(requests: DataFrame, route: str) -> DataFrame:
    """Return ``request_id, player_id`` for requests with this exact route, keeping duplicates."""
    return requests.filter(F.col("route") == route).select("request_id", "player_id")


def request_outcomes(
    requests: DataFrame, players: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Deduplicate requests and add ``status``: 'ok' or the first validation failure."""
    player_status = players.withColumn("is_current", F.col("fifa_version") == edition)
    player_status = last_per_key(
        player_status, ["player_id"], ["is_current", "fifa_update"]
    ).select("player_id", "is_current", (F.size(position_tags()) > 0).alias("has_tags"))
    route = F.col("route")
    status = (
        F.when(route.isNull() | ~route.isin(*ROUTES), "bad_route")
        .when(F.isnull("player_id"), "no_id")
        .when(F.isnull("is_current"), "unknown_player")
        .when(~F.col("is_current"), "not_current")
        .when((route == SIMILARITY_ROUTE) & ~F.col("has_tags"), "no_position")
        .otherwise("ok")
    )
    deduped = requests.select("request_id", "route", "player_id").distinct()
    joined = salted_join(
        deduped,
        player_status,
        ["player_id"],
        "left",
        spread_by=["request_id"],
        census=requests,
    )
    return joined.select(*deduped.columns, status.alias("status"))


def unknown_requested_ids(
    requests: DataFrame, players: DataFrame, edition: int = CURRENT_EDITION
) -> DataFrame:
    """Count distinct requests per route and player id, for ids missing from the edition."""
    valid_requests = requests.filter(
        F.col("route").isin(*ROUTES) & F.isnotnull("player_id")
    )
    deduped = valid_requests.select("route", "player_id", "request_id").distinct()
    counts = deduped.groupBy("route", "player_id").agg(
        F.count("*").alias("request_count")
    )
    known_ids = (
        players.filter(F.col("fifa_version") == edition).select("player_id").distinct()
    )
    return counts.join(known_ids, "player_id", "left_anti").select(*counts.columns)


def most_requested(
    requests: DataFrame, min_share: float = MIN_REQUEST_SHARE
) -> DataFrame:
    """Return players with at least ``min_share`` of a route's requests, with exact counts.

    Partial aggregation means a popular player shuffles only one row per input partition.
    """
    valid_requests = requests.filter(
        F.col("route").isin(*ROUTES) & F.isnotnull("player_id")
    )
    counts = valid_requests.groupBy("route", "player_id").agg(
        F.count("*").alias("requests")
    )
    # Safe to broadcast: one row for each of the two routes.
    totals = F.broadcast(
        valid_requests.groupBy("route").agg(F.count("*").alias("total"))
    )
    popular = counts.join(totals, "route").filter(
        F.col("requests") >= min_share * F.col("total")
    )
    return popular.drop("total")


def _to_sql_literals(ids: Collection[int]) -> str:
    return ", ".join(f"{player_id:d}L" for player_id in ids)
