"""Who plays like whom: ranked searches, twins and families among players who share a position.

``players`` is the whole published table, and ``roster`` one with a single row per player. Distance
is the summed squared difference of the style ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.grouping import top_distinct_per_key, top_per_key
from touchline.operators.neighbours import NeighbourSearch, links_within, pairs_within
from touchline.operators.pools import distinct_styles, pool_members, styles_to_players
from touchline.operators.ranking import nearest_candidates
from touchline.operators.requests import PlayerIds, rows_of
from touchline.operators.roster import career_rows, current_roster, with_next_level
from touchline.operators.sizes import measured
from touchline.operators.skew import salted_join, tiled_join
from touchline.schema import CURRENT_EDITION, SIMILAR_CARD, STYLE_RATINGS
from touchline.sources.folders import checkpointed

TOP_COUNT = 20
PRECOMPUTED_RECALL = 0.95
# Twins differ by about one point per rating at most.
TWIN_DISTANCE = 40.0


def with_cards(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Replace ``player_id`` with that player's whole card, after the other columns."""
    others = [name for name in rows.columns if name != "player_id"]
    return rows.join(roster.select(*SIMILAR_CARD), "player_id").select(
        *others, *SIMILAR_CARD
    )


def most_similar(
    players: DataFrame,
    ids: PlayerIds,
    count: int = TOP_COUNT,
    edition: int = CURRENT_EDITION,
) -> DataFrame:
    """``target_id, rank, distance`` and card of the ``count`` nearest players of each target.

    The search is exact and ties go to the lower id. Unknown and tagless targets get no rows.
    """
    roster = current_roster(players, edition)
    hits = nearest_candidates(rows_of(roster, ids), roster, count)
    return _with_ranked_cards(_rank(hits, count), roster)


def all_most_similar(
    roster: DataFrame, count: int = TOP_COUNT, recall: float = PRECOMPUTED_RECALL
) -> tuple[DataFrame, DataFrame]:
    """The ranks of ``most_similar`` for everyone, and each position's ``estimated_recall``.

    Every pool is searched just far enough to find about ``recall`` of its true neighbours. The
    ``compared_share`` beside the recall says how many of the pool's pairs that takes.
    """
    members = checkpointed(pool_members(roster).withColumnRenamed("player_id", "id"))
    # One more than asked for, because a target finds itself.
    search = NeighbourSearch(members, members, count + 1)
    calibration = search.calibrate(recall)
    hits = search.within(calibration).filter("id != query_id")
    hits = hits.withColumnsRenamed({"query_id": "target_id", "id": "player_id"})
    report = calibration.drop("share").join(
        search.effort(calibration), "position", "left"
    )
    return _rank(hits, count), report


def most_similar_scaled(
    players: DataFrame,
    ids: PlayerIds,
    count: int = TOP_COUNT,
    edition: int = CURRENT_EDITION,
) -> DataFrame:
    """The ranks of ``most_similar`` for a watchlist, with every rating scaled to unit variance."""
    roster = current_roster(players, edition)
    spreads = (
        F.expr(f"var_samp(coalesce({name}, 0)) AS {name}") for name in STYLE_RATINGS
    )
    variances = list(roster.agg(*spreads).first())
    hits = nearest_candidates(rows_of(roster, ids), roster, count, variances=variances)
    return _rank(hits, count)


def cheaper_alternatives(
    players: DataFrame,
    ids: PlayerIds,
    eligible: DataFrame,
    count: int = TOP_COUNT,
    edition: int = CURRENT_EDITION,
) -> DataFrame:
    """For a watchlist, the nearest ``eligible`` players who cost less, with the ``saving_eur``."""
    priced = current_roster(players, edition).dropna(subset=["value_eur"])
    targets = rows_of(priced, ids)
    candidates = priced.join(eligible, "player_id", "left_semi")
    hits = nearest_candidates(
        targets, candidates, count, below="value_eur", carry=["value_eur"]
    )
    budgets = targets.selectExpr("player_id AS target_id", "value_eur AS budget")
    ranked = _rank(hits, count, "value_eur").join(budgets, "target_id")
    saving = "budget - value_eur AS saving_eur"
    savings = ranked.selectExpr("target_id", "rank", "distance", saving, "player_id")
    return _with_ranked_cards(savings, priced)


def historical_comparables(
    players: DataFrame,
    ids: PlayerIds,
    count: int = TOP_COUNT,
    edition: int = CURRENT_EDITION,
) -> DataFrame:
    """For a watchlist, who looked most alike in an earlier edition, and where they went next.

    Each comparable player counts once, with the season in which they were nearest.
    """
    seasons = with_next_level(career_rows(players))
    past = seasons.filter(F.col("fifa_version") < edition).filter(
        "next_league_level IS NOT NULL"
    )
    details = ["fifa_version", "age", "league_level", "next_league_level"]
    targets = rows_of(current_roster(players, edition), ids)
    hits = nearest_candidates(targets, past, count, carry=details)
    nearest_first = ["distance", F.desc("fifa_version")]
    nearest_season = top_per_key(hits, ["player_id", "target_id"], nearest_first, 1)
    ranked = _rank(nearest_season, count, *details)
    return ranked.select("target_id", "rank", "distance", "player_id", *details)


def style_twins(roster: DataFrame, distance: float = TWIN_DISTANCE) -> DataFrame:
    """Every two players who share a tag and are at most ``distance`` apart, lower id first.

    The search runs on distinct styles. Players come back in only to list the result.
    """
    members = checkpointed(pool_members(roster))
    styles = measured(distinct_styles(members))
    holders = checkpointed(
        styles_to_players(styles, members).select("position", "id", "player_id")
    )
    shared = styles.filter("weight > 1").selectExpr(
        "position", "id AS low", "id AS high", "0D AS distance"
    )
    pairs = pairs_within(styles, distance).unionByName(shared)
    for style, player in (("low", "one"), ("high", "other")):
        players = holders.withColumnsRenamed({"id": style, "player_id": player})
        pairs = tiled_join(measured(pairs), players, [style, "position"])
    return (
        pairs.filter("low != high OR one < other")
        .groupBy(
            F.least("one", "other").alias("player_id"),
            F.greatest("one", "other").alias("twin_id"),
            "distance",
        )
        .agg(F.count("*").cast("int").alias("shared_tags"))
    )


def style_families(roster: DataFrame, distance: float = TWIN_DISTANCE) -> DataFrame:
    """Group the players whom chains of twins connect. A family is named for its lowest id.

    Twin pairs are never listed: players with equal ratings link only to the first of them.
    """
    members = checkpointed(pool_members(roster))
    styles = measured(distinct_styles(members))
    copies = styles_to_players(styles, members).selectExpr(
        "id AS low", "player_id AS high"
    )
    components = connected_components(
        links_within(styles, distance).unionByName(copies)
    )
    linked = measured(components.withColumnRenamed("node", "player_id"))
    families = linked.groupBy("component").agg(
        F.min("player_id").alias("family_id"), F.count("*").alias("family_size")
    )
    relatives = salted_join(linked, families, ["component"], spread_by=["player_id"])
    return roster.join(relatives, "player_id", "left").selectExpr(
        "player_id",
        "coalesce(family_id, player_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def _with_ranked_cards(ranked: DataFrame, roster: DataFrame) -> DataFrame:
    """``with_cards`` for rankings, which name few players but may name one for many targets."""
    ranked = measured(ranked)
    cards = rows_of(roster, ranked).select(*SIMILAR_CARD)
    carded = salted_join(ranked, cards, ["player_id"], spread_by=["target_id"])
    return carded.select(*ranked.drop("player_id").columns, *SIMILAR_CARD)


def _rank(pairs: DataFrame, count: int, *details: str) -> DataFrame:
    pairs = pairs.select("target_id", "distance", *details, "player_id")
    ranked = top_distinct_per_key(
        pairs, ["target_id"], ["distance", "player_id"], count
    )
    return ranked.select("target_id", "rank", "distance", *details, "player_id")
