"""As-of join of each request to the player record in effect at request time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import OrderedGroups
from touchline.operators.roster import (
    PRECEDENCE_COLUMNS,
    current_roster,
    has_complete_key,
    filter_edition,
)
from touchline.operators.skew import salted_join
from touchline.schema import CURRENT_EDITION, ROUTES, SIMILAR_CARD
from touchline.sources.folders import checkpoint_to_shared_folder

RECORD_COLUMNS = (*PRECEDENCE_COLUMNS, *SIMILAR_CARD[1:], "league_level")


def requests_as_of(
    requests: DataFrame,
    players: DataFrame,
    feed: DataFrame,
    edition: int = CURRENT_EDITION,
) -> DataFrame:
    """Join each distinct request with a valid route to the record in effect at request time.

    The published roster is available from the start, and a feed row from its arrival time.
    ``source`` is 'roster', 'feed' or 'none', and ``superseded`` is true if another record has since
    taken effect. Requests and updates are unioned into one timeline, which avoids join fan-out for
    players with many rows.
    """
    updates = filter_edition(feed, edition).filter(has_complete_key())
    history = current_roster(players, edition).unionByName(
        updates, allowMissingColumns=True
    )
    precedence = F.struct(*PRECEDENCE_COLUMNS).alias("standing")
    records = checkpoint_to_shared_folder(
        history.select(
            "player_id", "received_at", precedence, *RECORD_COLUMNS
        ).distinct()
    )

    valid_requests = requests.filter(F.col("route").isin(*ROUTES))
    valid_requests = valid_requests.selectExpr(
        "player_id", "requested_at AS moment", "request_id", "route"
    )
    changes = records.selectExpr("player_id", "received_at AS moment", "standing")
    timeline = checkpoint_to_shared_folder(
        changes.unionByName(valid_requests.distinct(), allowMissingColumns=True)
    )
    # Nulls sort first, so roster rows lead and updates precede requests with the same timestamp.
    matched = (
        OrderedGroups.of(timeline, ["player_id"], ["moment", "request_id", "standing"])
        .with_running_max("in_force", F.col("standing"))
        .rows.filter("request_id IS NOT NULL")
        .selectExpr("request_id", "route", "player_id", "in_force AS standing")
    )
    latest = records.groupBy("player_id").agg(F.max("standing").alias("latest"))
    matched = checkpoint_to_shared_folder(matched)
    salt_options = {"spread_by": ["request_id"], "census": matched}
    enriched = salted_join(matched, latest, ["player_id"], "left", **salt_options)
    enriched = salted_join(
        enriched, records, ["player_id", "standing"], "left", **salt_options
    )
    source = F.when(F.isnull("standing"), "none").when(F.isnull("update_id"), "roster")
    return enriched.select(
        *("request_id", "route", "player_id"),
        source.otherwise("feed").alias("source"),
        (~F.col("standing").eqNullSafe(F.col("latest"))).alias("superseded"),
        *RECORD_COLUMNS,
    )
