"""Style rating distributions per position pool, and rating drift across editions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.style import style_ratings
from touchline.operators.histograms import cumulative_histogram, median
from touchline.operators.pools import by_position
from touchline.operators.skew import lookup_join
from touchline.schema import EDITION_KEY, STYLE_RATINGS, SUMMARY_SKILLS
from touchline.sources.folders import checkpoint_to_shared_folder


def style_drift(seasons: DataFrame) -> DataFrame:
    """Compare each player season with the previous edition, using ratings non-null in both.

    ``top_rating`` is the rating that changed most, by ``top_change``. Column order breaks ties.
    """
    player_window = Window.partitionBy("player_id").orderBy("fifa_version")
    consecutive_seasons = (
        seasons.select(*EDITION_KEY, style_ratings().alias("ratings"))
        .withColumn("earlier", F.lag("ratings").over(player_window))
        .withColumn("earlier_version", F.lag("fifa_version").over(player_window))
        .filter("earlier_version + 1 = fifa_version")
    )
    changes = F.expr(
        "zip_with(ratings, earlier, (now, before) -> bigint(now) - before)"
    )
    max_abs_change = F.expr("greatest(array_max(changes), -array_min(changes))")
    max_change_index = F.expr("""least(
            nullif(array_position(changes, largest), 0),
            nullif(array_position(changes, -largest), 0)
        ) - 1""").cast("int")
    sum_of_squares = F.expr(
        "aggregate(known, 0D, (total, change) -> total + double(change) * change)"
    )
    return (
        consecutive_seasons.withColumn("changes", changes)
        .withColumns({"known": F.array_compact("changes"), "largest": max_abs_change})
        .withColumn("top", max_change_index)
        .select(
            *EDITION_KEY,
            F.size("known").alias("compared"),
            F.when(F.size("known") > 0, sum_of_squares).alias("distance"),
            _rating_name("top").alias("top_rating"),
            F.get("changes", "top").alias("top_change"),
        )
    )


def pool_style_profile(seasons: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation and exact median per edition, position and rating.

    All statistics are derived from a value histogram, so only the histogram is shuffled. Accepts
    ratings as either 40 columns or a packed ``style_ratings`` array.
    """
    keys = ["fifa_version", "position", "slot"]
    ratings = (
        F.col("style_ratings")
        if "style_ratings" in seasons.columns
        else style_ratings()
    )
    pools = by_position(seasons, "fifa_version", ratings.alias("ratings"))
    values = pools.select(*keys[:2], F.posexplode("ratings").alias("slot", "value"))
    variance = "try_divide(sum(frequency * pow(value - mean, 2)), value_count - 1)"
    return (
        cumulative_histogram(values, keys)
        .groupBy(*keys, "value_count", "mean")
        .agg(
            F.expr("sum(frequency) - value_count AS null_count"),
            F.expr(f"sqrt({variance}) AS stddev"),
            median().alias("median"),
        )
        .withColumn("rating", _rating_name("slot"))
        .select(
            *keys[:2], "rating", "value_count", "null_count", "mean", "stddev", "median"
        )
    )


def pool_percentiles(
    roster: DataFrame, skills: Sequence[str] = SUMMARY_SKILLS
) -> DataFrame:
    """Compute skill percentiles: the fraction of a pool's values at or below each player's."""
    keys = ["position", "slot"]
    values = by_position(roster, *skills).select(
        "position", "player_id", F.posexplode(F.array(*skills)).alias("slot", "value")
    )
    percentiles = cumulative_histogram(values, keys).selectExpr(
        *keys, "value", "try_divide(up_to, value_count) AS share"
    )
    pivot_exprs = (
        f"max(IF(slot = {i}, share, NULL)) AS {name}_pct"
        for i, name in enumerate(skills)
    )
    return (
        lookup_join(
            values, checkpoint_to_shared_folder(percentiles), [*keys, "value"], "left"
        )
        .groupBy("position", "player_id")
        .agg(*map(F.expr, pivot_exprs))
    )


def _rating_name(index_column: str) -> Column:
    return F.get(F.lit(list(STYLE_RATINGS)), index_column)
