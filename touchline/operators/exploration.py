"""An exploratory report on the roster, as one long-format table that is ready to chart or pivot.

Every row is ``section, fifa_version, subject, measure, value``. The sections cover, per edition:

- the distribution and completeness of each attribute ('distribution');
- player profiles, costs and development, by position, age, rating, division, league and nation
  (one section for each of ``BREAKDOWNS``);
- correlations with overall rating, market value and next season's league level ('correlation');
- the top-ranked players ('leaders').
"""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.positions import position_tags
from touchline.functions.scores import is_finite
from touchline.operators.grouping import top_per_key
from touchline.operators.histograms import cumulative_histogram, quantile
from touchline.operators.roster import career_rows, next_edition_value, with_next_level
from touchline.operators.skew import lookup_join
from touchline.schema import EDITION_KEY, SUMMARY_SKILLS, TOP_DIVISION
from touchline.sources.folders import checkpoint_to_shared_folder

REPORT_COLUMNS = ("section", "fifa_version", "subject", "measure", "value")

MONEY_COLUMNS = ("value_eur", "wage_eur")
ATTRIBUTES = (
    "overall",
    "potential",
    *MONEY_COLUMNS,
    "age",
    "height_cm",
    "weight_kg",
    *SUMMARY_SKILLS,
)
QUANTILES = {
    "min": 0,
    "p10": 10,
    "p25": 25,
    "p50": 50,
    "p75": 75,
    "p90": 90,
    "max": 100,
}

# Grouping expression for each breakdown; every player belongs to one subject per breakdown.
BREAKDOWNS = {
    "edition": "'all'",
    "main_position": "main_position",
    "age": "string(age)",
    "overall_band": "string(floor(overall / 5) * 5)",
    "league_level": "string(league_level)",
    "league": "league_name",
    "nationality": "nationality_name",
}
# Aggregates computed for every subject of a breakdown, in addition to its player count and share.
MEASURES = {
    **{
        f"mean_{name}": f"avg({name})"
        for name in ("overall", "age", *MONEY_COLUMNS, *SUMMARY_SKILLS)
    },
    "mean_headroom": "avg(bigint(potential) - overall)",
    "top_division_share": f"avg(int(league_level <=> {TOP_DIVISION}))",
    "free_agent_share": "avg(int(club_team_id IS NULL))",
    "mean_overall_gain": "avg(overall_gain)",
    "promoted_share": "avg(int(next_league_level < league_level))",
}
# Every attribute is correlated with each of these.
OUTCOMES = ("overall", "value_eur", "next_league_level")
# The columns by which each edition's top players are ranked.
LEADERBOARDS = ("overall", "potential", "overall_gain", *MONEY_COLUMNS)
LEADERBOARD_SIZE = 10


def build_exploratory_report(players: DataFrame) -> DataFrame:
    """Build the full report from each player's last row in each edition."""
    seasons = checkpoint_to_shared_folder(_prepare_seasons(players))
    sections = (
        build(seasons)
        for build in (_distributions, _breakdowns, _correlations, _leaderboards)
    )
    return reduce(DataFrame.unionByName, sections).select(*REPORT_COLUMNS)


def _prepare_seasons(players: DataFrame) -> DataFrame:
    """Select the report's input columns; ``overall_gain`` is the change to the next edition."""
    derived_columns = {
        "main_position": F.get(position_tags(), 0),
        "overall_gain": next_edition_value("overall") - F.col("overall").cast("bigint"),
        **{name: F.when(is_finite(name), F.col(name)) for name in MONEY_COLUMNS},
    }
    profile_columns = (
        "short_name",
        "main_position",
        "league_name",
        "nationality_name",
        "club_team_id",
    )
    progress_columns = ("league_level", "next_league_level", "overall_gain")
    seasons = with_next_level(career_rows(players)).withColumns(derived_columns)
    return seasons.select(
        *EDITION_KEY, *profile_columns, *ATTRIBUTES, *progress_columns
    )


def _distributions(seasons: DataFrame) -> DataFrame:
    group_keys = ["fifa_version", "subject"]
    unpivoted = seasons.unpivot("fifa_version", list(ATTRIBUTES), "subject", "value")
    return (
        cumulative_histogram(unpivoted, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("1 - max(value_count) / sum(frequency) AS missing_share"),
            *(quantile(percent).alias(name) for name, percent in QUANTILES.items()),
        )
        .unpivot(group_keys, None, "measure", "value")
        .withColumn("section", F.lit("distribution"))
    )


def _breakdowns(seasons: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{section}', {subject}" for section, subject in BREAKDOWNS.items()
    )
    agg_exprs = (F.expr(expr).alias(name) for name, expr in MEASURES.items())
    group_keys = ["section", "fifa_version", "subject"]
    edition_totals = seasons.groupBy("fifa_version").agg(F.count("*").alias("everyone"))
    group_stats = (
        seasons.selectExpr(
            "*", f"stack({len(BREAKDOWNS)}, {stack_args}) AS (section, subject)"
        )
        .groupBy(*group_keys)
        .agg(F.count("*").cast("double").alias("players"), *agg_exprs)
    )
    return (
        lookup_join(
            group_stats, checkpoint_to_shared_folder(edition_totals), ["fifa_version"]
        )
        .withColumn("share", F.col("players") / F.col("everyone"))
        .unpivot(group_keys, ["players", "share", *MEASURES], "measure", "value")
    )


def _correlations(seasons: DataFrame) -> DataFrame:
    """Compute Pearson's r over the players who have both values; null if either is constant."""
    stack_args = ", ".join(
        f"'{x}', 'with_{y}', double({x}), double({y})"
        for x, y in product(ATTRIBUTES, OUTCOMES)
    )
    stack_expr = f"stack({len(ATTRIBUTES) * len(OUTCOMES)}, {stack_args}) AS (subject, measure, x, y)"
    return (
        seasons.selectExpr("fifa_version", stack_expr)
        .dropna()
        .groupBy(
            F.lit("correlation").alias("section"), "fifa_version", "subject", "measure"
        )
        .agg(
            F.expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS value"
            )
        )
    )


def _leaderboards(seasons: DataFrame) -> DataFrame:
    """Return the top players per edition and leaderboard, breaking ties by lowest player id."""
    unpivoted = seasons.unpivot(
        [*EDITION_KEY, "short_name"], list(LEADERBOARDS), "measure", "value"
    )
    non_null = unpivoted.filter("value IS NOT NULL")
    leaders = top_per_key(
        non_null,
        ["fifa_version", "measure"],
        [F.desc("value"), "player_id"],
        LEADERBOARD_SIZE,
    )
    subject_expr = "concat_ws(' ', short_name, concat('#', player_id)) AS subject"
    return leaders.selectExpr(
        "'leaders' AS section", "fifa_version", subject_expr, "measure", "value"
    )
