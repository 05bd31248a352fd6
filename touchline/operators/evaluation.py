"""Evaluate scores against the league levels that players actually reached.

``estimates`` is any table of ``player_id, fifa_version, estimate``: the league level expected one
edition after ``fifa_version``, whether it comes from a scout or from a forest.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.positions import position_tags
from touchline.functions.scores import (
    CONFUSION_CELLS,
    cell_counts,
    confusion_cell,
    is_finite,
    metric_columns,
    rmse,
)
from touchline.operators.cohorts import next_outcomes, players_in
from touchline.operators.grouping import pad_with_keys
from touchline.operators.ordered import OrderedGroups
from touchline.operators.roster import (
    career_rows,
    current_roster,
    filter_edition,
    with_next_level,
)
from touchline.operators.sizes import measured
from touchline.operators.skew import salted_join
from touchline.schema import (
    EDITION_KEY,
    POTENTIAL_THRESHOLD,
    TOP_DIVISION,
    TRAINING_EDITION,
)
from touchline.sources.folders import checkpoint_to_shared_folder

BAND_WIDTH = 0.25


def outcome_pairs(
    players: DataFrame,
    estimates: DataFrame,
    edition: int = TRAINING_EDITION,
    threshold: float = POTENTIAL_THRESHOLD,
) -> DataFrame:
    """Return distinct ``player_id, estimate, next_league_level, cell`` rows for retained players.

    ``cell`` is the confusion matrix cell. Nulls are not imputed: a pair with a null estimate or
    level is in the cell 'excluded'.
    """
    pairs = _with_estimates(next_outcomes(players, edition), estimates, edition)
    return pairs.withColumn("cell", confusion_cell(threshold=threshold))


def labelled_pairs(pairs: DataFrame) -> DataFrame:
    """Filter to pairs with a finite estimate and a non-null outcome."""
    return pairs.filter(is_finite("estimate") & F.isnotnull("next_league_level"))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Return one row with the pair count of each confusion matrix cell, including 'excluded'."""
    return pairs.agg(*cell_counts((*CONFUSION_CELLS, "excluded")))


def with_metrics(matrix: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 as fractions to a confusion matrix."""
    return matrix.select("*", *metric_columns("accuracy", "precision", "recall", "f1"))


def matrix_by_segment(
    players: DataFrame, estimates: DataFrame, edition: int = TRAINING_EDITION
) -> DataFrame:
    """Compute a confusion matrix for each position, nationality and age, as of the scored edition."""
    segments = F.concat(
        F.transform(position_tags(), lambda tag: F.array(F.lit("position"), tag)),
        F.expr(
            "array(array('nationality', nationality_name), array('age', string(age)))"
        ),
    )
    roster = current_roster(players, edition).select(
        "player_id", segments.alias("segments")
    )
    pairs = labelled_pairs(outcome_pairs(players, estimates, edition))
    return (
        salted_join(
            pairs, roster, ["player_id"], spread_by=["estimate"], census=estimates
        )
        .select(F.explode("segments").alias("segment"), "cell")
        .groupBy(F.expr("segment[0] AS dimension"), F.expr("segment[1] AS segment"))
        .agg(*cell_counts())
        .select("*", *metric_columns("precision", "recall"))
    )


def calibration(pairs: DataFrame) -> DataFrame:
    """Aggregate actual outcomes per band of estimates; each band is labelled by its upper bound."""
    scaled = F.col("estimate") / BAND_WIDTH
    # Ceil yields a bigint. A double too large for that is already a multiple of the band width.
    band = F.when(F.abs(scaled) < 2.0**62, F.ceil(scaled) * BAND_WIDTH).otherwise(
        F.col("estimate")
    )
    return (
        labelled_pairs(pairs)
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("estimate").alias("mean_estimate"),
            F.avg("next_league_level").alias("mean_next_level"),
            F.avg((F.col("next_league_level") == TOP_DIVISION).cast("int")).alias(
                "top_share"
            ),
        )
    )


def threshold_curve(pairs: DataFrame) -> DataFrame:
    """Compute the confusion matrix using each distinct estimate as the threshold."""
    is_positive = F.col("next_league_level") == TOP_DIVISION
    class_counts = checkpoint_to_shared_folder(
        labelled_pairs(pairs)
        .groupBy(F.col("estimate").alias("threshold"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    positives, negatives = (
        class_counts.agg(F.sum("positives"), F.sum("negatives")).fillna(0).first()
    )
    return (
        OrderedGroups.of(class_counts, [], ["threshold"])
        .with_running_totals(tp=F.col("positives"), fp=F.col("negatives"))
        .rows.withColumns(
            {"fn": positives - F.col("tp"), "tn": negatives - F.col("fp")}
        )
        .select(
            "threshold",
            *CONFUSION_CELLS,
            *metric_columns("precision", "recall", "false_positive_rate"),
        )
    )


def roc_areas(cases: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact ROC AUC for each named DataFrame of ``score, positive``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half. It is null if a class is empty. Running totals avoid materialising the pairs.
    """
    tagged_dfs = (
        df.withColumn("definition", F.lit(name)) for name, df in cases.items()
    )
    is_positive = F.col("positive")
    class_counts = measured(
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("definition", "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    ranked = OrderedGroups.of(
        class_counts, ["definition"], ["score"]
    ).with_running_totals(negatives_so_far=F.col("negatives"))
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    return (
        pad_with_keys(ranked.rows, "definition", cases)
        .groupBy("definition")
        .agg(
            F.expr("coalesce(sum(positives), 0) AS positives"),
            F.expr("coalesce(sum(negatives), 0) AS negatives"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def has_league_cases(scored: DataFrame) -> DataFrame:
    """Build ROC cases where having a ``league_level`` is positive, scored by ``estimate``.

    This is what a binary evaluator measures when the level is passed as the label. It separates
    players with a league from free agents, and does not measure potential.
    """
    return scored.selectExpr(
        "estimate AS score", "coalesce(league_level, 0) > 0.5 AS positive"
    )


def top_division_cases(pairs: DataFrame) -> DataFrame:
    """Build ROC cases where reaching the top division is positive; a lower ``estimate`` is better."""
    non_null_pairs = pairs.dropna(subset=["estimate", "next_league_level"])
    return non_null_pairs.selectExpr(
        "-estimate AS score", f"next_league_level = {TOP_DIVISION} AS positive"
    )


def estimate_roc_areas(
    players: DataFrame, estimates: DataFrame, edition: int = TRAINING_EDITION
) -> DataFrame:
    """Compute both ROC AUCs for the estimates of an edition's players retained in the next one."""
    next_edition_ids = players_in(players, edition + 1)
    levels = (
        filter_edition(players, edition)
        .select("player_id", "league_level")
        .fillna(0)
        .distinct()
    )
    scored = _with_estimates(
        levels.join(next_edition_ids, "player_id", "left_semi"), estimates, edition
    )
    return roc_areas(
        {
            "has_league": has_league_cases(scored.dropna(subset=["estimate"])),
            "top_division": top_division_cases(
                outcome_pairs(players, estimates, edition)
            ),
        }
    )


def rolling_backtest(players: DataFrame, estimates: DataFrame) -> DataFrame:
    """Evaluate the estimates per edition, alongside a baseline that predicts no change in level."""
    transitions = with_next_level(
        career_rows(players).select(*EDITION_KEY, "league_level")
    ).dropna()
    finite_estimates = estimates.select(*EDITION_KEY, "estimate").filter(
        is_finite("estimate")
    )
    cases = salted_join(
        finite_estimates.distinct(),
        transitions,
        EDITION_KEY,
        spread_by=["estimate"],
        census=finite_estimates,
    )
    predictions = cases.selectExpr(
        "fifa_version",
        "next_league_level",
        "stack(2, 'estimate', estimate, 'same_level', double(league_level)) AS (predictor, guess)",
    )
    return (
        predictions.withColumn("cell", confusion_cell("guess"))
        .groupBy("fifa_version", "predictor")
        .agg(
            *cell_counts(),
            rmse("guess", "next_league_level").alias("rmse"),
            F.expr("avg(abs(guess - next_league_level)) AS mae"),
        )
    )


def _with_estimates(levels: DataFrame, estimates: DataFrame, edition: int) -> DataFrame:
    """Join each player's estimates to their few distinct ``levels`` rows, and deduplicate."""
    scores = filter_edition(estimates, edition).filter("player_id IS NOT NULL")
    scores = scores.select("player_id", "estimate")
    return salted_join(scores, levels, ["player_id"], spread_by=["estimate"]).distinct()
