"""Column expressions for the potential flag and its evaluation metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schema import POTENTIAL_THRESHOLD, TOP_DIVISION

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Metrics computed from confusion matrix counts. Each is null when undefined.
PRECISION = "try_divide(tp, tp + fp)"
RECALL = "try_divide(tp, tp + fn)"
METRICS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision": PRECISION,
    "recall": RECALL,
    "f1": f"try_divide(2 * {PRECISION} * {RECALL}, {PRECISION} + {RECALL})",
    "false_positive_rate": "try_divide(fp, fp + tn)",
}


def is_missing(name: str) -> Column:
    """Check whether a numeric column is null or NaN."""
    return F.expr(f"{name} IS NULL OR isnan({name})")


def is_finite(name: str) -> Column:
    """Check whether a numeric column is neither NaN nor infinite. Null input returns null."""
    return F.abs(F.col(name).cast("double")) < math.inf


def potential_flag(
    score_col: str, threshold: float = POTENTIAL_THRESHOLD, keep_null: bool = False
) -> Column:
    """Return 0 if the score is above ``threshold`` or NaN, and 1 otherwise.

    A null score returns 1, or null if ``keep_null`` is set.
    """
    flag = (F.col(score_col) <= threshold).cast("int")
    return flag if keep_null else F.coalesce(flag, F.lit(1))


def confusion_cell(
    score_col: str = "estimate",
    level_col: str = "next_league_level",
    threshold: float = POTENTIAL_THRESHOLD,
) -> Column:
    """Map a score and the actual league level to one of ``CONFUSION_CELLS``.

    Returns 'excluded' if either is null.
    """
    is_top_division = F.col(level_col) == TOP_DIVISION
    return (
        F.when(F.isnull(score_col) | F.isnull(level_col), "excluded")
        .when(
            F.col(score_col) <= threshold, F.when(is_top_division, "tp").otherwise("fp")
        )
        .otherwise(F.when(is_top_division, "fn").otherwise("tn"))
    )


def cell_counts(cells: tuple[str, ...] = CONFUSION_CELLS) -> list[Column]:
    """Return aggregates that count the occurrences of each of ``cells`` in the ``cell`` column."""
    return [F.expr(f"count_if(cell = '{cell}')").alias(cell) for cell in cells]


def metric_columns(*names: str) -> list[Column]:
    """Return the named ``METRICS``, computed from the confusion matrix count columns."""
    return [F.expr(METRICS[name]).alias(name) for name in names]


def rmse(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate for the root mean squared error between two columns."""
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2)))
