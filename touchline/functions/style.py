"""Column expressions for the 40 style ratings. All distances treat a null rating as 0."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schema import STYLE_RATINGS


def style_ratings() -> Column:
    """Return the ratings as an array in schema order, preserving nulls."""
    return F.expr(f"array({', '.join(STYLE_RATINGS)})")


def count_missing_ratings() -> Column:
    """Count the null ratings in each row."""
    return F.expr(" + ".join(f"int({rating} IS NULL)" for rating in STYLE_RATINGS))


def style_vector() -> Column:
    """Return the zero-filled ratings as a compact array for shuffling, storage and clustering."""
    return F.expr(
        f"array({', '.join(f'coalesce({rating}, 0)' for rating in STYLE_RATINGS)})"
    )


def style_point() -> Column:
    """Return the zero-filled ratings as a struct of doubles for use with ``squared_distance``.

    Struct fields need no bounds checks, which keeps the generated code for a distance small
    enough for the JVM to compile.
    """
    fields = (f"coalesce(double({rating}), 0D) AS {rating}" for rating in STYLE_RATINGS)
    return F.expr(f"struct({', '.join(fields)})")


def squared_distance(
    left: str, right: str, variances: Mapping[str, float] | None = None
) -> Column:
    """Return the squared Euclidean distance between two ``style_point`` columns.

    If ``variances`` is given, each term is divided by its rating's variance and zero-variance
    ratings are skipped.
    """
    terms = {
        rating: f"pow({left}.{rating} - {right}.{rating}, 2)"
        for rating in STYLE_RATINGS
    }
    if variances is not None:
        terms = {
            r: f"{term} / {variances[r]!r}D"
            for r, term in terms.items()
            if variances[r]
        }
    return F.expr(" + ".join(terms.values()) or "0D")
