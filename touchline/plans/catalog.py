"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (
    clusters,
    evaluation,
    features,
    forecast,
    ingest,
    potential,
    roster,
    similarity,
    steps,
    styles,
    templates,
)
from touchline.streaming import estimates, requests, updates

BATCH_MODULES = (ingest, roster, features, forecast, evaluation, potential)
STYLE_MODULES = (styles, clusters, similarity, templates)
STREAMING_MODULES = (requests, updates, estimates)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions by name. Each takes ``(spark, data_dir)``."""
    return {
        name: function
        for module in (*BATCH_MODULES, *STYLE_MODULES, *STREAMING_MODULES, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
