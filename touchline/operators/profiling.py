"""Data profiling and data quality checks to run on the roster before training."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from touchline.functions.positions import position_tags
from touchline.functions.scores import is_missing
from touchline.functions.style import count_missing_ratings
from touchline.operators.cohorts import model_input, retained_rows
from touchline.operators.grouping import pad_with_keys
from touchline.operators.ordered import OrderedGroups
from touchline.operators.roster import filter_edition
from touchline.operators.skew import lookup_join
from touchline.schema import (
    FOREST_FEATURES,
    LEVEL_RANGE,
    RATING_RANGE,
    SCORING_FILL_VALUES,
    SNAPSHOT_KEY,
    TRAINING_EDITION,
    TRAINING_FILL_VALUES,
    STANDARD_POSITIONS,
    quoted,
)
from touchline.sources.folders import checkpoint_to_shared_folder

PROFILE_SCHEMA = (
    StructType()
    .add("column_name", "string")
    .add("value_count", "long")
    .add("mean", "double")
    .add("stddev", "double")
    .add("min_number", "double")
    .add("max_number", "double")
    .add("min_text", "string")
    .add("max_text", "string")
)
FOREST_BINS = 32
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2**13 buckets has a standard error of about 1.1%.
SKETCH_PRECISION = 13


def column_profile(rows: DataFrame) -> DataFrame:
    """Return count, min and max per numeric or string column, plus mean and stddev if numeric.

    Nulls and NaNs are ignored. Strings are ordered by code point.
    """
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    text_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    profilers = (
        (_profile_numeric_columns, numeric_columns),
        (_profile_text_columns, text_columns),
    )
    profiles = [
        profiler(rows, names).to(PROFILE_SCHEMA)
        for profiler, names in profilers
        if names
    ]
    if not profiles:
        raise ValueError("There is no numeric or text column to profile.")
    return reduce(DataFrame.unionByName, profiles)


def audit_roster(players: DataFrame) -> DataFrame:
    """Report duplication and count distinct rows with missing or invalid values, per edition."""
    in_range = (
        F.col("league_level").between(*LEVEL_RANGE)
        & F.col("overall").between(*RATING_RANGE)
        & F.col("potential").between(*RATING_RANGE)
    )
    checks = {
        "without_tags": F.size("tags") == 0,
        "odd_tags": F.size(F.array_except("tags", F.lit(list(STANDARD_POSITIONS)))) > 0,
        "missing_features": F.greatest(*map(is_missing, FOREST_FEATURES)),
        "missing_style": count_missing_ratings() > 0,
        "out_of_range": ~in_range,
    }
    return (
        players.withColumn("tags", position_tags())
        .withColumns(checks)
        .groupBy(*SNAPSHOT_KEY, *checks)
        .agg(F.count("*").alias("copies"))
        .groupBy("fifa_version", "player_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("updates"),
            *(F.count_if(check).alias(check) for check in checks),
        )
        .groupBy("fifa_version")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("updates").alias("distinct_rows"),
            F.count("*").alias("player_count"),
            F.count_if(F.col("updates") > 1).alias("revised_players"),
            *(F.sum(check).alias(check) for check in checks),
        )
    )


def model_rows(players: DataFrame, edition: int = TRAINING_EDITION) -> DataFrame:
    """Return an edition's training rows and the next one's scoring rows, cast but not imputed."""
    typed = model_input(players)
    return retained_rows(typed, edition).unionByName(filter_edition(typed, edition + 1))


def index_by_frequency(
    rows: DataFrame, column: str, group_key: str = "fifa_version"
) -> DataFrame:
    """Add a 0-based ``<column>_idx``, ordered by descending frequency, then value, nulls last.

    Unlike a fitted StringIndexer, this never collects the distinct values to the driver.
    """
    # Wrapping the value in a struct makes the join key null-safe, so nulls get an index too.
    keyed = rows.withColumn("_value", F.struct(column))
    counts = keyed.groupBy(group_key, "_value").agg((-F.count("*")).alias("_rarity"))
    counts = checkpoint_to_shared_folder(
        counts.withColumn("_is_null", F.isnull(f"_value.{column}"))
    )
    index_lookup = (
        OrderedGroups.of(counts, [group_key], ["_is_null", "_rarity", "_value"])
        .with_running_totals(_place=F.lit(1))
        .rows.selectExpr(group_key, "_value", f"double(_place - 1) AS {column}_idx")
    )
    indexed = lookup_join(
        keyed, checkpoint_to_shared_folder(index_lookup), [group_key, "_value"]
    )
    return indexed.select(*rows.columns, f"{column}_idx")


def feature_drift(players: DataFrame, edition: int = TRAINING_EDITION) -> DataFrame:
    """Compare each feature's training and scoring distributions after imputation.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    splits = ("training", "scoring")
    stack_args = ", ".join(
        f"'{n}', nanvl({n}, NULL), IF(training, {TRAINING_FILL_VALUES[n]}D, {SCORING_FILL_VALUES[n]}D)"
        for n in FOREST_FEATURES
    )
    is_training = F.col("fifa_version") == edition
    histogram = checkpoint_to_shared_folder(
        model_rows(players, edition)
        .withColumns({"training": is_training, "scoring": ~is_training})
        .selectExpr(
            *splits,
            f"stack({len(FOREST_FEATURES)}, {stack_args}) AS (feature, given, fill)",
        )
        .groupBy("feature", F.coalesce("given", "fill").alias("value"))
        .agg(
            *(F.count_if(split).alias(split) for split in splits),
            *(
                F.expr(f"count_if({split} AND given IS NULL) AS {split}_gaps")
                for split in splits
            ),
        )
    )
    cumulative = OrderedGroups.of(
        histogram, ["feature"], ["value"]
    ).with_running_totals(**{f"{split}_up_to": F.col(split) for split in splits})
    # One row per feature, so it can be broadcast.
    totals = histogram.groupBy("feature").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in splits)
    )
    cdf_diff = " - ".join(
        f"try_divide({split}_up_to, {split}_rows)" for split in splits
    )
    agg_exprs = [
        *(f"coalesce(sum({split}_gaps), 0) AS {split}_filled" for split in splits),
        *(
            f"try_divide(sum(value * nullif({s}, 0)), sum({s})) AS {s}_mean"
            for s in splits
        ),
        f"max(abs({cdf_diff})) AS max_gap",
    ]
    cdf_steps = cumulative.rows.join(F.broadcast(totals), "feature")
    cdf_steps = pad_with_keys(cdf_steps, "feature", FOREST_FEATURES)
    return cdf_steps.groupBy("feature").agg(*map(F.expr, agg_exprs))


def feature_cut_points(players: DataFrame, bins: int = FOREST_BINS) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries per edition and feature."""
    probabilities = ", ".join(f"{cut / bins}D" for cut in range(1, bins))
    quantile_exprs = (
        f"approx_percentile(nanvl(double({n}), NULL), array({probabilities}), {QUANTILE_ACCURACY}) AS {n}"
        for n in FOREST_FEATURES
    )
    return (
        players.groupBy("fifa_version")
        .agg(*map(F.expr, quantile_exprs))
        .unpivot("fifa_version", list(FOREST_FEATURES), "feature", "cuts")
        .select(
            "fifa_version", "feature", F.posexplode("cuts").alias("cut", "cut_value")
        )
        .withColumn("cut", F.col("cut") + 1)
    )


def players_per_nation(players: DataFrame) -> DataFrame:
    """Estimate distinct players per nation and edition, plus a nation total with a null edition.

    The total merges the per-edition HyperLogLog sketches, so the input is scanned only once.
    """
    sketches = (
        players.filter("nationality_id IS NOT NULL")
        .groupBy("nationality_id", "fifa_version")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("player_id", SKETCH_PRECISION).alias("ids"),
        )
    )
    return (
        sketches.withColumn(
            "fifa_version", F.expr("explode(array(fifa_version, NULL))")
        )
        .groupBy("nationality_id", "fifa_version")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_players"),
        )
    )


def _profile_numeric_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    values_sql = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in names)
    unpivoted = rows.selectExpr(f"posexplode(array({values_sql})) AS (slot, value)")
    return (
        pad_with_keys(unpivoted, "slot", range(len(names)))
        .groupBy("slot")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_number"),
            F.max("value").alias("max_number"),
        )
        .withColumn("column_name", F.get(F.lit(names), "slot"))
        .drop("slot")
    )


def _profile_text_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    stats_sql = ", ".join(
        f"struct(count({n}) AS value_count, min({n}) AS min_text, max({n}) AS max_text)"
        for n in map(quoted, names)
    )
    return (
        rows.selectExpr(f"array({stats_sql}) AS figures")
        .selectExpr("posexplode(figures) AS (slot, figures)")
        .select(F.get(F.lit(names), "slot").alias("column_name"), "figures.*")
    )
