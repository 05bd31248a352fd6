"""The random forest that estimates a league level, trained and applied with MLlib."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schema import FOREST_FEATURES, SCORING_FILL_VALUES
from touchline.sources.folders import checkpoint_to_shared_folder, checkpointed_with

# MLlib rejects infinite features. Trees only compare values, so a very large one works equally well.
MAX_FEATURE_VALUE = 1e300

# Bootstrap weights depend on partitioning and row order, so both must be determined by the data alone.
MIN_PARTITIONS = 8
EXAMPLES_PER_PARTITION = 500_000
DUPLICATES_PER_SALT = 1000

SPLIT_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "leaf_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each split chooses among ``features_per_split`` random features."""

    trees: int = 10
    max_depth: int = 5
    features_per_split: int = 3
    seed: int = 1


DEFAULT_FOREST = ForestSettings()


def feature_array() -> Column:
    """Build the feature array as finite doubles, imputing missing values as for scoring."""
    fill_exprs = (
        f"nanvl(coalesce(double({n}), {v}D), {v}D)"
        for n, v in SCORING_FILL_VALUES.items()
    )
    clamp_exprs = (
        f"least(greatest({x}, {-MAX_FEATURE_VALUE}D), {MAX_FEATURE_VALUE}D)"
        for x in fill_exprs
    )
    return F.expr(f"array({', '.join(clamp_exprs)})")


@dataclass(frozen=True)
class LevelForest:
    """A fitted regression forest over ``FOREST_FEATURES``."""

    model: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = "league_level",
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> Self:
        """Train a forest to predict ``label`` from the feature columns of ``df``.

        The default label is itself a feature, so that forest mostly reproduces a player's current
        level. For a true forecast use the next edition's level, as ``forecasting`` does. The same
        rows and seed give the same forest, regardless of file layout or partitioning.
        """
        examples = df.select(
            feature_array().alias("x"), F.col(label).cast("double").alias("y")
        )
        examples, (row_count,) = checkpointed_with(examples, F.count("*"))
        if not row_count:
            raise ValueError("There are no rows to train the forest on.")
        examples = checkpoint_to_shared_folder(
            _repartition_deterministically(examples, row_count)
        )
        regressor = RandomForestRegressor(
            featuresCol="_features",
            labelCol="y",
            predictionCol="_score",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy=str(settings.features_per_split),
            seed=settings.seed,
        )
        return cls(
            regressor.fit(examples.select(array_to_vector("x").alias("_features"), "y"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a forest written by ``save``."""
        return cls(RandomForestRegressionModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Write the forest to a new folder, in MLlib's format."""
        self.model.save(path)

    def score(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the mean tree prediction to a batch or streaming DataFrame. No other column changes."""
        vectorized = df.withColumn("_features", array_to_vector(feature_array()))
        return (
            self.model.transform(vectorized)
            .drop("_features")
            .withColumnRenamed("_score", output_column)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error across all splits."""
        importances = self.model.featureImportances.toArray().tolist()
        return dict(zip(FOREST_FEATURES, importances, strict=True))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree node, with each root numbered 1.

        From node i, values up to the threshold go to node 2i and the others to node 2i + 1.
        """
        nodes = [
            {"tree_id": tree_id, **node}
            for tree_id, tree in enumerate(self.model.trees)
            for node in _parse_tree_nodes(
                SPLIT_LINE.finditer(tree.toDebugString), node_id=1
            )
        ]
        return spark.createDataFrame(pa.Table.from_pylist(nodes, NODE_SCHEMA))


def _repartition_deterministically(examples: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition examples by content, salting heavily duplicated ones to avoid skew."""
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / EXAMPLES_PER_PARTITION))
    return (
        examples.groupBy("x", "y")
        .count()
        .withColumn(
            "lot", F.expr(f"explode(sequence(0, count - 1, {DUPLICATES_PER_SALT}))")
        )
        .repartition(num_partitions, "x", "y", "lot")
        .sortWithinPartitions(F.xxhash64("x", "y", "lot"))
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(1, least(count - lot, {DUPLICATES_PER_SALT})))"),
        )
        .select("x", "y")
    )


def _parse_tree_nodes(matches: Iterator[re.Match], node_id: int) -> Iterator[dict]:
    """Parse and number a subtree's nodes, which MLlib lists in pre-order (node, left, right)."""
    feature_index, threshold, leaf_value = next(matches).groups()
    if leaf_value is not None:
        yield {"node_id": node_id, "leaf_value": float(leaf_value)}
        return
    feature_name = FOREST_FEATURES[int(feature_index)]
    yield {"node_id": node_id, "feature": feature_name, "threshold": float(threshold)}
    yield from _parse_tree_nodes(matches, 2 * node_id)
    yield from _parse_tree_nodes(matches, 2 * node_id + 1)
