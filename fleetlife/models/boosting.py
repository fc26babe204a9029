"""Gradient-boosted trees as an alternative to the random forest."""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform

from fleetlife.models import mllib
from fleetlife.models.forest import Forest
from fleetlife.schema import SEED, TREES_SCHEMA
from fleetlife.sources.scratch import create_literal_table


@dataclass(frozen=True)
class BoostingSettings:
    """GBT hyperparameters. Each tree level costs one pass over the data, so trees are few and shallow."""

    trees: int = 16
    max_depth: int = 4
    min_leaf_rows: int = 20
    step_size: float = 0.1
    seed: int = SEED


def fit_boosted_trees(train_df: DataFrame, settings: BoostingSettings) -> Forest:
    """Train an MLlib GBT regressor to predict `rul` from `features`.

    Node values are rescaled so that the mean over the trees equals the boosted sum. The result can
    therefore be stored, scored and explained like any other forest.
    """
    spark = train_df.sparkSession
    if train_df.isEmpty():
        return Forest.from_table(create_literal_table(spark, [], TREES_SCHEMA))

    gbt_model = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        stepSize=settings.step_size,
        seed=settings.seed,
    ).fit(mllib.labelled_points(train_df))
    weights = gbt_model.treeWeights
    factor = lit(weights)[col("tree_id")] * len(weights)
    trees_df = mllib.tree_table(spark, gbt_model)
    return Forest.from_table(
        trees_df.withColumn(
            "node_value", transform("node_value", lambda value: value * factor)
        )
    )
