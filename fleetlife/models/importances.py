"""Impurity-based feature importances, computed from a forest's stored node impurities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, try_divide, zeroifnull

from fleetlife.sources.scratch import create_literal_table

TOP_FEATURES = 10


def feature_importances(trees_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Rank features by their share of the impurity reduction, averaged over trees.

    Gains are normalized per tree, and trees with no gain are excluded.
    """

    def build_impurity_sql(node: str) -> str:
        return f"node_weight[{node}] * node_impurity[{node}]"

    gain_sql = f"{build_impurity_sql('n')} - {build_impurity_sql('left_child[n]')} - {build_impurity_sql('right_child[n]')}"
    splits_sql = (
        "array_compact(transform(split_feature, (position, n) ->"
        f" if(position < 0, NULL, named_struct('position', position, 'gain', {gain_sql}))))"
    )
    gain_shares_df = (
        trees_df.selectExpr(f"{splits_sql} AS splits")
        .selectExpr(
            "splits",
            "aggregate(splits.gain, 0D, (total, gain) -> total + gain) AS total",
        )
        .filter("total > 0")
        .selectExpr("total", "inline(splits)")
        .groupBy("position")
        .agg(expr("sum(gain / total) AS share"))
    )
    features_df = create_literal_table(
        trees_df.sparkSession, enumerate(feature_names), "position int, feature string"
    )

    # The unpartitioned windows are safe because there is only one row per feature.
    importance = zeroifnull(
        try_divide("share", F.sum("share").over(Window.partitionBy()))
    )
    return (
        features_df.join(gain_shares_df, "position", "left")
        .select("feature", "position", importance.alias("importance"))
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("importance"), "feature"))
        )
        .withColumn("is_top", col("rank") <= TOP_FEATURES)
    )
