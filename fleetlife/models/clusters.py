"""Identify failure modes by clustering engines on their end-of-life sensor readings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, row_number, struct

from fleetlife.operators.features import ALL_FEATURES, build_feature_vectors
from fleetlife.operators.groups import join_group_facts, deduplicate_by_version
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import SEED, SENSORS, cycle_key, engine_key
from fleetlife.sources.scratch import materialize

SIGNATURE = [ALL_FEATURES[f"{sensor}_roll_mean"] for sensor in SENSORS]

# K-means (Lloyd's algorithm) converges when no centroid moves further than this.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 2000


def end_of_life_signatures(windowed_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each engine's last complete cycle, with the rolling means of all sensors as `features`."""
    return deduplicate_by_version(
        build_feature_vectors(windowed_df, SIGNATURE, scaler),
        engine_key(windowed_df),
        "time",
    )


def cluster_signatures(
    signatures_df: DataFrame, num_clusters: int = 2, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster signatures with k-means and return the engine assignments and a cluster summary.

    Assignments contain `cluster` and the `distance` to its centroid. The summary contains `size` and
    `mean_signature`. Clusters are numbered from 1, ordered by their minimum engine key.
    """
    clustered_df = _assign_clusters(materialize(signatures_df), num_clusters, seed)
    centroid = array(*[avg(col("features")[i]) for i in range(len(SIGNATURE))])
    summary_df = materialize(
        clustered_df.groupBy("label")
        .agg(
            count("*").alias("size"),
            centroid.alias("mean_signature"),
            F.min(struct(*engine_key(signatures_df))).alias("least"),
        )
        .withColumn("cluster", row_number().over(Window.orderBy("least")))
        .drop("least")
    )
    squared_diffs_sql = (
        "zip_with(features, mean_signature, (x, mean) -> (x - mean) * (x - mean))"
    )
    assignments_df = join_group_facts(clustered_df, summary_df, ["label"]).selectExpr(
        *cycle_key(signatures_df),
        "cluster",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
    return assignments_df, summary_df.select("cluster", "size", "mean_signature")


def _assign_clusters(
    signatures_df: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    if num_clusters < 2 or signatures_df.isEmpty():
        return signatures_df.withColumn("label", lit(0))
    points_df = signatures_df.withColumn("point", array_to_vector(col("features")))
    k_means = KMeans(
        k=num_clusters,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
        featuresCol="point",
        predictionCol="label",
        initSteps=3,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    )
    return k_means.fit(points_df).transform(points_df)
