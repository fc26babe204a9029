"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fleetlife.operators.groups import join_group_facts
from fleetlife.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges_df` is a materialized table with the same two columns; edges may be reversed or duplicated.
    It is split into partitions of about `LINKS_PER_TASK` edges, each of which is reduced to star graphs.
    Overlapping stars from different partitions are then merged with the large-star and small-star
    steps of Kiveris et al. (2014). The number of iterations is logarithmic in the component size.
    """
    num_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
    stars_df = materialize(
        edges_df.repartition(num_partitions).mapInArrow(_local_stars, EDGE_SCHEMA)
    )
    while num_partitions > 1 and _has_overlapping_stars(stars_df):
        stars_df = _small_star(_large_star(stars_df))
    return stars_df


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    roots = nodes[parent]
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _has_overlapping_stars(edges_df: DataFrame) -> bool:
    """Check whether any node has multiple roots or is both a root and a leaf."""
    roles_df = edges_df.select("node", lit(1).alias("leaf")).union(
        edges_df.select("root", lit(0))
    )
    counts_df = roles_df.groupBy("node").agg(
        F.sum("leaf").alias("as_leaf"), count("*").alias("in_all")
    )
    return not counts_df.filter("as_leaf > 0 AND in_all > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    parents_df = edges_df.select(col("node").alias("root"), col("root").alias("least"))
    min_neighbour_df = (
        parents_df.union(edges_df.select("root", "root"))
        .groupBy("root")
        .agg(F.min("least").alias("least"))
    )
    joined_df = join_group_facts(edges_df, min_neighbour_df, ["root"], spread=["node"])
    return materialize(joined_df.select("node", col("least").alias("root")).distinct())


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = join_group_facts(edges_df, min_neighbour_df, ["node"], spread=["root"])
    leaf = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return materialize(
        joined_df.select(leaf.alias("node"), col("least").alias("root")).distinct()
    )
