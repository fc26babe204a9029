"""Forest diagnostics: prediction uncertainty, feature attribution and error by ensemble size."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from fleetlife.functions.arrow import to_matrix
from fleetlife.models.forest import Forest
from fleetlife.models.rul_model import RulModel
from fleetlife.models.tree_walk import Nodes, chunk_slices, lookup
from fleetlife.operators.cycles import get_channel_name, get_distinct_cycle_keys
from fleetlife.operators.labels import with_true_rul
from fleetlife.schema import CHANNELS, SEED, cycle_key, engine_key
from fleetlife.session import get_shuffle_partitions

# Features are permuted within random groups of about this many cycles.
_PERMUTATION_GROUP_ROWS = 2000


def prediction_spread(vectors_df: DataFrame, forest: Forest) -> DataFrame:
    """Return each prediction with the standard deviation and 10th and 90th percentiles across trees."""
    p10_idx = math.ceil(forest.size / 10) - 1
    p90_idx = math.ceil(9 * forest.size / 10) - 1

    def summarize(nodes: Nodes, features: np.ndarray) -> np.ndarray:
        tree_preds = nodes.leaf_values(features)
        return np.column_stack(
            [
                tree_preds.mean(axis=1),
                tree_preds.std(axis=1),
                np.sort(tree_preds)[:, [p10_idx, p90_idx]],
            ]
        )

    output_cols = ("predicted_rul", "tree_std", "low_rul", "high_rul")
    return vectors_df.withColumn("spread", forest.apply(summarize)).selectExpr(
        *cycle_key(vectors_df),
        *[f"spread[{i}] AS {name}" for i, name in enumerate(output_cols)],
    )


def channel_contributions(vectors_df: DataFrame, model: RulModel) -> DataFrame:
    """Decompose each prediction into `base_rul` and one `contribution` per channel.

    Each change in node value along a decision path is attributed to the split feature's channel.
    """
    feature_to_channel = np.array(model.feature_set.channel_positions)

    def compute_contributions(nodes: Nodes, features: np.ndarray) -> np.ndarray:
        paths = np.stack(nodes.paths(features))
        row_idx = np.arange(len(features))[:, None]
        bin_idx = (
            row_idx * len(CHANNELS) + feature_to_channel[nodes.feature[paths[:-1]]]
        )
        deltas = np.diff(nodes.value[paths], axis=0)
        totals = np.bincount(
            bin_idx.ravel(), deltas.ravel(), len(features) * len(CHANNELS)
        )
        return totals.reshape(-1, len(CHANNELS)) / len(nodes.roots)

    return (
        vectors_df.withColumn("credits", model.forest.apply(compute_contributions))
        .selectExpr("*", "posexplode_outer(credits) AS (position, contribution)")
        .select(
            *engine_key(vectors_df),
            get_channel_name().alias("channel"),
            "time",
            "contribution",
            lit(model.forest.base_value).cast("double").alias("base_rul"),
        )
    )


def forest_size_curve(
    model: RulModel, log: DataFrame, truth_df: DataFrame
) -> DataFrame:
    """Compute MAE and RMSE on the labelled cycles using only the first 1, 2, ... trees."""
    forest = model.forest
    load_nodes = forest.node_loader()
    tree_counts = np.arange(1, forest.size + 1, dtype=np.int32)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = load_nodes()
        num_rows = 0
        abs_error_sum = np.zeros(len(tree_counts))
        sq_error_sum = np.zeros(len(tree_counts))
        for batch in batches:
            features = to_matrix(batch["features"])
            labels = batch["true_rul"].to_numpy()
            num_rows += len(labels)
            for chunk in chunk_slices(len(labels)):
                errors = (
                    nodes.leaf_values(features[chunk]).cumsum(axis=1) / tree_counts
                    - labels[chunk, None]
                )
                abs_error_sum += np.abs(errors).sum(axis=0)
                sq_error_sum += np.square(errors).sum(axis=0)
        columns = [
            tree_counts,
            np.full(len(tree_counts), num_rows),
            abs_error_sum,
            sq_error_sum,
        ]
        yield pa.record_batch(columns, ["n_trees", "n", "absolute", "squared"])

    tree_counts_df = log.sparkSession.range(1, forest.size + 1, 1, 1).selectExpr(
        "int(id) AS n_trees", "0L AS n"
    )
    return (
        _labelled_vectors(model, log, truth_df)
        .select("features", "true_rul")
        .mapInArrow(
            sum_errors, "n_trees int, n bigint, absolute double, squared double"
        )
        .unionByName(tree_counts_df, allowMissingColumns=True)
        .groupBy("n_trees")
        .agg(
            expr("sum(n) AS n"),
            expr("try_divide(sum(absolute), sum(n)) AS mae"),
            expr("sqrt(try_divide(sum(squared), sum(n))) AS rmse"),
        )
    )


def permutation_importance(
    model: RulModel, log: DataFrame, truth_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in MAE on labelled cycles when each channel's features are permuted.

    Cycles are hashed into small, randomly ordered groups, and each takes all of the channel's
    features from the preceding row. Replacement values are therefore sampled uniformly from the
    whole fleet, and one shuffle covers all channels.
    """
    load_nodes = model.forest.node_loader()
    feature_to_channel = np.array(model.feature_set.channel_positions)

    def sum_group_errors(group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        nodes = load_nodes()
        features = to_matrix(group["features"])
        labels = group["true_rul"].to_numpy()
        permuted = np.roll(features, 1, axis=0)
        base_error = 0.0
        error_increase = np.zeros(len(CHANNELS))
        for chunk in chunk_slices(len(labels)):
            predictions, deltas = _permute_channels(
                nodes, feature_to_channel, features[chunk], permuted[chunk]
            )
            abs_errors = np.abs(predictions - labels[chunk])
            base_error += abs_errors.sum()
            error_increase += (
                np.abs(predictions + deltas - labels[chunk]) - abs_errors
            ).sum(axis=1)
        return pa.table(
            {"n": [len(labels)], "base": [base_error], "increases": [error_increase]}
        )

    def build_mean_sql(column: str) -> str:
        # Decimal addition is order-independent, so reruns give identical results.
        return f"double(sum(CAST({column} AS decimal(38, 12)))) / sum(n)"

    labelled_df = with_true_rul(get_distinct_cycle_keys(log), log, truth_df).filter(
        "true_rul IS NOT NULL"
    )
    num_groups = labelled_df.count() // _PERMUTATION_GROUP_ROWS + 1
    return (
        _labelled_vectors(model, log, truth_df)
        .select(
            xxhash64(lit(seed), *cycle_key(log)).alias("lot"), "features", "true_rul"
        )
        .withColumn("swap_group", pmod("lot", num_groups).cast("int"))
        .repartitionById(get_shuffle_partitions(log.sparkSession), "swap_group")
        .groupBy("swap_group")
        .applyInArrow(
            sum_group_errors, "n bigint, base double, increases array<double>"
        )
        .selectExpr("n", "base", "posexplode(increases) AS (position, increase)")
        .groupBy(get_channel_name().alias("channel"))
        .agg(
            expr("sum(n) AS n"),
            expr(f"{build_mean_sql('base')} AS base_mae"),
            expr(f"{build_mean_sql('increase')} AS mae_increase"),
        )
    )


def _labelled_vectors(
    model: RulModel, log: DataFrame, truth_df: DataFrame
) -> DataFrame:
    return with_true_rul(model.vectors(log), log, truth_df).filter(
        "true_rul IS NOT NULL"
    )


def _permute_channels(
    nodes: Nodes,
    feature_to_channel: np.ndarray,
    features: np.ndarray,
    permuted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return baseline predictions and their change when each channel (axis 0) is taken from `permuted`.

    A tree is traversed again only for channels whose permuted values change the row's decision path.
    """
    num_rows = len(features)
    num_trees = len(nodes.roots)
    row_idx = np.arange(num_rows).repeat(num_trees)
    levels = [level.ravel() for level in nodes.paths(features)]
    tree_preds = lookup(nodes.value, levels[-1])

    is_affected = np.zeros((len(CHANNELS), len(row_idx)), dtype=bool)
    for parents, children in pairwise(levels):
        path_idx = np.flatnonzero(
            nodes.step(permuted.ravel(), row_idx * permuted.shape[1], parents)
            != children
        )
        is_affected[feature_to_channel[nodes.feature[parents[path_idx]]], path_idx] = (
            True
        )
    channel_idx, path_idx = np.divmod(np.flatnonzero(is_affected), len(row_idx))

    channel_mask = feature_to_channel == np.arange(len(CHANNELS))[:, None, None]
    variants = np.where(channel_mask, permuted, features).reshape(-1, features.shape[1])
    variant_idx = channel_idx * num_rows + row_idx[path_idx]
    tree_deltas = (
        lookup(
            nodes.value, nodes.descend(variants, variant_idx, levels[0][path_idx])[-1]
        )
        - tree_preds[path_idx]
    )
    deltas = (
        np.bincount(variant_idx, tree_deltas, len(variants)).reshape(
            len(CHANNELS), num_rows
        )
        / num_trees
    )
    return tree_preds.reshape(num_rows, num_trees).mean(axis=1), deltas
