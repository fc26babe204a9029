"""Recurrent RUL model trained directly on sequences of recent cycles instead of window features.

Training is data-parallel, using model averaging (Zinkevich et al., 2010). Spark partitions the blocks
of all engine histories into shards. In each epoch, every shard trains on all of its cycles starting
from the current weights, and Spark averages the results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, pmod, when, xxhash64

from fleetlife.functions.arrow import to_matrix
from fleetlife.functions.blocks import block_id
from fleetlife.models import store
from fleetlife.models.recurrent_cell import Network
from fleetlife.operators.cycles import get_distinct_cycle_keys, has_cycle_key
from fleetlife.operators.history import BLOCK, LANE, partition_with_overlap
from fleetlife.operators.labels import with_rul
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import CHANNELS, SEED, cycle_key, engine_key
from fleetlife.session import get_shuffle_partitions, run_concurrently
from fleetlife.sources.scratch import create_literal_table

# Clip z-scores so that one outlier cannot overwhelm the hidden state. Missing values are imputed as 0.
_CLIP = 6
_SHARD_ROWS = 4000
_SCORING_BATCH = 256
_NETWORK_ARTIFACT = "saved_network.parquet"
_NETWORK_SCHEMA = (
    "length int, hidden int, rul_mean double, rul_scale double, weights array<double>"
)


@dataclass(frozen=True)
class SequenceSettings:
    """Training hyperparameters. `length` is the maximum sequence length in cycles.

    The schedule is independent of dataset size: each of the `epochs` visits every cycle exactly once, in
    `steps_per_epoch` sequential updates. More data increases the batch size, not the number of steps.
    """

    length: int = 30
    hidden: int = 12
    epochs: int = 6
    steps_per_epoch: int = 40
    learning_rate: float = 0.01
    seed: int = SEED


@dataclass(frozen=True)
class SequenceModel:
    """A scaler and a trained network that outputs standardized RUL."""

    scaler: Scaler
    length: int
    hidden: int
    rul_mean: float | None
    rul_scale: float
    weights: np.ndarray

    @classmethod
    def fit(cls, log: DataFrame, settings: SequenceSettings) -> "SequenceModel":
        """Train on every cycle of a run-to-failure log."""
        blocks, scaler = run_concurrently(
            log.sparkSession,
            lambda: _build_overlapping_blocks(log, settings.length),
            lambda: Scaler.fit(log),
        )
        shards = _partition_by_shard(with_rul(blocks, log), log).persist()
        try:
            mean, scale = (
                shards.where("is_own").selectExpr("avg(rul)", "stddev_pop(rul)").first()
            )
            weights = Network(len(CHANNELS), settings.hidden).initial_weights(
                settings.seed
            )
            model = cls(
                scaler, settings.length, settings.hidden, mean, scale or 1.0, weights
            )
            for epoch in range(0 if mean is None else settings.epochs):
                model = replace(
                    model, weights=_run_epoch(shards, model, epoch, settings)
                )
            return model
        finally:
            shards.unpersist()

    @property
    def network(self) -> Network:
        """The network architecture that `weights` parameterizes."""
        return Network(len(CHANNELS), self.hidden)

    def predict(self, log: DataFrame) -> DataFrame:
        """Return `predicted_rul` for every cycle, complete or not, from the sequence ending at that cycle."""
        key = cycle_key(log)
        network = self.network
        weights = self.weights
        load_shard = _make_shard_loader(self, np.float64)

        def score_shard(table: pa.Table) -> pa.Table:
            shard = load_shard(table)
            batches = np.array_split(shard.ends, len(shard.ends) // _SCORING_BATCH + 1)
            outputs = [
                network.predict(weights, *shard.sequences(end_indices))
                for end_indices in batches
            ]
            return (
                shard.rows.select(key).take(shard.ends).append_column("output", outputs)
            )

        schema = log.select(*key, lit(None).cast("double").alias("output")).schema
        rul = col("output") * self.rul_scale + lit(self.rul_mean)
        return (
            _partition_by_shard(_build_overlapping_blocks(log, self.length), log)
            .groupBy("shard")
            .applyInArrow(score_shard, schema)
            .select(*key, when(rul < 0, 0.0).otherwise(rul).alias("predicted_rul"))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the network and scaler together as the current version in `model_dir`."""
        row = (
            self.length,
            self.hidden,
            self.rul_mean,
            self.rul_scale,
            self.weights.tolist(),
        )
        artifacts = {
            store.SCALER_ARTIFACT: self.scaler.to_table(spark).coalesce(1),
            _NETWORK_ARTIFACT: create_literal_table(spark, [row], _NETWORK_SCHEMA),
        }
        store.save_artifacts(spark, model_dir, artifacts)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SequenceModel":
        """Load the latest version written by `save`."""
        folder = store.model_folder(spark, model_dir)
        *params, weights = (
            spark.read.schema(_NETWORK_SCHEMA)
            .parquet(f"{folder}/{_NETWORK_ARTIFACT}")
            .first()
        )
        return cls(store.load_scaler(spark, folder), *params, np.array(weights))


class _Shard:
    """One shard's blocks, each sorted by time. `ends` indexes the rows that are not overlap copies."""

    def __init__(
        self,
        table: pa.Table,
        length: int,
        means: np.ndarray,
        scales: np.ndarray,
        dtype: type,
    ):
        block_key = [
            name for name in ("source", "unit", BLOCK) if name in table.column_names
        ]
        self.rows = table.sort_by(
            [(name, "ascending") for name in (*block_key, "time")]
        )
        self.ends = np.flatnonzero(self.rows["is_own"].to_numpy())
        self._earlier_rows = (
            self.rows.select(block_key)
            .to_pandas()
            .groupby(block_key)
            .cumcount()
            .to_numpy()
        )
        self._rows_back = np.arange(length)[::-1, None]
        z_scores = (to_matrix(self.rows["readings"]) - means) / scales
        self._inputs = (
            np.nan_to_num(z_scores, posinf=0, neginf=0)
            .clip(-_CLIP, _CLIP)
            .astype(dtype)
        )

    def sequences(self, end_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input sequences ending at `end_indices` and a mask of their valid time steps."""
        mask = self._rows_back <= self._earlier_rows[end_indices]
        return self._inputs[end_indices - self._rows_back * mask], mask.astype(
            self._inputs.dtype
        )


def _make_shard_loader(
    model: SequenceModel, dtype: type
) -> Callable[[pa.Table], _Shard]:
    """Return a function that converts a task's rows to model inputs."""
    means, scales = np.array(
        [(stats.mean, stats.scale) for stats in model.scaler.channels], float
    ).T
    return partial(_Shard, length=model.length, means=means, scales=scales, dtype=dtype)


def _build_overlapping_blocks(log: DataFrame, length: int) -> DataFrame:
    """Split the log into overlapping blocks. Sequences are only built from them inside tasks."""
    blocks = partition_with_overlap(
        log.where(has_cycle_key()), engine_key(log), length - 1
    )
    return blocks.select(
        *cycle_key(log),
        LANE,
        BLOCK,
        (col(BLOCK) == block_id()).alias("is_own"),
        array(*CHANNELS).alias("readings"),
    )


def _partition_by_shard(blocks: DataFrame, log: DataFrame) -> DataFrame:
    """Hash each block to a `shard` and repartition by it, keeping blocks intact."""
    num_shards = get_distinct_cycle_keys(log).count() // _SHARD_ROWS + 1
    shard_id = pmod(xxhash64(*engine_key(log), BLOCK), num_shards).cast("int")
    return blocks.withColumn("shard", shard_id).repartitionById(
        get_shuffle_partitions(log.sparkSession), "shard"
    )


def _run_epoch(
    shards: DataFrame, model: SequenceModel, epoch: int, settings: SequenceSettings
) -> np.ndarray:
    """Run Adam on each shard from the current weights and average the results, weighted by cycle count."""
    lr = settings.learning_rate * (1 - epoch / settings.epochs)
    network = model.network
    weights = model.weights
    load_shard = _make_shard_loader(model, np.float32)

    def train_shard(table: pa.Table) -> pa.Table:
        shard = load_shard(table)
        targets = shard.rows["target"].to_numpy().astype(np.float32)
        rng = np.random.default_rng([settings.seed, epoch, table["shard"][0].as_py()])
        batches = np.array_split(rng.permutation(shard.ends), settings.steps_per_epoch)
        local_weights = weights.astype(np.float32)
        moment1 = 0.0
        moment2 = 0.0
        for step, end_indices in enumerate(filter(len, batches), 1):
            gradient = network.gradient(
                local_weights, *shard.sequences(end_indices), targets[end_indices]
            )
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            local_weights -= (
                lr
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-6)
            )
        return pa.table(
            {"cycles": [len(shard.ends)], "weights": [local_weights.astype(np.float64)]}
        )

    averaged_weights = (
        shards.withColumn("target", (col("rul") - model.rul_mean) / model.rul_scale)
        .groupBy("shard")
        .applyInArrow(train_shard, "cycles bigint, weights array<double>")
        .selectExpr("cycles", "posexplode(weights) AS (position, weight)")
        .groupBy("position")
        .agg(expr("sum(cycles * weight) / sum(cycles) AS weight"))
    )
    return averaged_weights.toArrow().sort_by("position")["weight"].to_numpy()
