"""Mean vector and covariance matrix of an array column, in one numerically stable pass."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from fleetlife.functions.arrow import to_matrix

# Partial aggregates are merged into at most this many rows before being collected to the driver.
_MERGE_GROUPS = 256
_PARTIAL_SCHEMA = "n bigint, mean array<double>, scatter array<double>"


class Scatter(NamedTuple):
    """Count, mean and scatter matrix. The scatter entries for a constant column are exactly 0."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix (divisor n)."""
        return self.scatter / max(self.n, 1)


def scatter_matrix(df: DataFrame, vector_sql: str, dim: int) -> Scatter:
    """Compute the count, mean and scatter matrix of `vector_sql`, an array of `dim` non-null doubles."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            _scatter_from_matrix(to_matrix(batch[0]))
            for batch in batches
            if batch.num_rows
        )
        yield from _to_arrow(_merge(partials, dim)).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        return _to_arrow(_merge(_from_arrow(partials), dim))

    merged = (
        df.selectExpr(f"{vector_sql} AS vector")
        .mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
        .groupBy(pmod(F.hash("mean"), _MERGE_GROUPS))
        .applyInArrow(merge_partials, _PARTIAL_SCHEMA)
    )
    return _merge(_from_arrow(merged.toArrow()), dim)


def _scatter_from_matrix(matrix: np.ndarray) -> Scatter:
    mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
    deviations = matrix - mean
    return Scatter(len(matrix), mean, deviations.T @ deviations)


def _merge(partials: Iterable[Scatter], dim: int) -> Scatter:
    """Merge partial aggregates using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = 0
    mean = np.zeros(dim)
    scatter = np.zeros((dim, dim))
    for partial in partials:
        if partial.n:
            delta = partial.mean - mean
            weight = partial.n / (n + partial.n)
            scatter = scatter + partial.scatter + np.outer(delta, delta) * (n * weight)
            n, mean = n + partial.n, mean + delta * weight
    return Scatter(n, mean, scatter)


def _to_arrow(stats: Scatter) -> pa.Table:
    return pa.table(
        {"n": [stats.n], "mean": [stats.mean], "scatter": [stats.scatter.ravel()]}
    )


def _from_arrow(table: pa.Table) -> Iterator[Scatter]:
    columns = (
        table["n"].to_pylist(),
        to_matrix(table["mean"]),
        to_matrix(table["scatter"]),
    )
    for n, mean, scatter in zip(*columns, strict=True):
        yield Scatter(n, mean, scatter.reshape(len(mean), len(mean)))
