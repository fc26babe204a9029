"""A tree ensemble stored as a table with one row per tree, and its evaluation on Spark.

A row holds parallel lists with one entry per node; node 0 is the root. Traversal goes left if the
value of `split_feature` is at most `split_threshold`, and `split_feature` is -1 at a leaf. The
ensemble predicts the mean `node_value` of the leaves reached.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, raise_error, xxhash64

from fleetlife.functions.arrow import to_lists, to_matrix
from fleetlife.models.tree_walk import Nodes, chunk_slices
from fleetlife.operators.groups import join_group_facts
from fleetlife.schema import cycle_key
from fleetlife.session import get_shuffle_partitions
from fleetlife.sources.scratch import materialize

# The whole ensemble is broadcast, at 40 bytes per node.
MAX_NODES = 10_000_000

# Target rows per salt bucket in `predict_per_group`. Each bucket gets a copy of its group's forest.
_ROWS_PER_PARTITION = 50_000


class Forest:
    """A tree ensemble sorted by `tree_id` and small enough to broadcast."""

    def __init__(self, spark: SparkSession, trees: pa.Table):
        self._spark = spark
        self._trees = trees.sort_by("tree_id")

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Forest":
        """Load a stored tree table, after checking its size."""
        num_nodes = trees.selectExpr("coalesce(sum(size(split_feature)), 0)").first()[0]
        if num_nodes > MAX_NODES:
            raise ValueError(
                f"The forest has {num_nodes} nodes; at most {MAX_NODES} can be scored."
            )
        return cls(trees.sparkSession, trees.toArrow())

    def to_table(self) -> DataFrame:
        """Return the trees as a DataFrame."""
        return self._spark.createDataFrame(self._trees)

    @property
    def size(self) -> int:
        """Number of trees."""
        return self._trees.num_rows

    @property
    def features_needed(self) -> int:
        """Minimum feature vector length required by the splits."""
        return (
            int(
                pc.list_flatten(self._trees["split_feature"]).to_numpy().max(initial=-1)
            )
            + 1
        )

    @property
    def base_value(self) -> float | None:
        """Baseline prediction (the mean root value), or None for an empty forest."""
        return float(self._nodes.value[self._nodes.roots].mean()) if self.size else None

    def predict(self, features_sql: str = "features") -> Column:
        """Return the mean tree prediction for an array column. An empty forest fails on the first row."""
        if not self.size:
            return raise_error(
                lit("The forest has no trees, so it cannot score rows.")
            ).cast("double")
        return self.apply(Nodes.predict, features_sql, "double")

    def apply(
        self,
        func: Callable[[Nodes, np.ndarray], np.ndarray],
        features_sql: str = "features",
        return_type: str = "array<double>",
    ) -> Column:
        """Return a column that applies `func` to the nodes and each batch's feature matrix."""
        load_nodes = self.node_loader()

        @arrow_udf(return_type)
        def walk_forest(batch: pa.Array) -> pa.Array:
            nodes, matrix = load_nodes(), to_matrix(batch)
            result = np.concatenate(
                [func(nodes, matrix[chunk]) for chunk in chunk_slices(len(matrix))]
            )
            return pa.array(result) if result.ndim == 1 else to_lists(result)

        return walk_forest(expr(features_sql))

    def node_loader(self) -> Callable[[], Nodes]:
        """Return a function that loads the broadcast nodes inside a task."""
        broadcast_nodes = self._broadcast
        return lambda: Nodes(*broadcast_nodes.value)

    @cached_property
    def _broadcast(self):
        return self._spark.sparkContext.broadcast(tuple(self._nodes))

    @cached_property
    def _nodes(self) -> Nodes:
        return Nodes.of(self._trees)


def predict_per_group(
    vectors_df: DataFrame, trees: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace `features` with `predicted_rul` using each group's forest. Every group must have one.

    Total model size grows with the number of groups, so the forests are shuffled rather than
    broadcast. Large groups are salted, and their forest is replicated to each salt bucket.
    """
    bucket_counts_df = materialize(
        vectors_df.groupBy(*group_cols).agg(
            expr(f"count(*) div {_ROWS_PER_PARTITION} + 1 AS parts")
        )
    )
    passthrough_df = vectors_df.drop("features")
    passthrough_cols = passthrough_df.columns

    def score_bucket(bucket: pa.Table, forest: pa.Table) -> pa.Table:
        predictions = Nodes.of(forest.sort_by("tree_id")).predict(
            to_matrix(bucket["features"])
        )
        return bucket.select(passthrough_cols).append_column(
            "predicted_rul", [predictions]
        )

    def group_by_salted_key(
        df: DataFrame, salt_cols: Sequence[str], salt: Column
    ) -> GroupedData:
        salted_df = (
            join_group_facts(df, bucket_counts_df, group_cols, salt_cols)
            .withColumn("part", salt)
            .drop("parts")
        )
        return salted_df.repartition(
            get_shuffle_partitions(vectors_df.sparkSession), *group_cols, "part"
        ).groupBy(*group_cols, "part")

    key_cols = cycle_key(vectors_df)
    return (
        group_by_salted_key(vectors_df, key_cols, pmod(xxhash64(*key_cols), "parts"))
        .cogroup(
            group_by_salted_key(
                trees, ["tree_id"], expr("explode(sequence(0, parts - 1))")
            )
        )
        .applyInArrow(
            score_bucket,
            passthrough_df.withColumn("predicted_rul", lit(None).cast("double")).schema,
        )
    )
