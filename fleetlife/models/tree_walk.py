"""Walking a batch of feature rows down all trees of a forest, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows that are walked together; their working arrays stay in the processor's cache.
_CHUNK_ROWS = 96


class Nodes(NamedTuple):
    """The nodes of all trees in flat arrays. A leaf is both of its own children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, trees: pa.Table) -> "Nodes":
        """Flatten the rows of a tree table, in the order given."""
        sizes = pc.list_value_length(trees["split_feature"]).to_numpy().astype(np.intp)
        roots = sizes.cumsum() - sizes
        feature = _flatten_column(trees, "split_feature").astype(np.intp)
        is_split = feature >= 0
        linked = np.column_stack(
            [
                _flatten_column(trees, "left_child"),
                _flatten_column(trees, "right_child"),
            ]
        )
        itself = np.arange(len(feature))[:, None]
        children = np.where(
            is_split[:, None], linked + roots.repeat(sizes)[:, None], itself
        )

        depth, level, reached = 0, roots, len(roots)
        while (level := children[level[is_split[level]]].ravel()).size:
            depth, reached = depth + 1, reached + level.size
            if reached > len(feature):
                raise ValueError(
                    "The nodes do not form trees: one of them is reached twice."
                )
        threshold = _flatten_column(trees, "split_threshold")
        value = _flatten_column(trees, "node_value")
        return cls(
            roots, feature.clip(min=0), threshold, children.ravel(), value, depth
        )

    def step(
        self, values: np.ndarray, row_starts: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """The next node of every walk, whose features begin at `row_starts` in the flat `values`."""
        tested = lookup(values, row_starts + lookup(self.feature, at))
        return lookup(self.children, at + at + (tested > lookup(self.threshold, at)))

    def descend(
        self, features: np.ndarray, rows: np.ndarray, at: np.ndarray
    ) -> list[np.ndarray]:
        """Move the given `rows` of `features` down from the nodes `at`; list every level's nodes."""
        values = features.ravel()
        row_starts = rows * features.shape[1]
        levels = [at]
        for _ in range(self.depth):
            levels.append(self.step(values, row_starts, levels[-1]))
        return levels

    def paths(self, features: np.ndarray) -> list[np.ndarray]:
        """Per level, from the roots to the leaves, the node of every row (axis 0) in every tree."""
        count, trees = len(features), len(self.roots)
        levels = self.descend(
            features, np.arange(count).repeat(trees), np.tile(self.roots, count)
        )
        return [level.reshape(count, trees) for level in levels]

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """What every tree (axis 1) predicts for every row."""
        return lookup(self.value, self.paths(features)[-1])

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The mean over all trees, for any number of rows."""
        return np.concatenate(
            [
                self.leaf_values(features[part]).mean(axis=1)
                for part in chunk_slices(len(features))
            ]
        )


def chunk_slices(rows: int) -> list[slice]:
    """Slices that cover `rows` rows in pieces of a size that is fast to walk."""
    return [
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, max(rows, 1), _CHUNK_ROWS)
    ]


def lookup(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """`values[indexes]` for indexes that are in range; the mode is only NumPy's fastest."""
    return values.take(indexes, mode="wrap")


def _flatten_column(trees: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(trees[column]).to_numpy()
