"""Find connected components within each group without enumerating all pairs.

Each group is split into *blocks* that fit in a task. A task compares the members of one *tile*,
which holds at most two blocks, and emits only a spanning forest of the edges it finds.

1. Assign each member to two random tiles of its group. This takes linear time in the group size
   and connects nearly all of a large group of similar members.
2. In a multi-block group, every missing edge has an endpoint outside the largest component so far.
   Those members are the *probes*, and each probe block is compared with every block of the group.
3. Step 2 would take quadratic time with many probes, such as pages that share a single passage.
   Such groups are first *prefiltered* in linear time: members that cannot match anything are
   dropped, and some are marked so that every edge has a marked endpoint. If the marked set is
   smaller, it is used as the probe set instead.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetlife.llm.arrays import run_starts
from fleetlife.llm.components import EDGE_SCHEMA, connected_components
from fleetlife.operators.groups import join_group_facts
from fleetlife.session import get_shuffle_partitions
from fleetlife.sources.scratch import materialize

# Takes a tile and returns a function that tests one row against other rows, giving a match mask.
Comparison = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
# Drops members that cannot match any other member, and sets `is_marked` on the rest.
Prefilter = Callable[[DataFrame], DataFrame]

# Up to this many probe blocks, comparing directly is cheaper than prefiltering.
SMALL_GROUP_BLOCKS = 4

_TILE_KEYS = ("group", "block", "other_block")
_EDGES_PER_BATCH = 100_000


def link_within_groups(
    members: DataFrame,
    compare: Comparison,
    prefilter: Prefilter,
    known_edges: DataFrame | None = None,
) -> DataFrame:
    """Return the connected components (node, root) of `known_edges` plus all within-group edges.

    `members` is a materialized table with `group`, `node`, `load` (the fraction of a block that the
    member occupies), `blocks` (its group's block count), and any columns that `compare` and
    `prefilter` read. A node may belong to multiple groups.
    """
    block_ids = array_distinct(array(*(_block(col("blocks"), salt) for salt in (1, 2))))
    tiles = members.select("*", explode(block_ids).alias("block")).withColumns(
        {"other_block": col("block"), "root": col("node")}
    )
    edges = _forests(tiles, compare)
    components = connected_components(
        materialize(edges if known_edges is None else edges.unionByName(known_edges))
    )

    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    root = coalesce("root", "node")
    labeled = materialize(
        multi_block_members.join(components, "node", "left").withColumn("root", root)
    )
    marked = labeled.withColumn("is_marked", lit(True))
    unresolved_groups = _find_unresolved_groups(marked)
    if not unresolved_groups.filter(col("probe_blocks") > SMALL_GROUP_BLOCKS).isEmpty():
        marked = materialize(prefilter(labeled))
        unresolved_groups = _find_unresolved_groups(marked)
    new_edges = materialize(
        _forests(_build_probe_tiles(marked, unresolved_groups), compare)
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges))
    )


def _block(blocks: Column, salt: int) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), blocks)


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups that may still be missing edges, with their probe strategy and block counts."""
    components = members.groupBy("group", "root").agg(
        F.sum("load").alias("load"), expr("sum(if(is_marked, load, 0)) AS marked")
    )
    load_outside_main = F.sum("load") - F.max("load")
    marked_load = F.sum("marked")
    probe_load = least(load_outside_main, marked_load)
    return materialize(
        components.groupBy("group")
        .agg(
            F.max(struct("load", "root"))["root"].alias("main_root"),
            (marked_load < load_outside_main).alias("by_mark"),
            ceil(probe_load).alias("probe_blocks"),
            ceil(F.sum("load") - probe_load).alias("other_blocks"),
        )
        .filter("probe_blocks > 0")
    )


def _build_probe_tiles(members: DataFrame, unresolved_groups: DataFrame) -> DataFrame:
    """Build tiles that pair each probe block with every later block. Probe blocks are numbered first."""
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    is_probe = expr("if(by_mark, is_marked, root != main_root)")
    block_id = when(is_probe, _block(probe_blocks, 3)).otherwise(
        probe_blocks + _block(other_blocks, 3)
    )
    paired_blocks = sequence(
        lit(0), when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    )
    return (
        join_group_facts(members, unresolved_groups, ["group"], spread=["node"])
        .withColumn("partner", explode(paired_blocks))
        .withColumns(
            {
                "block": least(block_id, "partner"),
                "other_block": greatest(block_id, "partner"),
            }
        )
        .filter("block < other_block")
        .select(*members.columns, "block", "other_block")
    )


def _forests(tiles: DataFrame, compare: Comparison) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for tile in _rebatch_by_tile(batches):
            edges.update(_spanning_edges(tile["root"].to_numpy(), compare(tile)))
            if len(edges) > _EDGES_PER_BATCH:
                yield _edges_to_batch(edges)
                edges.clear()
        yield _edges_to_batch(edges)

    partitioned = tiles.drop("blocks", "load").repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "node").mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _edges_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes.copy(), "root": roots.copy()})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per tile. Most tiles are too small to justify a JVM call each."""
    current_key, slices = None, []
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in _TILE_KEYS]
        for start, end in pairwise([*run_starts(*key_columns), len(batch)]):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield _concat_batches(slices)
                slices = []
            current_key = key
            slices.append(batch.slice(start, end - start))
    if slices:
        yield _concat_batches(slices)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _spanning_edges(
    roots: np.ndarray, match_rows: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple]:
    """Yield edges that merge a tile's components, without comparing rows that are already connected."""
    unvisited = np.arange(len(roots))
    while len(unvisited) > 1:
        root = roots[unvisited[0]]
        is_connected = roots[unvisited] == root
        frontier = unvisited[is_connected].tolist()
        unvisited = unvisited[~is_connected]
        while frontier and len(unvisited):
            is_connected = match_rows(frontier.pop(), unvisited)
            if is_connected.any():
                new_roots = roots[unvisited[is_connected]]
                yield from ((other_root, root) for other_root in set(new_roots))
                if not is_connected.all():
                    is_connected = np.isin(roots[unvisited], new_roots)
                frontier += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
