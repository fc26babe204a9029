"""Find groups of near-duplicate documents using MinHash LSH with tensored banding.

1. Sketch every document in a single pass. Documents with identical shingle sets are linked
   immediately, and only one representative continues to the next step.
2. Search all tables whose keys start with the same half-band key together, so each sketch is
   shuffled once per half-band rather than once per table. Half-band keys unique to one document are
   dropped first. Documents that share a table key and pass the bitmap filter are *candidates*.
3. Cluster the connected candidates, fetch only their texts, and verify the matches within each
   cluster against the full shingle sets.

No step enumerates all pairs in a bucket or cluster, or requires one to fit in a task: see `linking`.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from fleetlife.functions.arrow import to_lists, to_matrix
from fleetlife.llm import minhash, text
from fleetlife.llm.arrays import sizes_to_offsets
from fleetlife.llm.linking import link_within_groups
from fleetlife.llm.minhash import MinHashSettings
from fleetlife.operators.groups import join_facts, join_group_facts
from fleetlife.sources.scratch import materialize

# Block size in documents and bytes. A task holds at most two blocks.
BLOCK_DOCUMENTS = 4096
BLOCK_BYTES = 8 << 20

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, halves array<long>, bitmap binary"


def near_duplicate_groups(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` flags that document.
    Rows with a null id, a null text or a text with no words never match and are always kept.
    Rows that share an id count as one document, which can match through any of its texts.
    """
    sketches, components = _find_duplicate_components(documents, settings)
    component_id = coalesce("root", "doc_id")
    return join_facts(sketches, components, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Drop near duplicates, preserving all columns. Rows with the same id and text are deduplicated."""
    sketches, components = _find_duplicate_components(documents, settings)
    duplicate_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    duplicate_info = materialize(components.join(duplicate_ids, "doc_id", "full"))

    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    canonical_rows = join_facts(rows, duplicate_info, ["doc_id"], "left").filter(
        "root IS NULL"
    )
    deduplicated = canonical_rows.filter("count IS NULL").select("row")
    if not duplicate_info.filter("count > 1").isEmpty():
        by_text = canonical_rows.filter("count > 1").groupBy(
            "doc_id", sha2("row.text", 256)
        )
        deduplicated = deduplicated.union(
            by_text.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _find_duplicate_components(
    documents: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and a mapping from each non-root `doc_id` to its component `root`."""
    texts = text.select_id_and_text(documents)
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, settings), _SKETCH_SCHEMA)
    )

    valid_sketches = sketches.filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    ).withColumnRenamed("doc_id", "node")
    distinct_sketches = materialize(
        valid_sketches.groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_shingles", "halves", "bitmap")),
        )
        .withColumn("serial", monotonically_increasing_id())
    )
    representatives = distinct_sketches.filter("copies > 1").select(
        "fingerprint", col("node").alias("root")
    )
    exact_edges = join_group_facts(
        valid_sketches, representatives, ["fingerprint"], spread=["node"]
    ).select("node", "root")

    texts = texts.withColumnRenamed("doc_id", "node")
    prefilter = partial(_prefilter_members, texts, settings)
    clusters = link_within_groups(
        _assign_lsh_buckets(distinct_sketches, settings),
        partial(_make_candidate_comparator, settings),
        prefilter,
    )
    members = _cluster_texts(texts, clusters)
    components = link_within_groups(
        members, partial(_make_exact_comparator, settings), prefilter, exact_edges
    )
    return sketches, components.withColumnRenamed("node", "doc_id")


def _compute_sketches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text.slice_batches(batches):
        sets = minhash.shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [sha256(shingles).digest()[:16] for shingles in sets],
                "halves": to_lists(minhash.half_band_keys(sets, settings)),
                "bitmap": [minhash.parity_bitmap(shingles) for shingles in sets],
            }
        )


def _assign_lsh_buckets(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one row per sketch and shared half-band key, with the table keys that start with it."""
    # No table key starts with the last half-band key.
    prefix_keys = posexplode(F.slice("halves", 1, settings.halves - 1)).alias(
        "place", "group"
    )
    buckets = materialize(
        sketches.select("serial", prefix_keys)
        .groupBy("group", "place")
        .agg(count("*").alias("size"), F.min("serial").alias("serial"))
    )
    # A singleton bucket identifies its only member, so build a bitmask of singleton positions per
    # sketch. This avoids shuffling the exploded rows a second time to join them to their buckets.
    singleton_masks = (
        buckets.filter("size = 1")
        .groupBy("serial")
        .agg(expr("bit_or(shiftleft(1L, place)) AS alone"))
    )
    collisions = sketches.join(singleton_masks, "serial", "left").select(
        "*", prefix_keys
    )
    collisions = collisions.filter("getbit(zeroifnull(alone), place) = 0")

    large_buckets = buckets.filter(col("size") > BLOCK_DOCUMENTS).select(
        "group", "size"
    )
    members = join_group_facts(
        collisions, large_buckets, ["group"], spread=["serial"], how="left"
    ).withColumn("blocks", ceil(coalesce("size", lit(1)) / BLOCK_DOCUMENTS))
    suffix_keys = F.slice("halves", col("place") + 2, settings.halves)
    table_keys = transform(
        suffix_keys, lambda suffix_key: F.hash("group", suffix_key)
    ).alias("table_keys")
    load = lit(1 / BLOCK_DOCUMENTS).alias("load")
    return materialize(
        members.select(
            "group", "node", load, "blocks", "n_shingles", "bitmap", table_keys
        )
    )


def _make_candidate_comparator(settings: MinHashSettings, tile: pa.RecordBatch):
    table_keys = to_matrix(tile["table_keys"])
    sizes = tile["n_shingles"].to_numpy()
    bitmaps = minhash.bitmap_matrix(tile["bitmap"].to_pylist())

    def match_rows(row: int, other_rows: np.ndarray) -> np.ndarray:
        is_match = (table_keys[other_rows] == table_keys[row]).any(axis=1)
        other_rows = other_rows[is_match]
        min_diff_sizes = minhash.symmetric_difference_lower_bound(
            bitmaps, sizes, row, other_rows
        )
        is_match[is_match] = settings.reached(
            min_diff_sizes, sizes[row] + sizes[other_rows]
        )
        return is_match

    return match_rows


def _cluster_texts(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Fetch the text of every member of each candidate cluster."""
    roots = clusters.select(col("root").alias("node"), "root").distinct()
    membership = clusters.unionByName(roots).withColumnRenamed("root", "group")
    load = greatest(lit(1 / BLOCK_DOCUMENTS), octet_length("text") / BLOCK_BYTES)
    members = materialize(
        join_facts(texts, membership, ["node"]).distinct().withColumn("load", load)
    )
    block_counts = members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    return join_group_facts(members, block_counts, ["group"], spread=["node"])


def _prefilter_members(
    texts: DataFrame, settings: MinHashSettings, members: DataFrame
) -> DataFrame:
    """Filter and mark members by their *unique* shingles, those that no other member has.

    The symmetric difference of two sets includes the unique shingles of both. So a set that misses
    the threshold against itself with those shingles removed cannot match anything, and is dropped.
    In any matching pair, at least one set would meet the threshold against an otherwise identical
    set with the same number of unique shingles; such sets are marked.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            sets = minhash.shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            nodes, shingles = batch["node"].to_numpy().repeat(sizes), np.concatenate(
                sets
            ).view(np.int64)
            yield pa.record_batch(
                {"node": nodes, "size": sizes.repeat(sizes), "shingle": shingles}
            )

    member_texts = materialize(
        join_facts(texts, members.select("node").distinct(), ["node"]).distinct()
    )
    # Ids with multiple texts bypass the filter, so they are always retained and marked.
    single_text_nodes = (
        member_texts.groupBy("node").count().filter("count = 1").select("node")
    )
    unique_shingle_counts = (
        member_texts.mapInArrow(explode_shingles, "node long, size long, shingle long")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"), F.min("size").alias("size"))
        .join(single_text_nodes, "node")
    )
    num_unique = zeroifnull("own")
    size = zeroifnull("size")
    return (
        members.join(unique_shingle_counts, "node", "left")
        .filter(settings.reached(num_unique, 2 * size - num_unique))
        .select(
            *members.columns,
            settings.reached(2 * num_unique, 2 * size).alias("is_marked"),
        )
    )


def _make_exact_comparator(settings: MinHashSettings, tile: pa.RecordBatch):
    batches = text.slice_batches([tile])
    sets = [
        shingles
        for batch in batches
        for shingles in minhash.shingle_sets(batch["text"], settings.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = minhash.bitmap_matrix(
        [minhash.parity_bitmap(shingles) for shingles in sets]
    )

    def match_rows(row: int, other_rows: np.ndarray) -> np.ndarray:
        total_sizes = sizes[row] + sizes[other_rows]
        is_match = settings.reached(
            minhash.symmetric_difference_lower_bound(bitmaps, sizes, row, other_rows),
            total_sizes,
        ) & (total_sizes > 0)
        if is_match.any():
            row_shingles, other_rows, total_sizes = (
                sets[row],
                other_rows[is_match],
                total_sizes[is_match],
            )
            other_shingles = np.concatenate(
                [sets[other_row] for other_row in other_rows]
            )
            is_shared = (
                row_shingles[
                    np.searchsorted(row_shingles, other_shingles).clip(
                        max=len(row_shingles) - 1
                    )
                ]
                == other_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
            )
            is_match[is_match] = settings.reached(
                total_sizes - 2 * intersection_sizes, total_sizes
            )
        return is_match

    return match_rows
