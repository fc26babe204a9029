"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's *sampling rate* is its target size in the mixture divided by its input size. Each of its
documents is emitted a Poisson-distributed number of times with that mean. The random draw and the
output order are derived from document hashes, so task retries and reruns produce the same mixture.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    first,
    floor,
    least,
    lit,
    log,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetlife.operators.groups import join_group_facts
from fleetlife.schema import SEED
from fleetlife.session import get_shuffle_partitions
from fleetlife.sources.scratch import materialize

# Documents with more expected copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1000
# A group of identical rows is a hot key if it holds more than this fraction of all rows. There are
# therefore fewer than 1 / HOT_ROW_FRACTION hot keys, which bounds their broadcast size.
HOT_ROW_FRACTION = 1e-4
# Counts more than this many standard deviations from the mean are less likely than any 53-bit draw.
_POISSON_TAIL_STDDEVS = 9


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`, a value in [0, 1).

    For a large mean, the summation starts several standard deviations below it, using Stirling's
    series for the first term. This avoids underflow and takes O(sqrt(mean)) steps.
    """
    margin = _POISSON_TAIL_STDDEVS * sqrt(mean)
    min_count = when(mean - margin >= 30, floor(mean - margin)).otherwise(
        lit(0).cast("long")
    )
    log_factorial = (
        (min_count + 0.5) * log(min_count)
        - min_count
        + math.log(2 * math.pi) / 2
        + 1 / (12 * min_count)
    )
    initial_pmf = exp(
        when(min_count > 0, min_count * log(mean) - log_factorial).otherwise(0.0) - mean
    )

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def update_state(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        return when(acc["total"] > probability, acc).otherwise(
            make_state(count, pmf, acc["total"] + pmf)
        )

    counts = sequence(min_count + 1, ceil(mean + margin) + _POISSON_TAIL_STDDEVS)
    return aggregate(
        counts, make_state(min_count, initial_pmf, initial_pmf), update_state
    )["count"]


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = SEED,
    copy_column: str | None = "copy",
) -> DataFrame:
    """Replicate and shuffle `documents` so that each `source` has its target share of the text.

    `weights` need not sum to one. Sources without a weight are excluded, and the weight of a source
    with no documents is redistributed among the others. By default, a source's weight is its size
    to the power 1 / `temperature`, which upsamples small sources. The expected output size is
    `epochs` times the input size. A document's size is its UTF-8 byte length plus one.

    The result has the input columns plus `copy_column`, a zero-based copy index that replaces any
    existing column of that name. Rows are shuffled both within and across partitions.

    A null source is treated as its own source, with the key None; null ids and texts are sampled
    normally. Rows with the same id, source and text share one random draw. Hot keys instead get a
    single draw at the combined rate of their rows, which preserves their target share. Empty input
    produces an empty result.
    """
    if (
        epochs < 0
        or temperature <= 0
        or not all(0 <= w < math.inf for w in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive."
        )

    source = col("source").cast("string")
    rows = documents.select(
        struct("*").alias("row"),
        # Wrap the source in an array to make the join key null-safe.
        array(source).alias("source"),
        xxhash64(lit(seed), "doc_id", source, "text").alias("identity"),
        (coalesce(octet_length("text"), lit(0)) + 1).alias("size"),
    )
    key_stats = materialize(
        rows.groupBy("source", "identity").agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
    )
    rates = _compute_sampling_rates(key_stats, weights, temperature, epochs)
    global_stats = rates.agg(
        F.sum("rows").alias("rows"), F.max("rate").alias("rate")
    ).first()
    hot_key_threshold = max(
        COPIES_PER_TASK, HOT_ROW_FRACTION * (global_stats.rows or 0)
    )
    hot_keys = [
        stats.identity
        for stats in key_stats.filter(col("rows") > hot_key_threshold).collect()
    ]

    rows_with_rates = join_group_facts(
        rows, rates.select("source", "rate"), ["source"], spread=["identity"]
    )
    is_skewed = col("identity").isin(hot_keys) | (col("rate") > COPIES_PER_TASK)
    copies = _replicate_within_partitions(rows_with_rates.filter(~is_skewed))
    if hot_keys or (global_stats.rate or 0) > COPIES_PER_TASK:
        copies = copies.unionByName(
            _replicate_across_partitions(rows_with_rates.filter(is_skewed))
        )

    row = (
        col("row").withField(f"`{copy_column}`", col("copy"))
        if copy_column
        else col("row")
    )
    return _global_shuffle(copies).select(row.alias("row")).select("row.*")


def _compute_sampling_rates(
    key_stats: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return each source's row count (`rows`) and expected number of copies per row (`rate`)."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight = when(lit(False), 0.0)
        for source_name, source_weight in weights.items():
            weight = weight.when(
                col("source")[0].eqNullSafe(source_name), float(source_weight)
            )
        weight = weight.otherwise(0.0)
    source_stats = key_stats.groupBy("source").agg(
        F.sum("rows").alias("rows"), F.sum("size").alias("size")
    )
    source_stats = materialize(source_stats.withColumn("weight", weight))
    totals = source_stats.agg(
        F.sum("size").alias("size"), F.sum("weight").alias("weight")
    ).first()
    size_per_weight = epochs * totals.size / totals.weight if totals.weight else 0.0
    return source_stats.withColumn(
        "rate", size_per_weight * col("weight") / col("size")
    )


def _replicate_within_partitions(rows_with_rates: DataFrame) -> DataFrame:
    placeholders = array_repeat(lit(True), _sample_copy_count(col("rate")).cast("int"))
    copies = rows_with_rates.select(
        "row", "identity", posexplode(placeholders).alias("copy", "made")
    )
    return copies.select("row", "identity", col("copy").cast("long"))


def _replicate_across_partitions(rows_with_rates: DataFrame) -> DataFrame:
    """Replicate rows in batches spread across partitions, shuffling each distinct row once per batch."""
    copy_counts = (
        rows_with_rates.groupBy(xxhash64("identity", to_json("row")).alias("identity"))
        .agg(first("row").alias("row"), (F.count("*") * first("rate")).alias("rate"))
        .withColumn("last", _sample_copy_count(col("rate")) - 1)
        .filter("last >= 0")
    )
    batch_starts = sequence(lit(0), "last", lit(COPIES_PER_TASK))
    batches = copy_counts.withColumn("first", explode(batch_starts))
    copy_indices = sequence(
        "first", least("last", col("first") + (COPIES_PER_TASK - 1))
    )
    partitioned = batches.repartition(
        get_shuffle_partitions(rows_with_rates.sparkSession), "identity", "first"
    )
    return partitioned.select("row", "identity", explode(copy_indices).alias("copy"))


def _global_shuffle(copies: DataFrame) -> DataFrame:
    """Sort globally on a uniform hash key. The range bounds are known, so no sampling pass is needed."""
    num_partitions = get_shuffle_partitions(copies.sparkSession)
    keyed = copies.withColumn("place", _hash_to_uniform(xxhash64("identity", "copy")))
    partitioned = keyed.repartitionById(
        num_partitions, floor(col("place") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("place", "identity", "copy")


def _sample_copy_count(mean: Column) -> Column:
    return poisson_quantile(mean, _hash_to_uniform(col("identity")))


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
