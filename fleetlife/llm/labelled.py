"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from fleetlife.schema import SEED


def with_sampled_labels(
    df: DataFrame, labels_df: DataFrame, max_labels: int
) -> DataFrame:
    """Inner-join `df` to a hash-based sample of at most `max_labels` ids, adding a binary `label`.

    `labels_df` has `doc_id` and `label` columns. Rows with a null in either are ignored, and an id with
    multiple labels gets the maximum. The size limit makes the sample safe to broadcast.
    """
    sampled_labels_df = (
        labels_df.select(
            col("doc_id").cast("long"), (col("label").cast("int") > 0).alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id", lit(SEED)))
        .limit(max_labels)
    )
    return df.join(broadcast(sampled_labels_df), "doc_id")
