"""Tests for source mixing with Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from fleetlife.llm.mixing import mix_sources, poisson_quantile
from fleetlife.sources.scratch import create_literal_table
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def documents(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 10000 THEN 'books' END AS source"
    )
    return spark.range(14_000).selectExpr(
        "id AS doc_id", "'some text' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, draw):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > draw)
            if mean
            else 0
        )

    means = (0, 0.01, 1, 7.5, 130, 140, 800, 20_000)
    draws = (1e-6, 0.03, 0.37, 0.5, 0.93, 0.999999)
    cases = [(mean, draw) for mean in means for draw in draws]
    quantile = poisson_quantile(col("mean"), col("draw"))
    actual = (
        create_literal_table(spark, cases, "mean double, draw double")
        .select(quantile)
        .collect()
    )
    assert [row[0] for row in actual] == [reference_quantile(*case) for case in cases]


def test_poisson_resampling_matches_source_weights(documents, either_join):
    mixed = mix_sources(documents, {"web": 1, "books": 1, "absent": 5}).toPandas()
    source_counts = mixed.source.value_counts(dropna=False).to_dict()
    assert source_counts == pytest.approx({"web": 7000, "books": 7000}, 0.05)
    copies = mixed[mixed.source == "books"].groupby("doc_id")["copy"]
    assert copies.size().var() == pytest.approx(7, 0.2)
    assert (copies.nunique() == copies.max() + 1).all()


def test_temperature_upsamples_small_sources(documents):
    source_counts = dict(
        mix_sources(documents, epochs=3).groupBy("source").count().collect()
    )
    assert source_counts == pytest.approx(
        {"web": 21_000, "books": 7000, None: 14_000}, 0.05
    )


def test_shuffles_deterministically_without_python_udfs(documents):
    mixed = mix_sources(documents)
    plan = get_physical_plan(mixed)
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("- Exchange") == 1
    rows = mixed.collect()
    assert abs(np.corrcoef(range(len(rows)), [row.doc_id for row in rows])[0, 1]) < 0.05
    assert mix_sources(documents.repartition(7)).collect() == rows
    assert mix_sources(documents, seed=1).collect() != rows


def test_duplicate_rows_and_heavily_upsampled_source_do_not_skew_partitions(spark):
    df = spark.range(9001).selectExpr(
        "id div 9000 AS doc_id", "'t' AS text", "string(doc_id) AS source"
    )
    mixed = (
        mix_sources(df, {"0": 1, "1": 1})
        .select("source", spark_partition_id())
        .collect()
    )
    assert Counter(source for source, _ in mixed) == pytest.approx(
        {"0": 4500, "1": 4500}, 0.06
    )
    assert max(Counter(partition_id for _, partition_id in mixed).values()) < 0.3 * len(
        mixed
    )


def test_preserves_all_columns_for_edge_case_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents, epochs=12, copy_column=None)
    assert mixed.columns == odd_documents.columns
    assert set(map(repr, mixed.collect())) == set(map(repr, odd_documents.collect()))
    assert (
        dict(mix_sources(odd_documents, copy_column="count").dtypes)["count"]
        == "bigint"
    )
    assert (
        mix_sources(no_documents).collect()
        == mix_sources(odd_documents, {}).collect()
        == []
    )


def test_rejects_negative_weights(documents):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents, {"web": -1})
