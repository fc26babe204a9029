"""Tests for the predefined corpus queries on the sample tables."""

import base64
import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetlife.llm import queries, queries_sql
from fleetlife.llm.tokens import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.test_secret_scan import find_reference_matches
from tests.llm.test_tokens import reference_encode
from tests.llm.test_vector_search import brute_force_search


@pytest.fixture(scope="module")
def tables(sample_fleet):
    sort_keys = {
        "documents": "doc_id",
        "labels": "doc_id",
        "embeddings": "vec_id",
        "pages": "page_id",
    }
    return {
        name: pd.read_parquet(f"{sample_fleet}/{name}.parquet").sort_values(
            sort_keys[name]
        )
        for name in sort_keys
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.top_products, queries_sql.TOP_PRODUCTS),
    ],
    ids=["near_duplicates", "top_products"],
)
def test_exact_queries_match_reference_sql(spark, sample_fleet, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_fleet}/{name}.parquet'"
        )
    assert_same_rows(query(spark, sample_fleet), pa.table(connection.sql(statement)))


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tables, tmp_path, query, label, fold, folds
):
    labels = tables["labels"]
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    results = []
    for name, values in (
        ("true", labels[label]),
        ("flipped", labels[label] ^ held_out),
    ):
        (tmp_path / name).mkdir()
        tables["documents"].to_parquet(tmp_path / name / "documents.parquet")
        labels.assign(**{label: values.astype(int)}).to_parquet(
            tmp_path / name / "labels.parquet"
        )
        scored_df = query(spark, str(tmp_path / name)).select(
            "doc_id", "held_out", "score", "predicted"
        )
        results.append(scored_df.toArrow())
    assert_same_rows(*results, tolerance=0)

    predictions = labels.merge(results[0].to_pandas())
    assert results[0].num_rows == len(tables["documents"])
    assert list(predictions.held_out) == list(held_out)
    assert (predictions.predicted == predictions[label])[
        predictions.held_out
    ].mean() > 0.95


def test_source_mixture(spark, sample_fleet, tables):
    mixture = queries.source_mixture(spark, sample_fleet).toPandas()
    assert (
        len(mixture.merge(tables["documents"]))
        == len(mixture)
        == pytest.approx(len(tables["documents"]), 0.1)
    )


def test_secret_spans(spark, sample_fleet, tables):
    actual = queries.secret_spans(spark, sample_fleet).orderBy("doc_id").collect()
    assert any(row.spans for row in actual)
    expected = [
        find_reference_matches(text, group=0) for text in tables["documents"].text
    ]
    for row, matches in zip(actual, expected, strict=True):
        spans = [":".join(map(str, match)) for match in matches]
        kinds = [match[0] for match in matches]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_secret_spans_start_at_assignment_key(spark, tmp_path):
    # The credentials are synthetic test data.
    text = f"😀 Token = '{'0a' * 12}' passwd=short AKIA{'X' * 16}"
    pd.DataFrame({"doc_id": [1, 2], "text": [text, None]}).to_parquet(
        tmp_path / "documents.parquet"
    )
    spans = "assign:2:35,hex:11:35,access:50:70"
    assert queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect() == [
        (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_nearest_neighbours(spark, sample_fleet, tables):
    expected = {
        row[::2]
        for row in brute_force_search(
            np.stack(tables["embeddings"].embedding).astype(float), 20
        )
    }
    actual = {
        row[::2] for row in queries.nearest_neighbours(spark, sample_fleet).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_archived_pages(spark, sample_fleet, tables):
    actual = queries.archived_pages(spark, sample_fleet).orderBy("page_id").collect()
    payloads = [html.encode() for html in tables["pages"].html]
    expected = [
        (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        for data in payloads
    ]
    assert [(row.payload_bytes, row.payload_digest) for row in actual] == expected


def test_token_stream(spark, sample_fleet, tables):
    expected = reference_encode(
        Vocabulary.from_file(queries.TOKENIZER_FILE, 1), tables["documents"].text
    )
    actual = queries.token_stream(spark, sample_fleet).orderBy("doc_id").toPandas()
    assert list(actual.ids_crc32) == list(map(checksum, expected))
    assert list(actual.start + actual.n_tokens) == list(
        np.cumsum(list(map(len, expected)))
    )


def test_packed_sequences(spark, sample_fleet, tables):
    encoded = reference_encode(
        Vocabulary.from_file(queries.TOKENIZER_FILE, 0), tables["documents"].text
    )
    actual = (
        queries.packed_sequences(spark, sample_fleet)
        .orderBy("doc_id", "piece")
        .toPandas()
    )
    pieces = [
        ids[start : start + 2048]
        for ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert list(actual.ids_crc32) == list(map(checksum, pieces))
    sequence_lengths = actual.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
