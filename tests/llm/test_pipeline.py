"""Tests for each stage of the corpus pipeline. The insults and the credential are synthetic."""

from collections import Counter

import corpus_pipeline
from fleetlife.llm.queries import TOKENIZER_FILE
from fleetlife.llm.tokens import Vocabulary
from fleetlife.sources.scratch import create_literal_table
from tests.llm.corpora import make_documents, with_conflicting_columns
from tests.llm.test_packing import count_expected_pieces, count_actual_pieces
from tests.llm.test_toxicity import generate_labelled_texts


def write_corpus(spark, corpus_dir, rows, labels):
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return documents_df


def test_each_stage_consumes_previous_stage_output(spark, odd_rows, tmp_path):
    labelled_rows = [
        (100 + doc_id, text, label)
        for doc_id, text, label in generate_labelled_texts(3, 400)
    ]
    clean_rows = [(doc_id, text) for doc_id, text, label in labelled_rows if not label]
    longest_text = max((text for _, text in clean_rows), key=len)
    duplicates = [(900, longest_text.upper()), (901, f"{longest_text} More.")]
    secret_row = (902, "Use token=made.up now")
    rows = [*(row[:2] for row in labelled_rows), *duplicates, secret_row, *odd_rows]
    rows_with_source = [
        (*row, ["web", "web", "web", "books", None][(row[0] or 0) % 5]) for row in rows
    ]
    documents_df = write_corpus(
        spark,
        tmp_path,
        rows_with_source,
        [(doc_id, label) for doc_id, _, label in labelled_rows[:300]],
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    def read_stage_rows(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.dtypes == documents_df.dtypes
        return Counter(map(tuple, stage_df.select("doc_id", "text").collect()))

    assert read_stage_rows("toxicity") == Counter(
        [*clean_rows, *duplicates, secret_row, *odd_rows]
    )
    assert read_stage_rows("near_duplicates") == Counter(
        {*clean_rows, secret_row, *odd_rows}
    )
    assert read_stage_rows("secrets") == Counter(
        {*clean_rows, (902, "Use token=[REDACTED] now"), *odd_rows}
    )
    mixed_rows = read_stage_rows("mixing")
    assert (
        set(mixed_rows) < set(read_stage_rows("secrets"))
        and max(mixed_rows.values()) > 1
    )
    vocabulary = Vocabulary.from_file(TOKENIZER_FILE, end_id=0)
    assert count_actual_pieces(packed_df) == count_expected_pieces(
        vocabulary, mixed_rows.elements(), 2048
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
