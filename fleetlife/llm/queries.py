"""Predefined jobs over a directory with the `documents`, `labels`, `embeddings` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from fleetlife.llm import quality, secret_scan, token_files, toxicity, warc
from fleetlife.llm.minhash import MinHashSettings
from fleetlife.llm.mixing import mix_sources
from fleetlife.llm.multiprobe import approximate_neighbours
from fleetlife.llm.near_duplicates import near_duplicate_groups
from fleetlife.llm.norm_buckets import quantize, top_inner_products
from fleetlife.llm.packing import pack_documents
from fleetlife.llm.tokens import Vocabulary
from fleetlife.sources.scratch import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
NEIGHBOURS = 20
# Vectors whose id is a multiple of this stride are used as queries.
QUERY_ID_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the `labels` table as (doc_id, label)."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out a fifth of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_predictions(
        toxicity.score_toxicity(documents, model), held_out, "offending"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), temperature=2.0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, MinHashSettings(shingle_words=4))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings, plus the spans of all findings."""
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    )
    plaintext_findings = F.filter(
        "secrets", lambda finding: size(finding.encodings) == 0
    )

    def count_findings(kind: str) -> Column:
        return size(
            F.filter(plaintext_findings, lambda finding: finding.kind == kind)
        ).cast("long")

    return scanned.select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in secret_scan.RULES),
        sha2(secret_scan.format_spans(plaintext_findings), 256).alias("base_sha256"),
        secret_scan.format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels."""
    features = quality.compute_quality_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    held_out = _in_fold(1, of=3)
    model = quality.fit_quality(
        features, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_predictions(quality.score_quality(features, model), held_out)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbours of each query vector by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(_query_vectors(embeddings), embeddings, NEIGHBOURS)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query vector's exact top inner products, with components quantized in steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_inner_products(_query_vectors(quantized), quantized, NEIGHBOURS)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return per-record metadata."""
    folder = output_dir or new_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return per-document metadata."""
    folder = output_dir or new_folder(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, folder, Vocabulary.from_file(TOKENIZER_FILE, end_id=1)
    )
    tokenized = token_files.read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_file(TOKENIZER_FILE, end_id=0)
    return pack_documents(
        documents, vocabulary, payload=crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def _query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
