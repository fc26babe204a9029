"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `docs` is the previous stage's output and
`sf_dir` is the directory of corpus tables. All stages except the last preserve the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fleetlife.llm.mixing import mix_sources
from fleetlife.llm.near_duplicates import drop_near_duplicates
from fleetlife.llm.packing import pack_documents
from fleetlife.llm.queries import TOKENIZER_FILE, read_corpus_table, read_labels
from fleetlife.llm.secret_scan import redact_secrets
from fleetlife.llm.tokens import Vocabulary
from fleetlife.llm.toxicity import drop_toxic, fit_toxicity
from fleetlife.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null and empty texts are kept. If no document is labelled toxic, nothing is dropped.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir, "toxic")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Texts without words and rows with a null id are not clustered. Repeated rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` to match. Rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Upsampled copies of a document keep its id.
    """
    return mix_sources(docs, temperature=2.0, copy_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each chunk's ids and position.

    A null or empty text produces a chunk containing only the end token.
    """
    vocabulary = Vocabulary.from_file(TOKENIZER_FILE, end_id=0)
    return pack_documents(docs, vocabulary).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final output, which is empty for empty input.

    Each stage is written to `<output_dir>/<name>` and read back for the next. Its intermediate
    tables are deleted as soon as the write finishes. Without `output_dir`, stage outputs go to a
    scratch directory that is kept for the lifetime of the application.
    """
    base_dir = output_dir or scratch.new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch.scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs
