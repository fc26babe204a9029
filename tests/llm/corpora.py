"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from fleetlife.sources.scratch import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "row label score node root group count size rate identity tie range payload ids id vector length".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "İ ẞ Σ 漢字 😀\x00\u00a0e\u0301",
    "x" * 50_000,
    "word " * 50_000,
]

_SYLLABLES = "ba ko ri tu me sa lo ni ve du pa zi".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words from a vocabulary of roughly 20,000."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    """Generate random sentences that are capitalized and end with a period."""
    return [
        " ".join(generate_words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(count)
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_literal_table(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns likely to break operators: conflicting names, a dotted name and a map type."""
    extra_cols = {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    return df.withColumns({**extra_cols, "tags": create_map(lit("a"), lit(1))})
