"""Fixtures for the corpus tests. The Spark session comes from the parent conftest."""

import random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


@pytest.fixture
def generator():
    return random.Random(7)


@pytest.fixture(scope="session")
def odd_rows():
    """Return rows with edge-case texts, a duplicate row, an ID with two texts, and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, "a b"),
        (20, "c d e"),
        (None, "no id"),
        (None, None),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return with_conflicting_columns(make_documents(spark, odd_rows))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])
