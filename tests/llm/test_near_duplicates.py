"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm import components, linking, minhash, near_duplicates
from fleetlife.llm.minhash import MinHashSettings
from fleetlife.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetlife.sources.scratch import create_literal_table
from tests.llm.corpora import make_documents, generate_words


def extract_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_duplicates(rows, width):
    shingles = {doc_id: extract_shingles(text, width) for doc_id, text in rows}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b])
        > 0
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    cluster_words, template, chain_words, passage = (
        generate_words(rng, size) for size in (100, 34, 400, 60)
    )
    texts = [replace_random_words(cluster_words, rng.randint(0, 4)) for _ in range(120)]
    # Template pairs fall just below the Jaccard threshold; the two passage prefixes just meet it.
    texts += [template + [f"field{i}"] * 4 for i in range(40)]
    texts += [passage[:44], passage[:54]]
    # Sliding windows form a transitive chain whose endpoints share no shingles.
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [passage + generate_words(rng, 25) for _ in range(40)]
    texts += [generate_words(rng, rng.randint(0, 7)) for _ in range(40)] + [
        ["Same", "text"]
    ] * 150
    doc_ids = rng.sample(range(-1000, 1000), len(texts))
    return [
        (doc_id, rng.choice(" \n\t").join(text))
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]


def test_groups_match_brute_force(spark, rows):
    assert sorted(
        near_duplicate_groups(make_documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows, 5)


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_groups_exceeding_block_size_match_brute_force(
    spark, rows, monkeypatch, either_join
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    groups_df = near_duplicate_groups(
        make_documents(spark, rows), MinHashSettings(shingle_words=4)
    )
    assert sorted(groups_df.collect()) == brute_force_near_duplicates(rows, 4)


def test_avoids_pairwise_comparison_of_documents_sharing_a_passage(
    spark, generator, monkeypatch
):
    passage = generate_words(generator, 84)
    # Pages with 20 extra words just meet the threshold against the passage, but never against each other.
    pages = [
        passage + [f"own{doc_id}.{i}" for i in range(20 + doc_id % 2)]
        for doc_id in range(600)
    ]
    rows = [(doc_id, " ".join(page)) for doc_id, page in enumerate([*pages, passage])]

    captured_tiles = []
    original_forests = linking._forests
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(
        linking,
        "_forests",
        lambda tiles, test: captured_tiles.append(tiles)
        or original_forests(tiles, test),
    )
    assert sorted(
        near_duplicate_groups(make_documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows, 5)
    random_pass_count, probe_pass_count = (
        tiles.count() for tiles in captured_tiles[:2]
    )
    assert probe_pass_count < random_pass_count


def test_finds_connected_components_across_tasks(spark, generator, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    nodes = generator.sample(range(-500, 500), 200)
    edges = list(zip(nodes[:20], nodes[1:21], strict=True)) + [
        (nodes[30], leaf) for leaf in nodes[30:100]
    ]
    edges += [tuple(generator.choices(nodes[100:], k=2)) for _ in range(50)]
    components_df = components.connected_components(
        create_literal_table(spark, edges, components.EDGE_SCHEMA)
    )
    expected = find_connected_components(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("aAéÉ \n\x0b\x00\u00a0", max_size=30), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    actual = [set(hashes) for hashes in minhash.shingle_sets(pa.array(texts), width)]
    expected = [extract_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_half_band_key_collision_rate_matches_theory():
    defaults = MinHashSettings()
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(2000, 100), dtype=np.uint64
    )
    collisions = minhash.half_band_keys(
        list(hashes[:, :90]), defaults
    ) == minhash.half_band_keys(list(hashes[:, 10:]), defaults)
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        defaults.halves * 0.8**3 * (1 - 0.8**3), rel=0.15
    )
    assert collisions.sum(axis=1).min() >= 2


def test_groups_and_deduplicates_edge_case_rows(odd_documents, odd_rows):
    groups = near_duplicate_groups(odd_documents).collect()
    expected = [
        (doc_id, len(extract_shingles(text, 5)), doc_id, True)
        for doc_id, text in odd_rows
    ]
    assert sorted(map(repr, map(tuple, groups))) == sorted(map(repr, expected))

    long_duplicate_df = odd_documents.filter("doc_id = 6").replace(6, 99, "doc_id")
    deduplicated_df = drop_near_duplicates(odd_documents.union(long_duplicate_df))
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        set(map(repr, odd_documents.collect()))
    )


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
