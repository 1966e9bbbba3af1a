"""Tests for SimHash, vantage-point trees and connected components against pairwise brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from flowsentry.llm import near_duplicates, vantage_tree
from flowsentry.llm.components import EDGE_SCHEMA, connected_components
from flowsentry.session import ship_package
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(vote << bit for bit, vote in enumerate(majority))


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def find_connected_components(fingerprints, radius):
    fingerprints = np.unique(np.array(fingerprints, np.int64))
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    labels = fingerprints
    while (
        (new_labels := np.where(adjacency, labels, fingerprints.max()).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return dict(zip(fingerprints.tolist(), labels.tolist()))


def make_clustered_fingerprints():
    """Generate random fingerprints, chains of near neighbors and one dense cluster."""
    rng = random.Random(1)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(900)]
    for fingerprint in fingerprints[:60]:
        fingerprints += [
            fingerprint := flip_random_bits(fingerprint, rng.choice([3, 4, 4, 5]))
            for _ in range(12)
        ]
    fingerprints += [
        flip_random_bits(fingerprints[100], rng.randint(1, 3)) for _ in range(900)
    ]
    return sorted({to_signed_int64(fingerprint) for fingerprint in fingerprints})


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_vantage_trees_find_exactly_the_pairs_within_radius(radius):
    fingerprints = np.array(make_clustered_fingerprints()).view(np.uint64)
    actual = {
        pair
        for bounds in vantage_tree.covering_bounds(radius)
        for left, right in vantage_tree.find_close_pairs(
            fingerprints, fingerprints, bounds, leaf_size=16
        )
        for pair in zip(left.tolist(), right.tolist())
    }
    left, right = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert actual == set(zip(fingerprints[left].tolist(), fingerprints[right].tolist()))


def test_triangle_inequality_prunes_most_comparisons():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    tree = vantage_tree.build(
        fingerprints, vantage_tree.covering_bounds(4)[0], leaf_size=32
    )
    leaf_visits = vantage_tree.route_to_leaves(tree, fingerprints[:0], fingerprints)
    comparisons = sum(
        len(leaf.points) * len(queries) for leaf, _, queries in leaf_visits
    )
    assert comparisons < len(fingerprints) ** 2 / 25


@pytest.mark.parametrize("options", [{"shard_rows": 64}, {"shard_rows": 8}, {}])
def test_components_are_preserved_across_shards_and_tiles(spark, options):
    ship_package(spark)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        near_duplicates.find_near_duplicate_edges(fingerprints_df, 4, **options)
    ).rows
    expected = [
        edge
        for edge in find_connected_components(fingerprints, 4).items()
        if edge[0] != edge[1]
    ]
    assert collect_sorted_tuples(components_df, "child", "parent") == sort_rows(
        expected
    )


def test_long_chain_across_partitions_forms_one_component(spark, setting):
    ship_package(spark)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(2).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).rows
    assert collect_sorted_tuples(components_df, "child", "parent") == sort_rows(
        (node, 0) for node in range(1, 500)
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    original = generate_text(1_500, 1)
    rows = [
        (7, original),
        (3, original.upper().replace("SS", "ß")),
        (5, original.replace(" ", "\x0b \t")),
        (8, f"{original} end"),
        (10, "Two words"),
        (11, "two\nWORDS"),
        (12, "one two three four five"),
        *make_edge_case_rows(),
    ]
    fingerprints = [
        to_signed_int64(compute_reference_simhash(text)) for _, text in rows
    ]
    roots = find_connected_components(fingerprints, 4)
    doc_ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        doc_ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    expected = [
        (doc_id, fingerprint, min(doc_ids_by_root[roots[fingerprint]], default=None))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    documents_df = create_documents_df(spark, rows)
    groups_df = near_duplicates.near_duplicate_groups(documents_df)
    assert collect_sorted_tuples(groups_df, *groups_df.columns) == sort_rows(expected)
    assert (8, fingerprints[3], 5) in expected

    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (min(ids, default=None),) for ids in doc_ids_by_root.values()
    )


def test_handles_empty_input(spark):
    assert (
        near_duplicates.drop_near_duplicates(create_documents_df(spark, [])).count()
        == 0
    )
