"""Optimized training passes over many rows still produce exact sums."""

from unittest.mock import Mock

import numpy as np
import pytest

from flowsentry.models import boosting, class_counts, histograms
from flowsentry.models.batches import decompress_array
from flowsentry.models.binned_blocks import Block, uniform
from flowsentry.models.boosting import BoostedTrees
from flowsentry.models.trees import Tree, softmax

CLASSES, FEATURES, ROWS = 3, 4, 5_000


def make_random_block(true_class_margin):
    """Build a random block. A higher margin gives a better fit and fewer nonzero gradients."""
    rng = np.random.default_rng(0)
    class_index = rng.integers(0, CLASSES, ROWS, np.int32)
    margins = rng.normal(0, 1, (CLASSES, ROWS)).astype(np.float32)
    margins[class_index, np.arange(ROWS)] += true_class_margin
    duplicate_counts = rng.choice([1, 2, 10**6], ROWS, p=[0.9, 0.09, 0.01])
    keys = rng.integers(-(2**63), 2**63, ROWS)
    return Block(
        class_index,
        duplicate_counts,
        keys,
        rng.integers(0, 64, (FEATURES, ROWS), "u1"),
        margins,
    )


def make_random_partial_tree(
    class_index, boost_round, depth, thresholds=(1, 2, 32, 63)
):
    rng = np.random.default_rng([class_index, boost_round])
    builder = boosting._TreeBuilder(class_index, boost_round)
    for _ in range(depth):
        splits = [
            (rng.integers(FEATURES), rng.choice(thresholds)) for _ in builder.open_nodes
        ]
        builder.grow(
            [histograms.Split(*split, 9, rng.choice([1, 9, 9])) for split in splits], 1
        )
    return builder.shape(), builder.open_nodes


def make_random_scan():
    completed_trees = [
        make_random_partial_tree(index, 1, 3 * index)[0] for index in range(CLASSES - 1)
    ]
    completed_trees.append(make_random_partial_tree(CLASSES - 1, 1, 5, [32])[0])
    partial_trees = [
        make_random_partial_tree(index, n + 2, n % 5)
        for n in range(10)
        for index in range(CLASSES)
    ]
    return histograms.Scan(
        BoostedTrees(), 10, FEATURES, [], completed_trees, partial_trees
    )


def compute_reference_sums(scan, block):
    probabilities = softmax(block.margins)
    seed = scan.settings.seed
    gradients = probabilities - (np.arange(CLASSES)[:, None] == block.class_index)
    dither = uniform(block.keys, seed, 2, scan.number)

    def compute_weighted_terms(tree, scale):
        sample_counts = np.floor(
            0.8 * block.copies + uniform(block.keys, seed, 1, tree.boost_round)
        )
        weight = sample_counts.astype(np.float32) * scale
        class_prob = probabilities[tree.first_class]
        return (
            gradients[tree.first_class] * weight,
            class_prob * (1 - class_prob) * weight,
        )

    for tree, open_nodes in scan.growing:
        gradient, variance = compute_weighted_terms(tree, 16)
        terms = [
            np.sign(gradient) * np.trunc(abs(gradient) + dither),
            2 * np.trunc(variance + dither),
        ]
        sums = np.zeros((FEATURES, len(tree.feature), 64, 2))
        for node_histograms, bins in zip(sums, block.bins):
            np.add.at(
                node_histograms, (tree.leaves(block.bins), bins), np.transpose(terms)
            )
        yield sums[:, open_nodes]
    for tree in scan.grown:
        gradient, variance = compute_weighted_terms(tree, 2**20)
        sums = np.zeros((len(tree.feature), 3))
        np.add.at(
            sums,
            tree.leaves(block.bins),
            np.rint([gradient, 2 * variance, block.copies]).T,
        )
        yield sums


@pytest.mark.parametrize("busy_node_rows", [1, ROWS + 1])
@pytest.mark.parametrize("certainty", [0, 7, 60])
def test_scan_gradient_sums_match_brute_force(certainty, busy_node_rows, monkeypatch):
    monkeypatch.setattr(histograms, "_BUSY_NODE_ROWS", busy_node_rows)
    scan = make_random_scan()
    block = make_random_block(certainty)
    (actual,) = scan.sum_gradients([block.to_batch()] * 2)
    for sums, expected in zip(
        actual["sums"].to_pylist(), compute_reference_sums(scan, block), strict=True
    ):
        assert np.array_equal(decompress_array(sums, expected.shape), 2 * expected)


def test_poorly_fitted_rows_are_preprocessed_once_for_all_classes(monkeypatch):
    bin_answers_spy = Mock(wraps=histograms.bin_answers)
    uniform_spy = Mock(wraps=uniform)
    monkeypatch.setattr(histograms, "bin_answers", bin_answers_spy)
    monkeypatch.setattr(histograms, "uniform", uniform_spy)
    list(make_random_scan().sum_gradients([make_random_block(0).to_batch()]))
    seeds = [call.args[1:] for call in uniform_spy.call_args_list]
    assert bin_answers_spy.call_count == 1
    assert len(seeds) == len(set(seeds))


@pytest.mark.parametrize("depth", [0, 1, 6, 16])
def test_binned_routing_matches_generic_tree_traversal(depth):
    tree, _ = make_random_partial_tree(0, 1, depth, [1, 100, 128, 255])
    bins = np.random.default_rng(0).integers(0, 256, (FEATURES, 60_000), np.uint8)
    for row_indices in (np.arange(0), np.arange(1, 60_000, 2)):
        assert np.array_equal(
            class_counts.route_to_nodes(tree, bins, row_indices),
            tree.walk(bins, row_indices),
        )


def test_forest_class_counts_avoid_generic_tree_traversal(monkeypatch):
    block, (tree, open_nodes) = make_random_block(0), make_random_partial_tree(
        0, 1, 4, [32]
    )
    weights = class_counts.bootstrap_weights(block.keys, 42, 0) * block.copies
    expected = weights[np.isin(tree.leaves(block.bins), open_nodes)].sum()
    partial_tree = class_counts.GrowingTree(
        tree, np.array(open_nodes), np.zeros((len(open_nodes), 1), int)
    )
    level_pass = class_counts.LevelPass(
        42, 64, np.ones(CLASSES), {0: partial_tree}, len(open_nodes)
    )
    monkeypatch.delattr(Tree, "walk")
    (result,) = next(level_pass.count_classes([block.to_batch()])).to_pylist()
    assert (
        decompress_array(result["counts"], (len(result["pairs"]) // 8, 64)).sum()
        == expected
        > 0
    )
