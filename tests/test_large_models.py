"""Tests for optimizations that scale tree training and inference to many rows and nodes."""

from dataclasses import replace

import numpy as np
import pytest

from flowsentry.models import boosting, histograms
from flowsentry.models.batches import squeeze, decompress_array
from flowsentry.models.binned_blocks import Block, read_blocks
from flowsentry.models.bit_paths import bin_answers, pack_bits
from flowsentry.models.boosting import BoostedTrees
from flowsentry.models.training_set import TrainingSet
from flowsentry.models.trees import LinkFunction, Tree, TreeEnsemble
from tests.test_models import make_random_tree, compute_conditional_expectation


def make_random_model(depth):
    rng = np.random.default_rng(depth)
    trees = tuple(make_random_tree(rng, 30, depth) for _ in range(3))
    inputs = rng.choice([0.0, 1.0, 2.0, 3.0, np.nan], (30, 333))
    expected = [
        sum(compute_conditional_expectation(tree, flow, range(30)) for tree in trees)
        for flow in inputs.T
    ]
    return (
        TreeEnsemble(tuple(map(str, range(30))), ("a",), trees, LinkFunction.SOFTMAX),
        inputs,
        expected,
    )


def test_large_shallow_trees_avoid_per_row_traversal(monkeypatch):
    model, inputs, expected = make_random_model(9)
    assert max(len(tree.feature) for tree in model.trees) > 256
    monkeypatch.delattr(Tree, "leaves")
    assert model.outputs(inputs)[0].tolist() == expected


@pytest.mark.parametrize("depth", [0, 1, 8, 12, 13, 15])
def test_routes_flows_to_correct_leaves_at_any_depth(depth):
    model, inputs, expected = make_random_model(depth)
    assert model.outputs(inputs)[0].tolist() == expected
    per_tree_outputs = [
        replace(model, trees=(tree,)).outputs(inputs)[0] for tree in model.trees
    ]
    assert sum(per_tree_outputs).tolist() == expected


@pytest.mark.parametrize("bin_count", [2, 50, 256])
def test_bin_bitmasks_match_direct_comparisons(bin_count):
    bins = np.random.default_rng(0).integers(0, bin_count, (3, 700), np.uint8)
    expected = np.concatenate(
        [pack_bits(bins <= threshold) for threshold in range(bin_count)]
    )
    assert np.array_equal(bin_answers(bins, bin_count)[: len(expected)], expected)


@pytest.mark.parametrize("extreme", [0, 127, 128, -129, 2**15, 2**31, -(2**60)])
def test_array_compression_round_trips(extreme):
    values = np.array([[0, extreme, 0], [0, 0, extreme // 2]])
    assert np.array_equal(decompress_array(squeeze(values), values.shape), values)


def test_packs_all_binned_rows_into_few_blocks(spark):
    df = spark.range(40_000).selectExpr(
        "id % 31 AS x", "id % 37 AS y", "id % 29 AS z", "string(id % 31 % 2) AS label"
    )
    training_set = TrainingSet.of(df, ["x", "y", "z"])
    binned = boosting._BinnedRows(training_set, [np.arange(40) + 0.5] * 3)
    binned.checkpoint([], 64)
    blocks = list(read_blocks(binned.blocks.toArrow().to_batches()))
    binned.release()
    assert len(blocks) == spark.sparkContext.defaultParallelism
    assert sum(len(block.keys) for block in blocks) == 31 * 37 * 29
    assert sum(block.copies.sum() for block in blocks) == 40_000


def test_sharing_aggregation_across_trees_preserves_gradient_sums(monkeypatch):
    rng, row_count = np.random.default_rng(0), 3_000
    block = Block(
        rng.integers(0, 2, row_count, np.int32),
        rng.choice([1, 1, 1, 2, 10**9], row_count),
        rng.integers(-(2**63), 2**63, row_count),
        rng.integers(0, 64, (3, row_count), np.uint8),
        rng.normal(0, 2, (2, row_count)).astype(np.float32),
    )
    builders = [boosting._TreeBuilder(i % 2, i // 2) for i in range(20)]
    for i, builder in enumerate(builders):
        builder.grow([histograms.Split(i % 3, 3 * i + 1, 9, i % 5)], 1)
    partial_trees = [(builder.shape(), builder.open_nodes) for builder in builders]
    scan = histograms.Scan(BoostedTrees(), 0, 3, [], [], partial_trees)
    baseline = list(scan.sum_gradients([block.to_batch()] * 3))
    monkeypatch.setattr(histograms, "_BUSY_NODE_ROWS", 1)
    monkeypatch.setattr(histograms, "_GATHERED_ROWS", row_count)
    assert list(scan.sum_gradients([block.to_batch()] * 3)) == baseline
