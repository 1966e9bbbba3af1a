"""Tests for fitting, saving and explaining tree models."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flowsentry.jobs import training
from flowsentry.models.boosting import BoostedTrees
from flowsentry.models.shapley import base_value, shapley_values
from flowsentry.models.training_set import TrainingSet
from flowsentry.models.trees import LEAF, LinkFunction, Tree, TreeEnsemble, softmax
from flowsentry.operators.scoring import explain
from flowsentry.sources.model_store import load_model
from tests import odd_tables
from tests.rows import write_tables

FEATURE_NAMES = ["x", "y", "gappy", "constant"]


def make_random_tree(rng, feature_count, max_depth):
    nodes = []

    def build_subtree(depth, cover):
        node_id = len(nodes)
        nodes.append((LEAF, 0.0, 0, 0, 0, cover))
        if depth < max_depth and (depth < 2 or rng.random() < 0.9):
            fraction = rng.uniform(0.05, 0.95)
            children = build_subtree(depth + 1, cover * fraction), build_subtree(
                depth + 1, cover * (1 - fraction)
            )
            split = rng.integers(feature_count), float(rng.integers(1, 4))
            nodes[node_id] = (*split, *children, rng.choice(children), cover)
        return node_id

    build_subtree(0, 100.0)
    return Tree(*map(np.array, zip(*nodes)), rng.normal(size=(len(nodes), 1)), 0, 1)


def compute_conditional_expectation(tree, flow, known_features, node=0):
    """Return the expected tree output given the known features, averaging other splits by cover."""
    feature = tree.feature[node]
    if feature == LEAF:
        return tree.value[node, 0]
    if feature not in known_features:
        children = (tree.yes[node], tree.no[node])
        return (
            sum(
                tree.cover[c]
                * compute_conditional_expectation(tree, flow, known_features, c)
                for c in children
            )
            / tree.cover[node]
        )
    branch = tree.yes if flow[feature] < tree.threshold[node] else tree.no
    return compute_conditional_expectation(
        tree,
        flow,
        known_features,
        (tree.missing if np.isnan(flow[feature]) else branch)[node],
    )


@pytest.mark.parametrize(
    "width, depth, flow_count", [(1, 3, 6), (4, 6, 12), (10, 11, 1)]
)
def test_shapley_values_match_brute_force(width, depth, flow_count):
    rng = np.random.default_rng(width)
    tree = make_random_tree(rng, width, depth)
    model = TreeEnsemble(
        tuple(map(str, range(width))), ("only",), (tree,), LinkFunction.SOFTMAX
    )
    inputs = rng.choice([0.0, 1.0, 2.0, 3.0, np.nan], (width, flow_count))
    subsets = [
        frozenset(s)
        for size in range(width + 1)
        for s in combinations(range(width), size)
    ]

    results = zip(
        inputs.T, shapley_values(model, 0, inputs).T, model.outputs(inputs)[0]
    )
    for flow, shap_values, output in results:
        subset_values = {
            subset: compute_conditional_expectation(tree, flow, subset)
            for subset in subsets
        }
        expected = [
            sum(
                (subset_values[subset | {feature}] - subset_values[subset])
                / math.comb(width - 1, len(subset))
                for subset in subsets
                if feature not in subset
            )
            / width
            for feature in range(width)
        ]
        assert shap_values == pytest.approx(expected, abs=1e-12)
        assert base_value(model, 0) == pytest.approx(subset_values[subsets[0]])
        assert output == subset_values[subsets[-1]]


@pytest.fixture(scope="module")
def points():
    """Return three classes separable by x and y, plus one identified only by missing ``gappy``."""
    x, y, nullable_feature = np.random.default_rng(0).uniform(-1, 1, (3, 2_000))
    label = np.select(
        [nullable_feature > 0.8, x < 0, y < 0.3], ["Bot", "BENIGN", "DDoS"], "PortScan"
    )
    columns = {
        "x": x,
        "y": y,
        "gappy": np.where(nullable_feature > 0.8, np.nan, nullable_feature),
        "constant": 1.0,
    }
    return pd.DataFrame(columns).assign(
        label=label, split=["train"] * 1_600 + ["test"] * 400
    )


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame(points)


def test_leaf_values_are_newton_steps_from_previous_round_margins(rows, points):
    learner = BoostedTrees(rounds=4, max_depth=3, subsample=1.0)
    model = training.train(rows, learner)
    train_pdf = points[points.split == "train"]
    inputs = train_pdf[FEATURE_NAMES].to_numpy().T
    margins = np.zeros((len(model.classes), len(train_pdf)))
    for tree in model.trees:
        if tree.first_class == 0:
            probabilities = softmax(margins)
        class_prob = probabilities[tree.first_class]
        leaves = tree.leaves(inputs)
        gradient = np.bincount(
            leaves, class_prob - (train_pdf.label == model.classes[tree.first_class])
        )
        hessian = np.bincount(leaves, 2 * class_prob * (1 - class_prob))
        step = -learner.learning_rate * gradient / (hessian + learner.l2_penalty)
        assert np.allclose(tree.value[leaves, 0], step[leaves], atol=1e-5)
        assert np.array_equal(tree.cover[leaves], np.bincount(leaves)[leaves])
        tree.add_to(margins, inputs)


@pytest.mark.parametrize("missing", odd_tables.MODEL_TABLES)
def test_load_model_raises_with_missing_table_name(spark, tmp_path, missing):
    remaining_tables = {
        name: table
        for name, table in odd_tables.MODEL_TABLES.items()
        if name != missing
    }
    with pytest.raises(FileNotFoundError, match=f"{missing}.parquet is missing"):
        load_model(spark, write_tables(tmp_path, remaining_tables))


def test_training_set_enforces_max_classes(rows):
    with pytest.raises(ValueError, match="more than 3 classes"):
        TrainingSet.of(rows, FEATURE_NAMES, max_classes=3)
