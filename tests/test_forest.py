"""Tests for level-wise random forest training and persistence of large forests."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from flowsentry.models import class_counts
from flowsentry.models.training_set import TrainingSet

INPUTS = np.random.default_rng(0).integers(0, 30, (2, 2_500)).astype(float)


@pytest.fixture(scope="module")
def training(spark):
    """Return a training set of 16 classes on a 2D grid, one large enough to be downsampled."""
    x, y = INPUTS
    label = (
        np.where(x + y < 24, 0, (x // 2 * 5 + y // 2 * 3) % 16).astype(int).astype(str)
    )
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y, "label": label}))
    return TrainingSet.of(df, ["x", "y"])


def test_bootstrap_weights_are_independent_poisson_draws():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    weights = np.array(
        [
            class_counts.bootstrap_weights(keys, 42, tree_index)
            for tree_index in range(4)
        ]
    )
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(weights) == pytest.approx(np.eye(4), abs=0.03)
