"""Tests for computing feature bin boundaries from a log-scale histogram."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa

from flowsentry.models.training_set import TrainingSet, count_on_grid


def test_tasks_aggregate_values_to_one_row_per_bucket():
    inputs = np.random.default_rng(0).uniform(1, 2, (50_000, 2))
    histograms = list(count_on_grid(2, [pa.record_batch({"inputs": inputs.tolist()})]))
    assert [len(batch) for batch in histograms] == [1024, 1024]
    assert [sum(batch["rows"].to_pylist()) for batch in histograms] == [50_000, 50_000]


def test_cut_points_match_reference_implementation(spark):
    edge_cases = [0.0, -0.0, 5e-324, 1.0, -1.0, 8.0, math.inf, -math.inf, math.nan] * 40
    values = [*edge_cases, *np.random.default_rng(0).normal(1, 2, 3_000)]
    df = spark.createDataFrame(pd.DataFrame({"x": values, "label": "Bot"}))
    training_set = TrainingSet.of(df, ["x"])
    values_by_bucket = defaultdict(list)
    for value in sorted(row.inputs[0] for row in training_set.rows.collect()):
        bucket_id = math.floor((math.log2(abs(value)) + 1075) * 1024) if value else 0
        values_by_bucket[math.copysign(bucket_id, value)].append(value)

    expected = {}
    cumulative_count = 0
    buckets = list(values_by_bucket.values())
    for rank, bucket in enumerate(buckets):
        if bin_index := math.floor(
            (cumulative_count / len(values) + rank / len(buckets)) / 2 * 64
        ):
            expected.setdefault(bin_index, (buckets[rank - 1][-1] + bucket[0]) / 2)
        cumulative_count += len(bucket)
    assert training_set.cut_points(64)[0].tolist() == list(expected.values())
