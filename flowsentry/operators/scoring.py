"""Model inference on DataFrames. The model is broadcast and applied to Arrow batches."""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    lit,
    try_divide,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsentry.functions.attributions import entry
from flowsentry.models.batches import Batches, blocks
from flowsentry.models.shapley import base_value, shapley_values
from flowsentry.models.trees import LinkFunction, TreeEnsemble
from flowsentry.operators.relational import create_literal_df
from flowsentry.operators.sampling import SEED, uniform_hash
from flowsentry.session import ship_package

# Computes output columns from the model, a (features, flows) matrix and the full record batch.
Kernel = Callable[[TreeEnsemble, np.ndarray, pa.RecordBatch], Sequence]


@lru_cache(maxsize=4)
def _broadcast_model(context: SparkContext, model: TreeEnsemble) -> Broadcast:
    """Broadcast the model. Cached to avoid rebroadcasting it for every streaming micro-batch."""
    if model.size_in_bytes > model.max_bytes:
        raise ValueError(
            f"The model exceeds the {model.max_bytes} bytes that a task may hold"
        )
    return context.broadcast(model)


def _apply_kernel(
    df: DataFrame,
    model: TreeEnsemble,
    kernel: Kernel,
    output_ddl: str,
    keep_cols: Sequence[str] = (),
    also_reads: Sequence[str] = (),
) -> DataFrame:
    """Run ``kernel`` on each batch and return ``keep_cols`` plus the columns in ``output_ddl``.

    Only the required columns are sent to the Python workers.
    """
    spark = df.sparkSession
    ship_package(spark)
    broadcast_model = _broadcast_model(spark.sparkContext, model)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output_schema).types

    def process_batches(batches: Batches) -> Batches:
        for batch in blocks(batches):
            columns = batch.select(broadcast_model.value.features).columns
            inputs = np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns], float
            )
            results = map(
                pa.array, kernel(broadcast_model.value, inputs, batch), arrow_types
            )
            passthrough = [batch[name] for name in keep_cols]
            yield pa.record_batch(
                [*passthrough, *results], names=[*keep_cols, *output_schema.names]
            )

    input_df = df.select(*dict.fromkeys([*keep_cols, *also_reads, *model.features]))
    return input_df.mapInArrow(
        process_batches,
        StructType([*(input_df.schema[name] for name in keep_cols), *output_schema]),
    )


def _classify_batch(
    model: TreeEnsemble, inputs: np.ndarray, _: pa.RecordBatch
) -> Sequence:
    outputs = model.outputs(inputs)
    probabilities = model.probabilities(outputs)
    flow_indices = np.arange(inputs.shape[1])
    columns = []
    for _ in model.classes[:2]:
        top_class = outputs.argmax(axis=0)
        columns += [
            pa.array(model.classes).take(top_class),
            probabilities[top_class, flow_indices],
        ]
        outputs[top_class, flow_indices] = -np.inf
    return columns + [[None] * len(flow_indices)] * (4 - len(columns))


def classify(df: DataFrame, model: TreeEnsemble, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and each row's top two classes, breaking ties in code point order."""
    output_ddl = "prediction string, confidence double, runner_up string, runner_up_probability double"
    return _apply_kernel(df, model, _classify_batch, output_ddl, keep_cols)


def _classify_and_explain_batch(
    model: TreeEnsemble, inputs: np.ndarray, _: pa.RecordBatch
) -> Sequence:
    num_features, num_flows = inputs.shape
    outputs = model.outputs(inputs)
    top_class = outputs.argmax(axis=0)
    flow_indices = np.arange(num_flows)
    base_values = np.empty(num_flows)
    shap_values = np.empty((num_flows, num_features))
    for class_index in np.unique(top_class).tolist():
        indices = np.flatnonzero(top_class == class_index)
        base_values[indices] = base_value(model, class_index)
        shap_values[indices] = shapley_values(
            model, class_index, inputs.take(indices, 1)
        ).T
    return (
        pa.array(model.classes).take(top_class),
        model.probabilities(outputs)[top_class, flow_indices],
        outputs[top_class, flow_indices],
        base_values,
        pa.ListArray.from_arrays(
            np.arange(num_flows + 1) * num_features, shap_values.ravel()
        ),
    )


def explain(df: DataFrame, model: TreeEnsemble, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` with each row's prediction and exact SHAP values.

    ``shap_values`` follows the model's feature order. Their sum plus ``base_value`` equals
    ``model_output``: the predicted class's margin or, for a forest, its probability.
    """
    output_ddl = (
        "prediction string, confidence double, model_output double, base_value double,"
        " shap_values array<double>"
    )
    return _apply_kernel(df, model, _classify_and_explain_batch, output_ddl, keep_cols)


def named_attributions(model: TreeEnsemble) -> Column:
    """Convert the ``shap_values`` from `explain` to an array of ``(feature, shap_value)`` structs."""
    return zip_with(lit(list(model.features)), "shap_values", entry)


def _sum_by_round(
    model: TreeEnsemble, inputs: np.ndarray, batch: pa.RecordBatch
) -> Sequence:
    y_true = batch["class_index"].to_numpy()
    flow_indices = np.arange(batch.num_rows)
    margins = np.zeros((len(model.classes), batch.num_rows))
    round_sums = []
    for boost_round, trees in groupby(model.trees, lambda tree: tree.boost_round):
        for tree in trees:
            tree.add_to(margins, inputs)
        shifted = margins - margins.max(axis=0)
        losses = np.log(np.exp(shifted).sum(axis=0)) - shifted[y_true, flow_indices]
        round_sums.append(
            (
                boost_round,
                len(flow_indices),
                losses.sum(),
                (margins.argmax(0) == y_true).sum(),
            )
        )
    return list(zip(*round_sums))


def boosting_round_curve(flows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute log loss and accuracy after each boosting round, skipping flows with unknown labels.

    All rounds are evaluated in a single pass, and each batch emits only one row per round.
    """
    if model.link != LinkFunction.SOFTMAX:
        raise ValueError("Only boosted models have a round curve")
    class_index = array_position(lit(list(model.classes)), col("label")) - 1
    eval_df = flows.withColumn("class_index", class_index).where("class_index >= 0")
    output_ddl = "boost_round int, flows bigint, loss double, correct bigint"
    partial_sums = _apply_kernel(
        eval_df, model, _sum_by_round, output_ddl, also_reads=["class_index"]
    )
    all_rounds = create_literal_df(
        flows.sparkSession,
        explode(lit(sorted({tree.boost_round for tree in model.trees}))).alias(
            "boost_round"
        ),
        lit(0).alias("flows"),
    )
    return (
        partial_sums.unionByName(all_rounds, allowMissingColumns=True)
        .groupBy("boost_round")
        .agg(
            F.sum("flows").alias("flow_count"),
            try_divide(F.sum("loss"), F.sum("flows")).alias("log_loss"),
            try_divide(F.sum("correct"), F.sum("flows")).alias("accuracy"),
        )
    )


def _sum_by_feature(
    model: TreeEnsemble, inputs: np.ndarray, batch: pa.RecordBatch
) -> Sequence:
    shap_values = _classify_and_explain_batch(model, inputs, batch)[-1]
    abs_shap = np.abs(shap_values.flatten().to_numpy()).reshape(-1, len(model.features))
    counts = [len(abs_shap)] * len(model.features)
    return model.features, counts, abs_shap.sum(axis=0), np.square(abs_shap).sum(axis=0)


def estimate_importance(
    flows: DataFrame,
    flow_count: int,
    model: TreeEnsemble,
    tolerance: float = 0.05,
    first_sample: int = 50_000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each feature's mean absolute SHAP value from a deterministic sample of flows.

    The sample grows until five standard errors of every estimate are within ``tolerance`` times
    the largest importance, or until it covers the whole table. Identical rows hash to the same
    value and are sampled together, so ``flows`` should still include its identifier columns.
    """
    sample_size = first_sample
    while True:
        sample_df = flows.where(uniform_hash(flows, seed) * flow_count < sample_size)
        output_ddl = "feature string, flows bigint, total double, squares double"
        estimates = (
            _apply_kernel(sample_df, model, _sum_by_feature, output_ddl)
            .groupBy("feature")
            .agg(
                expr("sum(total) / sum(flows) AS mean"),
                expr(
                    "sum(squares) / sum(flows) - pow(sum(total) / sum(flows), 2) AS variance"
                ),
            )
            .collect()
        )
        max_error = tolerance * max((row.mean for row in estimates), default=0)
        max_variance = max((row.variance for row in estimates), default=0)
        required_size = (
            math.ceil(max_variance * (5 / max_error) ** 2) if max_error else 0
        )
        if sample_size >= flow_count or (estimates and sample_size >= required_size):
            break
        sample_size = max(2 * sample_size, required_size)
    result = {
        "feature": pa.array([row.feature for row in estimates], pa.string()),
        "flow_count": pa.array([flow_count] * len(estimates), pa.int64()),
        "mean_abs_shap": pa.array([row.mean for row in estimates], pa.float64()),
    }
    return flows.sparkSession.createDataFrame(pa.table(result))
