"""Validate and compare training runs using their stored predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from flowsentry.operators import evaluation
from flowsentry.operators.relational import LookupTable

BY_RUN = ("run_id",)


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter("true_label IS NOT NULL AND prediction IS NOT NULL")


def evaluation_samples(predictions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each run's distinct samples that have both a true label and a prediction."""
    columns = ["run_id", "sample_id", "true_label", "prediction", *passthrough_cols]
    return _filter_labelled(predictions).select(*columns).distinct()


def confusion_by_run(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return evaluation.confusion_matrix(evaluation_samples(predictions), BY_RUN)


def with_metrics(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add summary metrics to each run. Runs without predictions have 0 samples."""
    metrics = evaluation.summary_metrics(confusion_by_run(predictions), BY_RUN)
    return runs.join(metrics, "run_id", "left").fillna(0, "samples")


def quality_gate(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each run's pass/fail result per quality threshold and overall."""
    results = evaluation.check_thresholds(
        with_metrics(runs, predictions), evaluation.QUALITY_THRESHOLDS, BY_RUN
    )
    return results.withColumnRenamed("all_passed", "run_passed")


def class_coverage(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count the distinct samples predicted as each expected class, per run."""
    expected_classes = list(evaluation.EXPECTED_CLASSES)
    counts = (
        predictions.filter(col("prediction").isin(expected_classes))
        .groupBy("run_id", col("prediction").alias("expected_class"))
        .agg(count_distinct("sample_id").alias("predicted_count"))
    )
    return (
        runs.select("run_id", explode(lit(expected_classes)).alias("expected_class"))
        .join(counts, ["run_id", "expected_class"], "left")
        .fillna(0, "predicted_count")
        .withColumn("covered", col("predicted_count") > 0)
    )


def prediction_counts(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Check that each run predicted every sample in its test set exactly once.

    A test set is the union of samples across runs with the same ``data_version``. A run without
    a version is checked against its own samples only.
    """
    fallback_key = when(col("data_version").isNull(), col("run_id")).alias("own_set")
    test_sets = runs.select(
        "run_id", struct("data_version", fallback_key).alias("test_set")
    )
    expected_counts = (
        LookupTable(test_sets, "run_id")
        .attach_to(predictions)
        .groupBy("test_set")
        .agg(count_distinct("sample_id").alias("expected_samples"))
    )
    actual_counts = (
        predictions.groupBy("run_id", "sample_id")
        .agg(count("*").alias("rows"), count("prediction").alias("answers"))
        .groupBy("run_id")
        .agg(
            count_if(col("answers") > 0).alias("predicted_samples"),
            F.sum(col("rows") - 1).alias("repeated_rows"),
        )
    )
    return (
        test_sets.join(expected_counts, "test_set", "left")
        .join(actual_counts, "run_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "expected_samples",
            "predicted_samples",
            "expected_samples - predicted_samples AS missing_samples",
            "repeated_rows",
            "expected_samples > 0 AND missing_samples = 0 AND repeated_rows = 0 AS passed",
        )
    )


def compare(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare correctness on shared samples for each pair of runs with the same ``data_version``.

    To avoid a per-sample self-join, each sample is aggregated into an array of outcomes, at most
    one per run. Identical arrays are counted, and only the few distinct ones are exploded to pairs.
    """
    outcome = expr("struct(run_id, prediction, prediction = true_label AS is_right)")
    outcome_counts = (
        LookupTable(runs.select("run_id", "data_version").dropna(), "run_id")
        .attach_to(_filter_labelled(predictions))
        .groupBy("data_version", "sample_id")
        .agg(sort_array(collect_set(outcome)).alias("outcomes"))
        .groupBy("outcomes")
        .agg(count("*").alias("samples"))
    )
    pairs = outcome_counts.selectExpr(
        "*", "posexplode(outcomes) AS (position, a)"
    ).selectExpr(
        "samples", "a", "explode(slice(outcomes, position + 2, size(outcomes))) AS b"
    )
    conditions = {
        "shared_samples": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
        "disagreements": "a.prediction != b.prediction",
    }
    return pairs.groupBy(
        col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b")
    ).agg(
        *(
            expr(f"sum(if({condition}, samples, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
