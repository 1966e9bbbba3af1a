"""Queries over ``training_runs`` and their ``test_predictions``."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import training
from flowsentry.operators import evaluation, runs
from flowsentry.operators.runs import BY_RUN
from flowsentry.sources.inputs import read_input
from flowsentry.sources.run_log import SAVED_MODEL_SCHEMA
from flowsentry.sources.scratch import create_scratch_folder


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "training_runs")


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "test_predictions")


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every run with its accuracy and weighted F1, and return the run log."""
    scratch_dir = create_scratch_folder(spark, "runs")
    run_log_df = training.log_runs(
        _read_training_runs(spark, data_dir),
        _read_test_predictions(spark, data_dir),
        scratch_dir,
    )
    return run_log_df.drop("params", *SAVED_MODEL_SCHEMA.names)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as counts and proportions of the true class."""
    return evaluation.with_class_shares(
        runs.confusion_by_run(_read_test_predictions(spark, data_dir)), BY_RUN
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per run and class, plus accuracy and macro/weighted averages."""
    return evaluation.classification_report(
        runs.confusion_by_run(_read_test_predictions(spark, data_dir)), BY_RUN
    )


def missed_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false negative rate (attacks predicted as benign) per run and attack class."""
    return evaluation.missed_attack_rates(
        runs.confusion_by_run(_read_test_predictions(spark, data_dir)), BY_RUN
    )


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the accuracy, weighted F1 and false negative rate thresholds."""
    return runs.quality_gate(
        _read_training_runs(spark, data_dir), _read_test_predictions(spark, data_dir)
    )


def class_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run predicts every expected class at least once."""
    return runs.class_coverage(
        _read_training_runs(spark, data_dir), _read_test_predictions(spark, data_dir)
    )


def prediction_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has exactly one prediction for every sample in its test set."""
    return runs.prediction_counts(
        _read_training_runs(spark, data_dir), _read_test_predictions(spark, data_dir)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correctness on shared samples for each pair of runs with the same test set."""
    return runs.compare(
        _read_training_runs(spark, data_dir), _read_test_predictions(spark, data_dir)
    )


def alert_precision_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision per run, binned by the narrative and high-severity thresholds."""
    samples_df = runs.evaluation_samples(
        _read_test_predictions(spark, data_dir), "confidence"
    )
    return evaluation.alert_precision(samples_df, BY_RUN)
