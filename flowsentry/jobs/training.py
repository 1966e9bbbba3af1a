"""Jobs that train and evaluate classifiers, log runs and apply the release gate."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from flowsentry.jobs import preparation
from flowsentry.models.boosting import BoostedTrees
from flowsentry.models.forest import RandomForest
from flowsentry.models.training_set import TrainingSet
from flowsentry.models.trees import TreeEnsemble
from flowsentry.operators import evaluation, runs
from flowsentry.operators.classes import MAX_CLASSES
from flowsentry.operators.features import feature_names
from flowsentry.operators.relational import pinned
from flowsentry.operators.sampling import TEST, TRAIN
from flowsentry.operators.scoring import classify
from flowsentry.schema import DEFAULT_MODEL_VERSION
from flowsentry.sources.model_store import load_model, save_model
from flowsentry.sources.run_log import RunLog
from flowsentry.sources.tables import Table

log = logging.getLogger(__name__)

Learner = BoostedTrees | RandomForest

STANDARD_LEARNERS = (BoostedTrees(), RandomForest())
# Quick to fit and cheap to explain, for retraining between releases.
COMPACT_LEARNER = BoostedTrees(rounds=16, max_depth=6, learning_rate=0.3)
COMPACT_FOREST = RandomForest(trees=20, max_depth=10)


@dataclass(frozen=True)
class TrainingRun:
    """Per-model result of `train_and_evaluate`: test predictions and one row of summary metrics."""

    model_name: str
    train_rows: int
    predictions: DataFrame
    metrics: DataFrame


def model_folder(models_dir: str, learner: Learner) -> str:
    """Return the directory where `train_and_evaluate` saves a model for scoring jobs to load."""
    return f"{models_dir}/{learner.name}/model"


def report_table(spark: SparkSession, models_dir: str, learner: Learner) -> Table:
    """Return the per-class precision, recall, F1 and support table for a learner's model."""
    return Table(spark, f"{models_dir}/{learner.name}/classification_report")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to the train or test split. Partition pruning applies on a stored table."""
    return df.filter(col("split") == split)


def _build_training_set(df: DataFrame, max_classes: int = MAX_CLASSES) -> TrainingSet:
    return TrainingSet.of(filter_split(df, TRAIN), feature_names(df), max_classes)


def train(
    df: DataFrame, learner: Learner, version: str = DEFAULT_MODEL_VERSION
) -> TreeEnsemble:
    """Fit a model on the training split."""
    return replace(learner.fit(_build_training_set(df)), version=version)


def train_and_evaluate(
    df: DataFrame,
    learners: Sequence[Learner],
    models_dir: str,
    version: str = DEFAULT_MODEL_VERSION,
    data_version: str | None = None,
    keep: Sequence[str] = (),
    max_classes: int = MAX_CLASSES,
) -> list[TrainingRun]:
    """Fit and save each model, score the test split with the saved model, and log the run.

    Learners are fitted concurrently so that each can use cores the others leave idle. Each model
    is saved alongside its ``test_predictions`` (including the ``keep`` columns) and its
    `report_table`. Runs are appended to ``runs`` in ``models_dir``.
    """
    spark = df.sparkSession
    started_at = datetime.now(UTC)
    training_set = _build_training_set(df, max_classes)
    with ThreadPoolExecutor() as pool:
        models = list(pool.map(lambda learner: learner.fit(training_set), learners))

    run_log = RunLog(spark, f"{models_dir}/runs")
    results = []
    for learner, model in zip(learners, models):
        model_dir = model_folder(models_dir, learner)
        metadata = {
            "train_rows": lit(training_set.row_count),
            "model_version": lit(version),
            "model_location": lit(
                save_model(spark, replace(model, version=version), model_dir)
            ),
        }
        predictions, metrics = _evaluate(
            filter_split(df, TEST), learner, models_dir, keep
        )
        run_summary = metrics.withColumns(metadata)
        run_id = run_log.add(
            learner.name, data_version, started_at, asdict(learner), run_summary
        )
        log.info("Run %d, %s: %s", run_id, learner.name, metrics.first().asDict())
        results.append(
            TrainingRun(learner.name, training_set.row_count, predictions, metrics)
        )
    return results


def _evaluate(
    test_df: DataFrame, learner: Learner, models_dir: str, keep: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Write a saved model's test predictions and report; return the predictions and metrics."""
    spark = test_df.sparkSession
    model = load_model(spark, model_folder(models_dir, learner))
    scored_df = classify(test_df, model, [*keep, "label"])
    predictions_table = Table(spark, f"{models_dir}/{learner.name}/test_predictions")
    predictions_table.replace(
        scored_df.select(*keep, "label", "prediction", "confidence")
    )
    predictions = predictions_table.read()

    confusion_df = pinned(
        evaluation.confusion_matrix(
            predictions.withColumnRenamed("label", "true_label")
        )
    )
    report_table(spark, models_dir, learner).replace(
        evaluation.classification_report(confusion_df)
    )
    return predictions, pinned(evaluation.summary_metrics(confusion_df))


def train_and_gate(
    spark: SparkSession,
    features_dir: str,
    models_dir: str,
    learners: Sequence[Learner] = STANDARD_LEARNERS,
    version: str = DEFAULT_MODEL_VERSION,
) -> DataFrame:
    """Train each learner on a stored feature table; return its metrics and release gate result."""
    table = preparation.feature_table(spark, features_dir)
    gate_results = [
        run.metrics.select(
            lit(run.model_name).alias("model_name"),
            lit(run.train_rows).cast("bigint").alias("train_rows"),
            col("samples").alias("test_rows"),
            *(threshold.metric for threshold in evaluation.RELEASE_THRESHOLDS),
            evaluation.meets_thresholds(evaluation.RELEASE_THRESHOLDS).alias("passed"),
        )
        for run in train_and_evaluate(
            table.read(), learners, models_dir, version, table.version()
        )
    ]
    return reduce(DataFrame.union, gate_results)


def exports_to_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    learners: Sequence[Learner] = STANDARD_LEARNERS,
    version: str = DEFAULT_MODEL_VERSION,
    all_columns: bool = False,
) -> DataFrame:
    """Run the full offline pipeline. Each stage reads only the previous stage's stored output."""
    preparation.preprocess_exports(spark, input_dir, output_dir, all_columns)
    preparation.build_features(spark, output_dir, output_dir)
    return train_and_gate(spark, output_dir, f"{output_dir}/models", learners, version)


def release_gate(df: DataFrame, model_dir: str) -> DataFrame:
    """Score labelled feature rows with a saved model; return one result per release threshold."""
    model = load_model(df.sparkSession, model_dir)
    input_stats = Observation()
    scored_df = classify(
        df.observe(input_stats, count("*").alias("rows")), model, ["label"]
    )
    confusion_df = evaluation.confusion_matrix(
        scored_df.withColumnRenamed("label", "true_label")
    )
    metrics = pinned(
        evaluation.summary_metrics(confusion_df.dropna(subset="prediction"))
    )

    summary = metrics.first()
    # An Observation double-counts re-executed tasks and is lost if the plan turns out to be empty,
    # so fall back to count() if there are no samples or the counts differ.
    counts_match = summary.samples > 0 and summary.samples == input_stats.get["rows"]
    if not counts_match and summary.samples != df.count():
        raise RuntimeError("The model did not return exactly one prediction per row")
    if summary.never_predicted:
        log.warning("The model never predicts %s", ", ".join(summary.never_predicted))
    return evaluation.check_thresholds(metrics, evaluation.RELEASE_THRESHOLDS).drop(
        "all_passed"
    )


def log_runs(
    training_runs: DataFrame, predictions: DataFrame, models_dir: str
) -> DataFrame:
    """Evaluate and record external training runs, and return the full run log."""
    run_log = RunLog(training_runs.sparkSession, f"{models_dir}/runs")
    run_log.record(runs.with_metrics(training_runs, predictions))
    return run_log.read()
