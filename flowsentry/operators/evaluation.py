"""Classification metrics and model quality gates.

Predictions are aggregated once into a confusion matrix, from which the metrics are derived. ``by``
lists grouping columns, such as a run ID; each group is evaluated separately.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from flowsentry.functions.labels import (
    BENIGN,
    HIGH_SEVERITY_THRESHOLD,
    NARRATIVE_CONFIDENCE_THRESHOLD,
    is_high_severity,
    is_threat,
    needs_narrative,
)
from flowsentry.functions.numbers import is_number

# Classes frequent enough that a model is required to predict them.
EXPECTED_CLASSES = (
    BENIGN,
    "DDoS",
    "PortScan",
    "FTP-Patator",
    "SSH-Patator",
    "Bot",
    "Web Attack",
)


class MetricThreshold(NamedTuple):
    """A lower or upper bound on one column of `summary_metrics`."""

    metric: str
    required: float
    at_least: bool

    def is_met(self) -> Column:
        """Return whether the metric meets the inclusive threshold. A null metric fails."""
        observed = col(self.metric)
        met = observed >= self.required if self.at_least else observed <= self.required
        return coalesce(met, lit(False))


QUALITY_THRESHOLDS = (
    MetricThreshold("accuracy", 0.98, at_least=True),
    MetricThreshold("f1_weighted", 0.98, at_least=True),
    MetricThreshold("false_negative_rate", 0.02, at_least=False),
)
RELEASE_THRESHOLDS = (
    *QUALITY_THRESHOLDS,
    MetricThreshold("missing_classes", 0.0, at_least=False),
)


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``samples`` for each observed pair of ``true_label`` and ``prediction``."""
    return predictions.groupBy(*by, "true_label", "prediction").agg(
        count("*").alias("samples")
    )


def with_class_shares(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each confusion matrix cell's count as a fraction of its true class."""
    class_size = F.sum("samples").over(Window.partitionBy(*by, "true_label"))
    return confusion_df.withColumn("share_of_class", col("samples") / class_size)


def class_scores(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for every true or predicted class."""
    stacked = confusion_df.selectExpr(
        *by,
        "stack(2, true_label, samples, 0L, if(prediction = true_label, samples, 0L),"
        " prediction, 0L, samples, 0L) AS (class_name, support, predicted, correct)",
    )
    totals = stacked.groupBy(*by, "class_name").agg(
        *(F.sum(name).alias(name) for name in ("support", "predicted", "correct"))
    )
    return totals.selectExpr(
        "*",
        "coalesce(try_divide(correct, predicted), 0D) AS precision",
        "coalesce(try_divide(correct, support), 0D) AS recall",
        "2 * correct / (support + predicted) AS f1",
    )


def _accuracy() -> Column:
    return expr("try_divide(sum(correct), sum(support))")


def _weighted_mean(score: str) -> Column:
    return expr(f"try_divide(sum({score} * support), sum(support))")


def summary_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute quality gate metrics and list missing expected classes in ``never_predicted``."""
    name = col("class_name")
    false_negatives = F.sum(
        when(is_threat(name), 0).otherwise(col("predicted") - col("correct"))
    )
    threat_count = F.sum(when(is_threat(name), col("support")))
    covered = collect_set(
        when(name.isin(*EXPECTED_CLASSES) & (col("predicted") > 0), name)
    )
    never_predicted = array_except(lit(list(EXPECTED_CLASSES)), covered)
    return (
        class_scores(confusion_df, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("support"), lit(0)).alias("samples"),
            _accuracy().alias("accuracy"),
            _weighted_mean("f1").alias("f1_weighted"),
            try_divide(false_negatives, threat_count).alias("false_negative_rate"),
            size(never_predicted).alias("missing_classes"),
            never_predicted.alias("never_predicted"),
        )
    )


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class scores, followed by macro average, weighted average and accuracy rows."""
    scores = ("precision", "recall", "f1")
    per_class = class_scores(confusion_df, by)
    averages = {
        "macro avg": avg,
        "weighted avg": _weighted_mean,
        "accuracy": lambda _: _accuracy(),
    }
    summary_rows = [
        struct(
            lit(kind).alias("kind"),
            lit("").alias("class_name"),
            *(average(score).alias(score) for score in scores),
            F.sum("support").alias("support"),
        )
        for kind, average in averages.items()
    ]
    summaries = per_class.groupBy(*by).agg(array(*summary_rows).alias("rows"))
    class_rows = per_class.select(
        *by, lit("class").alias("kind"), "class_name", *scores, "support"
    )
    return class_rows.union(summaries.select(*by, inline("rows")).filter("support > 0"))


def missed_attack_rates(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the samples of each attack class misclassified as benign or as another attack."""
    prediction = col("prediction")
    samples = col("samples")
    is_wrong_attack = is_threat(prediction) & (prediction != col("true_label"))
    return (
        confusion_df.filter(is_threat(col("true_label")))
        .groupBy(*by, "true_label")
        .agg(
            F.sum(samples).alias("support"),
            F.sum(when(is_threat(prediction), 0).otherwise(samples)).alias("missed"),
            F.sum(when(is_wrong_attack, samples).otherwise(0)).alias("confused"),
        )
        .withColumn("false_negative_rate", col("missed") / col("support"))
    )


def alert_precision(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute alert precision for each band defined by the two confidence thresholds."""
    confidence = col("confidence")
    band = (
        when(~is_number(confidence), "unknown")
        .when(is_high_severity(confidence), f"above_{HIGH_SEVERITY_THRESHOLD}")
        .when(needs_narrative(confidence), f"above_{NARRATIVE_CONFIDENCE_THRESHOLD}")
        .otherwise("low")
    )
    return (
        predictions.filter(is_threat(col("prediction")))
        .groupBy(*by, band.alias("band"))
        .agg(
            count("*").alias("alerts"),
            count_if(col("prediction") == col("true_label")).alias("correct"),
            count_if(~is_threat(col("true_label"))).alias("false_alarms"),
        )
        .withColumn("precision", col("correct") / col("alerts"))
    )


def meets_thresholds(thresholds: Sequence[MetricThreshold]) -> Column:
    """Return whether a row of `summary_metrics` meets all thresholds."""
    return array_min(array(*(threshold.is_met() for threshold in thresholds)))


def check_thresholds(
    metrics: DataFrame, thresholds: Sequence[MetricThreshold], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``metric``, ``observed``, ``required``, ``passed`` and ``all_passed`` per threshold."""
    checks = [
        struct(
            lit(threshold.metric).alias("metric"),
            col(threshold.metric).cast("double").alias("observed"),
            lit(threshold.required).alias("required"),
            threshold.is_met().alias("passed"),
        )
        for threshold in thresholds
    ]
    return metrics.select(
        *by, inline(array(*checks)), meets_thresholds(thresholds).alias("all_passed")
    )
