"""Transform raw detections from scoring services, counting redelivered detections only once.

Rows with the same ``detection_id`` are exact duplicates, so each operator selects only the data
it needs before deduplicating.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from flowsentry.functions.attributions import is_usable, top_features
from flowsentry.functions.labels import is_high_severity, is_threat
from flowsentry.functions.pseudonyms import pseudonym
from flowsentry.functions.techniques import (
    DESCRIPTIONS,
    TECHNIQUES,
    technique_match_type,
    lookup_technique,
)
from flowsentry.functions.times import hour_start
from flowsentry.operators.decisions import (
    has_verdict,
    verdict_error,
    with_feed_line,
    with_technique,
)
from flowsentry.operators.relational import create_literal_df
from flowsentry.schema import DEFAULT_MODEL_VERSION

ID_COLUMN = "detection_id"


def to_decisions(detections_df: DataFrame) -> DataFrame:
    """Convert detections to deduplicated decisions, even if prediction or confidence is missing."""
    return detections_df.select(
        ID_COLUMN,
        col("detected_at").alias("logged_at"),
        pseudonym(col("source_ip")).alias("ip_hash"),
        "prediction",
        "confidence",
        top_features(col("attributions")).alias("top_features"),
        coalesce("model_version", lit(DEFAULT_MODEL_VERSION)).alias("model_version"),
    ).dropDuplicates([ID_COLUMN])


def accepted_decisions(detections_df: DataFrame) -> DataFrame:
    """Return decisions for the detections that have both a prediction and a confidence."""
    return to_decisions(detections_df.filter(has_verdict()))


def rejected_detections(detections_df: DataFrame) -> DataFrame:
    """Return only the ID, time and ``reason`` for detections missing a prediction or confidence."""
    rejected_df = detections_df.filter(~has_verdict())
    return rejected_df.select(
        ID_COLUMN,
        col("detected_at").alias("received_at"),
        verdict_error().alias("reason"),
    ).distinct()


def filter_threats(detections_df: DataFrame) -> DataFrame:
    """Return valid, non-benign detections without deduplicating."""
    return detections_df.filter(has_verdict() & is_threat(col("prediction")))


def threat_events(detections_df: DataFrame) -> DataFrame:
    """Return the ID, timestamp, IP hash, prediction and confidence of each distinct threat."""
    ip_hash = pseudonym(col("source_ip")).alias("ip_hash")
    columns = [ID_COLUMN, "detected_at", ip_hash, "prediction", "confidence"]
    return filter_threats(detections_df).select(*columns).distinct()


def enrich_with_techniques(detections_df: DataFrame) -> DataFrame:
    """Return each detection's prediction with its four ATT&CK technique columns."""
    deduped_df = detections_df.select(ID_COLUMN, "prediction").distinct()
    return with_technique(deduped_df).select(ID_COLUMN, "prediction", "technique.*")


def match_report(detections_df: DataFrame) -> DataFrame:
    """Report the technique, match type and detection count for each predicted label."""
    prediction = col("prediction")
    return (
        detections_df.filter(prediction.isNotNull())
        .groupBy("prediction")
        .agg(
            technique_match_type(prediction).alias("match_kind"),
            lookup_technique(prediction)["technique_id"].alias("technique_id"),
            count_distinct(ID_COLUMN).alias("detection_count"),
        )
    )


def technique_coverage(detections_df: DataFrame) -> DataFrame:
    """Report the detection count, last seen time and description of every catalog technique."""
    descriptions = map_from_arrays(
        lit(list(DESCRIPTIONS)), lit(list(DESCRIPTIONS.values()))
    )
    attack_classes = explode(lit(list(TECHNIQUES))).alias("prediction")
    catalog_df = create_literal_df(detections_df.sparkSession, attack_classes)
    threats_df = (
        filter_threats(detections_df)
        .select(ID_COLUMN, "prediction", "detected_at")
        .distinct()
    )
    return (
        with_technique(threats_df.unionByName(catalog_df, allowMissingColumns=True))
        .groupBy("technique")
        .agg(
            count(ID_COLUMN).alias("detection_count"),
            F.max("detected_at").alias("last_seen"),
        )
        .dropna(subset="technique")
        .select("technique.*", "detection_count", "last_seen")
        .withColumn("description", descriptions[col("technique_id")])
    )


def feed_lines(detections_df: DataFrame) -> DataFrame:
    """Format each detection as one line of the operators' text feed."""
    deduped_df = detections_df.select(ID_COLUMN, "prediction", "confidence").distinct()
    return with_feed_line(deduped_df, ID_COLUMN).select(ID_COLUMN, "feed_line")


def explode_top_features(detections_df: DataFrame) -> DataFrame:
    """Return one row per top feature of each detection, with its 1-based rank as ``place``."""
    return (
        to_decisions(detections_df)
        .selectExpr(ID_COLUMN, "posexplode(top_features) AS (position, item)")
        .selectExpr(ID_COLUMN, "position + 1 AS place", "item.*")
    )


def feature_importance(detections_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value within each predicted class."""
    shap_value = col("item.shap_value")
    # Round so that floating-point summation order cannot break ties between equal means.
    importance = F.round("mean_abs_shap", 9)
    rank_window = Window.partitionBy("prediction").orderBy(importance.desc(), "feature")
    return (
        detections_df.filter(col("prediction").isNotNull())
        .dropDuplicates([ID_COLUMN])
        .select("prediction", explode("attributions").alias("item"))
        .filter(is_usable(col("item")))
        .groupBy("prediction", col("item.feature").alias("feature"))
        .agg(
            count("*").alias("entries"),
            avg(F.abs(shap_value)).alias("mean_abs_shap"),
            count_if(shap_value > 0).alias("positive_entries"),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def hourly_counts(threats_df: DataFrame) -> DataFrame:
    """Aggregate `threat_events` by hour and prediction: total, high severity and max confidence."""
    return merge_hourly_counts(
        threats_df.select(
            hour_start(col("detected_at")).alias("hour_start"),
            "prediction",
            lit(1).alias("threats"),
            is_high_severity(col("confidence")).cast("int").alias("high_severity"),
            col("confidence").alias("max_confidence"),
        )
    )


def merge_hourly_counts(counts_df: DataFrame) -> DataFrame:
    """Merge partial `hourly_counts` results computed over disjoint sets of threats."""
    return counts_df.groupBy("hour_start", "prediction").agg(
        F.sum("threats").alias("threats"),
        F.sum("high_severity").alias("high_severity"),
        F.max("max_confidence").alias("max_confidence"),
    )


def source_status(threats_df: DataFrame) -> DataFrame:
    """Return the threat count and latest threat for each ``ip_hash`` in `threat_events`."""
    return merge_source_status(threats_df.withColumn("threat_count", lit(1)))


def merge_source_status(status_df: DataFrame) -> DataFrame:
    """Merge partial `source_status` results computed over disjoint sets of threats."""
    latest_threat = F.max(struct("detected_at", ID_COLUMN, "prediction", "confidence"))
    return (
        status_df.groupBy("ip_hash")
        .agg(F.sum("threat_count").alias("threat_count"), latest_threat.alias("newest"))
        .select("ip_hash", "threat_count", "newest.*")
        .select(
            "ip_hash",
            "threat_count",
            ID_COLUMN,
            "detected_at",
            "prediction",
            "confidence",
        )
    )
