"""Queries over ``detections``, the raw output of other scoring services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsentry.jobs import serving
from flowsentry.operators import decisions, detections, history
from flowsentry.operators.detections import ID_COLUMN
from flowsentry.operators.narratives import resolve_narration
from flowsentry.schema import AUDIT_LOG_SCHEMA
from flowsentry.sources.answers import ResponseStore
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.daily_tables import Quarantine
from flowsentry.sources.inputs import read_input, stream_input
from flowsentry.sources.scratch import create_scratch_folder
from flowsentry.streaming.auditing import DetectionAudit
from flowsentry.streaming.threat_totals import HourlyThreatCounts, SourceStatus


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "detections")


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "narrator_replies", empty_if_absent=True)


def top_features_per_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection's top five features by absolute SHAP value."""
    return detections.explode_top_features(_read_detections(spark, data_dir))


def feature_importance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for each predicted class, using all stored attributions."""
    return detections.feature_importance(_read_detections(spark, data_dir))


def technique_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each detection with its ATT&CK technique and tactic."""
    return detections.enrich_with_techniques(_read_detections(spark, data_dir))


def technique_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each predicted label's technique match type to find partial and missing matches."""
    return detections.match_report(_read_detections(spark, data_dir))


def technique_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per technique in the ATT&CK catalogue, including those never detected."""
    return detections.technique_coverage(_read_detections(spark, data_dir))


def analyst_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM prompt used to generate each threat's analyst narrative."""
    threats = detections.to_decisions(
        detections.filter_threats(_read_detections(spark, data_dir))
    )
    return decisions.build_analyst_prompts(threats, ID_COLUMN)


def threat_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each threat's narrative, or the reason it has none.

    Narratives come from the LLM, falling back to ``narrator_replies``.
    """
    narration = resolve_narration(_read_replies(spark, data_dir), ID_COLUMN)
    response_store = ResponseStore(
        spark, create_scratch_folder(spark, "narratives"), ID_COLUMN
    )
    return serving.narrate_threats(
        _read_detections(spark, data_dir), narration, response_store
    )


def narrative_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue high-confidence threats with no narrative in ``narrator_replies`` for retry."""
    detections_df = _read_detections(spark, data_dir)
    replies_df = _read_replies(spark, data_dir)
    return serving.queue_missing_narratives(
        detections_df, replies_df, create_scratch_folder(spark, "backlog")
    )


def detection_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested response or error for each detection, as written to JSON Lines."""
    scratch_dir = create_scratch_folder(spark, "responses")
    return serving.respond_to_detections(_read_detections(spark, data_dir), scratch_dir)


def detection_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each detection as one line of the operator text feed."""
    return detections.feed_lines(_read_detections(spark, data_dir))


def source_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the prior ``audit_log`` history of each new threat's source."""
    audit_df = read_input(spark, data_dir, "audit_log")
    return history.source_history(_read_detections(spark, data_dir), audit_df)


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ``audit_log`` into a new audit table and append the deduplicated detections."""
    scratch_dir = create_scratch_folder(spark, "append")
    audit_log = AuditLog(spark, f"{scratch_dir}/audit")
    audit_log.import_rows(read_input(spark, data_dir, "audit_log"))
    quarantine = Quarantine(spark, f"{scratch_dir}/quarantine")
    serving.audit_detections(_read_detections(spark, data_dir), audit_log, quarantine)
    return audit_log.read().select(
        "audit_id", col("origin_id").alias(ID_COLUMN), *AUDIT_LOG_SCHEMA.names[1:]
    )


def audit_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all detections as a stream, handling late and duplicate rows; return the audit log."""
    scratch_dir = create_scratch_folder(spark, "audit")
    job = DetectionAudit(spark, scratch_dir, f"{scratch_dir}/audit")
    return job.catch_up(stream_input(spark, data_dir, "detections"))


def hourly_threat_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all detections as a stream and return the hourly counts per threat class."""
    job = HourlyThreatCounts(spark, create_scratch_folder(spark, "hourly"))
    return job.catch_up(stream_input(spark, data_dir, "detections"))


def source_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all detections as a stream, upserting each source's threat count and latest threat."""
    job = SourceStatus(spark, create_scratch_folder(spark, "status"))
    return job.catch_up(stream_input(spark, data_dir, "detections"))
