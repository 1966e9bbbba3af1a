"""Queries over ``audit_log`` for the analyst dashboard and model governance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsentry.jobs.dashboard import publish
from flowsentry.operators import audit_reports, dashboard
from flowsentry.operators.relational import pinned
from flowsentry.sources.inputs import read_input, stream_input
from flowsentry.sources.scratch import create_scratch_folder
from flowsentry.streaming.live_dashboard import LiveDashboard


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "audit_log", empty_if_absent=True)


def _read_dashboard_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.get_latest_records(
        _read_audit_log(spark, data_dir), dashboard.DASHBOARD_ROWS
    )


def audit_recent(
    spark: SparkSession, data_dir: str, limit: int | None = dashboard.RECENT_ROWS
) -> DataFrame:
    """Return the ``limit`` most recent audit records."""
    return dashboard.export_recent_records(_read_audit_log(spark, data_dir), limit)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard panels from one snapshot of the latest records and return the KPIs."""
    return publish(
        _read_audit_log(spark, data_dir), create_scratch_folder(spark, "dashboard")
    ).headline


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest events and their severity for both values of ``show_benign``."""
    latest_df = pinned(_read_dashboard_window(spark, data_dir))
    threat_feed, full_feed = (
        dashboard.live_feed(latest_df, show_benign).select(
            lit(show_benign).alias("show_benign"), "*"
        )
        for show_benign in (False, True)
    )
    return threat_feed.union(full_feed)


def latest_threat_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest threat with its confidence, technique, pseudonym and attributions."""
    return dashboard.latest_threat(_read_dashboard_window(spark, data_dir))


def audit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard row's pseudonym, decision and model version for data protection review."""
    return dashboard.audit_view(_read_dashboard_window(spark, data_dir))


def audit_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for each day in the audit log."""
    return audit_reports.daily_kpis(_read_audit_log(spark, data_dir))


def severity_by_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged threats by severity for each tactic and technique."""
    return audit_reports.severity_by_technique(_read_audit_log(spark, data_dir))


def latest_threat_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest threat and the threat count for each pseudonymised source."""
    return audit_reports.latest_threat_per_source(_read_audit_log(spark, data_dir))


def audit_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each decision's stored feature attributions into rows for manual review."""
    return audit_reports.explode_features(_read_audit_log(spark, data_dir))


def audit_top_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features that appear most often in each threat class's attributions."""
    return audit_reports.top_feature_ranking(_read_audit_log(spark, data_dir))


def audit_compliance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that lack a valid pseudonym, model version, features or the correct technique."""
    return audit_reports.compliance_violations(_read_audit_log(spark, data_dir))


def model_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active time range and prediction statistics for each model version."""
    return audit_reports.model_version_report(_read_audit_log(spark, data_dir))


def distinct_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct source count per prediction and day."""
    return audit_reports.distinct_sources(_read_audit_log(spark, data_dir))


def top_threat_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sources that account for a large share of all logged threats."""
    return audit_reports.top_threat_sources(_read_audit_log(spark, data_dir))


def confidence_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per model version and prediction to detect falling confidence."""
    return audit_reports.confidence_quantiles(_read_audit_log(spark, data_dir))


def live_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full audit log as a stream and return the final KPIs."""
    job = LiveDashboard(spark, create_scratch_folder(spark, "live"))
    return job.catch_up(stream_input(spark, data_dir, "audit_log"))


def live_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full audit log as a stream and return the final threat feed."""
    job = LiveDashboard(spark, create_scratch_folder(spark, "live"))
    job.catch_up(stream_input(spark, data_dir, "audit_log"))
    return job.feed()
