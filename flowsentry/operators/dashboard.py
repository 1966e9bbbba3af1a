"""Analyst dashboard views, all derived from the most recent audit log records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from flowsentry.functions.labels import is_threat, severity
from flowsentry.functions.numbers import format_percent
from flowsentry.functions.times import iso_text
from flowsentry.operators.audit_reports import summary_kpis, with_features
from flowsentry.operators.relational import with_global_row_number
from flowsentry.schema import AUDIT_LOG_SCHEMA
from flowsentry.sources.scratch import stage

RECENT_ROWS = 100
DASHBOARD_ROWS = 200
FEED_ROWS = 50
# Up to this limit, rows are ranked by merging each partition's top N in a single task.
MAX_TOP_ROWS = 100_000


def _newest_first() -> list[Column]:
    return [desc("logged_at"), desc("audit_id")]


def get_latest_records(audit_df: DataFrame, limit: int | None) -> DataFrame:
    """Return the latest ``limit`` rows (all if None or negative), ranked from 1 in ``place``."""
    audit_df = audit_df.drop("place")
    unlimited = limit is None or limit < 0
    if unlimited or limit > MAX_TOP_ROWS:
        # Range boundaries are sampled, so materialize the partitions to keep reads consistent.
        partitioned_df = audit_df.repartitionByRange(*_newest_first())
        staged_df = stage(partitioned_df.withColumn("_range", spark_partition_id()))
        ranked_df = with_global_row_number(
            staged_df, col("_range"), _newest_first(), 1
        ).drop("_range")
        return ranked_df if unlimited else ranked_df.filter(col("place") <= limit)
    rank = row_number().over(Window.orderBy(*_newest_first()))
    return (
        audit_df.orderBy(*_newest_first()).limit(limit).select(rank.alias("place"), "*")
    )


def export_recent_records(
    audit_df: DataFrame, limit: int | None = RECENT_ROWS
) -> DataFrame:
    """Return the latest audit records for export, with timestamps as ISO 8601 strings."""
    other_cols = [
        name for name in AUDIT_LOG_SCHEMA.names if name not in ("audit_id", "logged_at")
    ]
    logged_at_text = iso_text(col("logged_at")).alias("logged_at_text")
    return get_latest_records(audit_df, limit).select(
        "audit_id", "place", logged_at_text, *other_cols
    )


def headline(window: DataFrame) -> DataFrame:
    """Return one row of KPIs for the dashboard header, with the threat rate formatted as text."""
    rate = when(col("total_events") > 0, format_percent(col("threat_rate_pct"), 1))
    return summary_kpis(window).select(
        "total_events",
        "threats",
        rate.otherwise("0%").alias("threat_rate"),
        "avg_confidence",
        "top_attack",
    )


def live_feed(
    window: DataFrame, show_benign: bool = False, limit: int = FEED_ROWS
) -> DataFrame:
    """Return the latest events in the dashboard window, with their severity."""
    prediction = col("prediction")
    events_df = window if show_benign else window.filter(is_threat(prediction))
    feed_cols = (
        "audit_id",
        "logged_at",
        "prediction",
        "confidence",
        "technique_id",
        "tactic",
    )
    return get_latest_records(events_df, limit).select(
        "place", *feed_cols, severity(prediction, col("confidence")).alias("severity")
    )


def latest_threat(window: DataFrame) -> DataFrame:
    """Return the latest threat in the window, if any, with its top contributing features."""
    has_technique = col("technique_id") != ""
    latest_df = get_latest_records(window.filter(is_threat(col("prediction"))), 1)
    return with_features(latest_df).select(
        "audit_id",
        "logged_at",
        "ip_hash",
        "prediction",
        format_percent(col("confidence") * 100, 2).alias("confidence_text"),
        *(
            when(has_technique, col(name)).alias(name)
            for name in ("technique_id", "tactic")
        ),
        "features",
    )


def audit_view(window: DataFrame) -> DataFrame:
    """Select the source, prediction, time and model columns shown to data protection officers."""
    return window.select(
        "place",
        "logged_at",
        "ip_hash",
        "prediction",
        "confidence",
        "technique_id",
        "model_version",
    )
