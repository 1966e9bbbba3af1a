"""Batch job that refreshes the analyst dashboard."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators import dashboard
from flowsentry.operators.relational import pinned
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.scratch import stage
from flowsentry.sources.tables import Table


class Panels(NamedTuple):
    """Dashboard panels, all computed from the same snapshot of audit records."""

    headline: DataFrame
    feed: DataFrame
    latest_threat: DataFrame
    audit_view: DataFrame


def build_panels(
    audit_df: DataFrame,
    limit: int | None = dashboard.DASHBOARD_ROWS,
    show_benign: bool = False,
) -> Panels:
    """Materialise the latest ``limit`` audit records once and build every panel from them."""
    is_small = limit is not None and 0 <= limit <= dashboard.MAX_TOP_ROWS
    latest_df = (pinned if is_small else stage)(
        dashboard.get_latest_records(audit_df, limit)
    )
    return Panels(
        dashboard.headline(latest_df),
        dashboard.live_feed(latest_df, show_benign),
        dashboard.latest_threat(latest_df),
        dashboard.audit_view(latest_df),
    )


def publish(
    audit_df: DataFrame,
    output_dir: str,
    limit: int | None = dashboard.DASHBOARD_ROWS,
    show_benign: bool = False,
) -> Panels:
    """Write each panel from `build_panels` to a table of the same name for the front end."""
    panels = build_panels(audit_df, limit, show_benign)
    for name, panel_df in panels._asdict().items():
        Table(audit_df.sparkSession, f"{output_dir}/{name}").replace(panel_df)
    return panels


def refresh(
    spark: SparkSession,
    audit_dir: str,
    output_dir: str,
    limit: int | None = dashboard.DASHBOARD_ROWS,
    show_benign: bool = False,
) -> Panels:
    """Run `publish` on a stored audit log, reading only its latest daily partitions, if any."""
    audit_df = AuditLog(spark, audit_dir).read_newest_days(limit)
    return publish(audit_df, output_dir, limit, show_benign)
