"""Incremental dashboard refresh from the audit log stream."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators import dashboard
from flowsentry.operators.audit_reports import summary_kpis
from flowsentry.operators.relational import pinned
from flowsentry.schema import AUDIT_LOG_SCHEMA
from flowsentry.sources.tables import Table
from flowsentry.streaming.base import StreamJob


class LiveDashboard(StreamJob):
    """Publishes the ``kpis`` and ``feed`` tables after each micro-batch.

    The only state is a table of the latest audit records. Merging into it is idempotent, which
    handles both replayed batches and rows redelivered after a compaction.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, limit: int = dashboard.DASHBOARD_ROWS
    ) -> None:
        if not 0 < limit <= dashboard.MAX_TOP_ROWS:
            raise ValueError(f"limit must lie between 1 and {dashboard.MAX_TOP_ROWS}")
        super().__init__(spark, job_dir)
        self.limit = limit
        self.window = Table(spark, f"{job_dir}/newest_rows", schema=AUDIT_LOG_SCHEMA)
        self.kpi_table = Table(spark, f"{job_dir}/kpis")
        self.feed_table = Table(spark, f"{job_dir}/feed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = pinned(self._newest(batch_df))
        audit_ids = latest_df.select("audit_id").collect()
        if len(set(audit_ids)) < len(
            audit_ids
        ):  # Skip the deduplication shuffle unless it is needed.
            latest_df = self._newest(batch_df.distinct())
        self.window.replace(
            self._newest(latest_df.unionByName(self.window.read()).distinct())
        )
        self.kpi_table.replace(self.result())
        self.feed_table.replace(self.feed())

    def result(self) -> DataFrame:
        """Return the summary KPIs for the latest audit records."""
        return summary_kpis(self.window.read())

    def feed(self) -> DataFrame:
        """Return the threats among the latest audit records."""
        return dashboard.live_feed(self.window.read())

    def _newest(self, df: DataFrame) -> DataFrame:
        return dashboard.get_latest_records(df, self.limit).select(
            *AUDIT_LOG_SCHEMA.names
        )
