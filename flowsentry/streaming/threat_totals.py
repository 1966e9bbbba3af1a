"""Running threat aggregates that stay exact with late or duplicate detections."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from flowsentry.functions.times import utc_date
from flowsentry.operators import detections
from flowsentry.schema import DETECTIONS_SCHEMA
from flowsentry.sources.daily_tables import DatePartitionedTable
from flowsentry.sources.tables import Table
from flowsentry.streaming.base import StreamJob


def _ledger_rows(batch_df: DataFrame, batch_id: int) -> DataFrame:
    return detections.threat_events(batch_df).withColumns(
        {
            "batch_id": lit(batch_id).cast("bigint"),
            "detected_on": utc_date(col("detected_at")),
        }
    )


class _ThreatTotals(StreamJob):
    """Incrementally aggregates each micro-batch's new threats into a totals table.

    A persistent ledger records the batch in which each threat was first seen, so duplicates are
    detected after any delay and a replayed batch recovers its own threats. The totals are committed
    atomically with the batch ID.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        empty_df = _ledger_rows(spark.createDataFrame([], DETECTIONS_SCHEMA), 0)
        self.ledger = DatePartitionedTable(
            spark, f"{job_dir}/seen_threats", empty_df.schema, [detections.ID_COLUMN]
        )
        self.totals = Table(
            spark, f"{job_dir}/totals", "part", self.summarise(empty_df, 0).schema
        )

    @abstractmethod
    def summarise(self, threats_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate a batch's deduplicated threats and add the ``part`` partition column."""

    @abstractmethod
    def store(self, totals_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's aggregates to the totals table in a single commit."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.last_batch_id() == batch_id:
            return
        partition_dates = self.ledger.append_new(_ledger_rows(batch_df, batch_id))
        new_threats_df = self.ledger.read(partition_dates).filter(
            col("batch_id") == batch_id
        )
        self.store(self.summarise(new_threats_df, batch_id), batch_id)


class HourlyThreatCounts(_ThreatTotals):
    """Counts threats by hour and type. Each batch rewrites only the small daily partitions it affects."""

    def summarise(self, threats_df: DataFrame, batch_id: int) -> DataFrame:
        return self._by_day(detections.hourly_counts(threats_df))

    def store(self, totals_df: DataFrame, batch_id: int) -> None:
        if self.totals.exists():
            existing_df = self.totals.read(
                totals_df.agg(collect_set("part")).first()[0]
            )
            totals_df = self._by_day(
                detections.merge_hourly_counts(totals_df.unionByName(existing_df))
            )
        self.totals.replace_partitions(totals_df.hint("rebalance", "part"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop("part")

    @staticmethod
    def _by_day(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("part", utc_date(col("hour_start")))


class SourceStatus(_ThreatTotals):
    """Tracks the threat count and latest threat for each pseudonymised source.

    A batch's sources would be scattered across any partitioning, so each batch writes only its own
    aggregates to a new partition, and `result` merges on read. At ``max_parts`` partitions, they are
    compacted into one.
    """

    def __init__(self, spark: SparkSession, job_dir: str, max_parts: int = 200) -> None:
        super().__init__(spark, job_dir)
        self.max_parts = max_parts

    def summarise(self, threats_df: DataFrame, batch_id: int) -> DataFrame:
        return detections.source_status(threats_df).withColumn(
            "part", lit(f"batch{batch_id}")
        )

    def store(self, totals_df: DataFrame, batch_id: int) -> None:
        if len(self.totals.partitions()) < self.max_parts:
            self.totals.replace_partitions(totals_df, batch_id)
        else:
            compacted_df = detections.merge_source_status(
                totals_df.unionByName(self.totals.read())
            )
            self.totals.replace(
                compacted_df.withColumn("part", lit("merged")), batch_id
            )

    def result(self) -> DataFrame:
        return detections.merge_source_status(self.totals.read())
