"""Append-only, date-partitioned tables that deduplicate incoming rows against stored rows."""

import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from flowsentry.functions.times import utc_date
from flowsentry.operators.relational import filter_new_rows
from flowsentry.schema import build_schema
from flowsentry.sources.tables import Table

# About 70 MB of Parquet for audit rows.
ROWS_PER_FILE = 1_000_000
# The id and type of a decision's source record: "request", "body" or "detection".
ORIGIN_COLUMNS = ("origin_id", "origin")


class DeduplicatedBatch(NamedTuple):
    """A batch's ``new`` rows, plus its row count and partition dates before deduplication."""

    new: DataFrame
    row_count: int
    days: list[date]


class DatePartitionedTable(Table):
    """A table partitioned by the date in its last column and deduplicated on ``keys``.

    A duplicate has the same date as its original, so only the batch's partitions are scanned. That
    keeps the cost independent of the table's age, with no limit on how late a duplicate may arrive.
    List the key that increases with time first: its min/max range lets Parquet skip most files in
    those partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        rows_per_file: int = ROWS_PER_FILE,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, schema.names[-1], schema, file_format)
        self.keys = keys
        self.rows_per_file = rows_per_file

    def compare(self, df: DataFrame) -> DeduplicatedBatch:
        """Find the rows not yet in the table. ``df`` must be distinct and is read repeatedly."""
        key = col(self.keys[0])
        row_count, dates, min_key, max_key = df.agg(
            F.count("*"), collect_set(self.partition_by), F.min(key), F.max(key)
        ).first()
        if set(self.partitions()).isdisjoint(map(str, dates)):
            return DeduplicatedBatch(df, row_count, dates)
        existing_df = self.read(dates).filter(key.between(min_key, max_key))
        return DeduplicatedBatch(
            filter_new_rows(df, row_count, existing_df, self.keys), row_count, dates
        )

    def append_new(self, df: DataFrame) -> list[date]:
        """Append the new rows of a distinct ``df``; return the partition dates of all its rows."""
        batch = self.compare(df)
        if batch.row_count or not self.exists():
            self.append(batch.new.hint("rebalance", self.partition_by))
        return batch.days

    def compact(self) -> list[date]:
        """Rewrite partitions that have more files than needed, and return their dates.

        The new files are committed atomically, and only after each partition's row count has been
        verified. The old files then appear in `superseded_folders`.
        """
        date_column = self.partition_by
        row_counts = self._fragmented_days()
        if not row_counts:
            return []

        def check_row_counts(compacted_df: DataFrame) -> None:
            # The old files are listed again, which also detects concurrent appends.
            old_counts, new_counts = (
                df.groupBy(date_column).count()
                for df in (self.read(row_counts), compacted_df)
            )
            if dict(old_counts.collect()) != dict(new_counts.collect()):
                raise RuntimeError(
                    "Row counts differ after compaction; the old files stay in use"
                )

        df = self.read(row_counts)
        file_counts = [
            math.ceil(count / self.rows_per_file) for count in row_counts.values()
        ]
        files_per_date = map_from_arrays(
            lit(list(map(str, row_counts))), lit(file_counts)
        )
        file_index = pmod(
            xxhash64(*df.columns), files_per_date[col(date_column).cast("string")]
        )
        repartitioned_df = df.repartition(sum(file_counts), date_column, file_index)
        self.replace_partitions(
            repartitioned_df.sortWithinPartitions(date_column, self.keys[0]),
            check=check_row_counts,
        )
        return sorted(row_counts)

    def _fragmented_days(self) -> dict[date, int]:
        """Return the row count of each partition that has too many files."""
        if not self.partitions():
            return {}
        file_stats = (
            self.read().groupBy(self.partition_by, col("_metadata.file_path")).count()
        )
        partition_stats = file_stats.groupBy(self.partition_by).agg(
            F.sum("count").alias("rows"), F.count("*").alias("files")
        )
        target_file_count = ceil(col("rows") / self.rows_per_file)
        return dict(
            partition_stats.filter(col("files") > target_file_count)
            .drop("files")
            .collect()
        )


def tag_origin(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``origin`` and ``origin_id`` so that rows with different id columns can share a table."""
    origin = lit(id_column.removesuffix("_id"))
    return df.withColumns({"origin": origin, "origin_id": col(id_column)})


class Quarantine:
    """Ids and reasons for rejected requests and detections. Payloads are not stored."""

    SCHEMA = build_schema(
        origin=StringType(),
        origin_id=LongType(),
        received_at=TimestampNTZType(),
        reason=StringType(),
        received_on=DateType(),
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DatePartitionedTable(spark, path, self.SCHEMA, ORIGIN_COLUMNS)

    def add(self, rejected_df: DataFrame, id_column: str) -> None:
        """Append distinct (id, ``received_at``, ``reason``) rows, skipping those already stored."""
        tagged_df = tag_origin(rejected_df, id_column)
        tagged_df = tagged_df.withColumn("received_on", utc_date(col("received_at")))
        self.table.append_new(tagged_df.select(*self.SCHEMA.names))
