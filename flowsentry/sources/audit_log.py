"""Append-only audit log with one pseudonymised row per decision, partitioned by UTC date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import DateType, LongType, StringType, StructType

from flowsentry.functions.times import utc_date
from flowsentry.operators.decisions import with_technique
from flowsentry.operators.relational import task_count
from flowsentry.schema import ATTRIBUTIONS_TYPE, AUDIT_LOG_SCHEMA, build_schema
from flowsentry.sources.daily_tables import (
    ORIGIN_COLUMNS,
    ROWS_PER_FILE,
    DatePartitionedTable,
    tag_origin,
)
from flowsentry.sources.id_blocks import IdBlockAllocator
from flowsentry.sources.inputs import stream_parquet

# The origin columns are null for rows imported from another log.
STORAGE_SCHEMA = StructType(
    [
        *AUDIT_LOG_SCHEMA,
        *build_schema(origin=StringType(), origin_id=LongType(), log_date=DateType()),
    ]
)
REQUIRED_COLUMNS = ("logged_at", "ip_hash", "prediction", "confidence")

# Limits append parallelism so that a batch is not split into tasks smaller than this.
MIN_ROWS_PER_TASK = 20_000
# ``monotonically_increasing_id`` stores the row index within a partition in the low 33 bits.
_MAX_ROWS_PER_PARTITION = 2**33


class AuditLog:
    """The audit table at a given path. Reads return no rows if it does not exist yet.

    Writers handling different requests can append to an existing log concurrently without id
    collisions.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.table = DatePartitionedTable(
            spark, path, STORAGE_SCHEMA, ORIGIN_COLUMNS, rows_per_file
        )
        self._ids = IdBlockAllocator(spark, f"{path}/_ids")

    def read(self, dates: Iterable[date | str] | None = None) -> DataFrame:
        """Read the whole log, or only the partitions for ``dates``."""
        return self.table.read(dates)

    def read_newest_days(self, limit: int | None) -> DataFrame:
        """Read enough recent partitions to cover the latest ``limit`` rows, or all if unlimited."""
        partitions = self.table.partitions()
        num_to_read = len(partitions) if limit is None or limit < 0 else 1
        while (
            num_to_read < len(partitions)
            and self.read(partitions[-num_to_read:]).count() < limit
        ):
            num_to_read *= 4
        return self.read(partitions[-num_to_read:])

    def stream(self) -> DataFrame:
        """Stream rows as they are appended. Rows in compacted partitions are delivered again."""
        pattern = f"{self.table.path}/generation=*/log_date=*"
        return stream_parquet(self.table.spark, pattern, AUDIT_LOG_SCHEMA)

    def decisions(self, id_column: str) -> DataFrame:
        """Read the decisions appended with ``id_column``, parsing ``top_features`` to an array."""
        return (
            self.read()
            .filter(col("origin") == id_column.removesuffix("_id"))
            .withColumn("top_features", from_json("top_features", ATTRIBUTIONS_TYPE))
            .select(col("origin_id").alias(id_column), *AUDIT_LOG_SCHEMA.names[1:])
        )

    def import_rows(self, audit_df: DataFrame) -> None:
        """Import rows from another log unchanged, preserving their ids."""
        self._ids.reserve(0, max(_get_next_audit_id(audit_df), self._reserve_ids(0)))
        self.table.append(
            _to_storage_schema(
                audit_df.withColumns(dict.fromkeys(ORIGIN_COLUMNS, lit(None)))
            )
        )

    def append(self, decisions: DataFrame, id_column: str) -> None:
        """Append the ``decisions`` that are not logged yet. The input must be distinct and staged.

        New ids are greater than all existing ids and increase with time. Each task assigns ids from
        its own block to a range of sorted rows, which leaves gaps but avoids a single-task sort.
        """
        tagged_df = tag_origin(decisions, id_column).withColumn("log_date", _log_date())
        new_df, row_count, _ = self.table.compare(tagged_df)
        if row_count or not self.table.exists():
            audit_df = with_technique(self._numbered(new_df, row_count)).select(
                "*", "technique.*"
            )
            audit_df = audit_df.withColumn("top_features", to_json("top_features"))
            self.table.append(_to_storage_schema(audit_df))

    def compact(self) -> list[date]:
        """Compact small files without changing any rows; return the rewritten partition dates."""
        return self.table.compact()

    def _numbered(self, df: DataFrame, row_count: int) -> DataFrame:
        """Add ``audit_id``. Range partitioning by time spreads a high-volume day across tasks."""
        parallelism = self.table.spark.sparkContext.defaultParallelism
        num_tasks = task_count(
            row_count, parallelism, MIN_ROWS_PER_TASK, self.table.rows_per_file
        )
        block_size = min(row_count, _MAX_ROWS_PER_PARTITION)
        block_offset = spark_partition_id().cast("bigint") * block_size
        row_offset = monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION
        return (
            df.repartitionByRange(num_tasks, "logged_at", "origin_id")
            .sortWithinPartitions("logged_at", "origin_id")
            .withColumn(
                "audit_id",
                block_offset + row_offset + self._reserve_ids(num_tasks * block_size),
            )
        )

    def _reserve_ids(self, count: int) -> int:
        """Reserve ``count`` ids and return the first. Scan the log only if it has no claims."""
        needs_scan = self.table.exists() and not self._ids.any_claimed()
        return self._ids.reserve(
            count, _get_next_audit_id(self.read()) if needs_scan else 1
        )


def _get_next_audit_id(df: DataFrame) -> int:
    return (df.agg(F.max("audit_id")).first()[0] or 0) + 1


def _log_date() -> Column:
    return utc_date(col("logged_at"))


def _to_storage_schema(df: DataFrame) -> DataFrame:
    """Select and cast the storage columns. A null in a required column fails the write."""

    def build_column(name: str) -> Column:
        value = _log_date() if name == "log_date" else col(name)
        if name in REQUIRED_COLUMNS:
            value = coalesce(value, raise_error(f"An audit row needs a {name}"))
        return value.cast(STORAGE_SCHEMA[name].dataType.simpleString()).alias(name)

    return df.select(*map(build_column, STORAGE_SCHEMA.names))
