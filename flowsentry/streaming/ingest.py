"""Incremental ingestion of CSV exports into the cleaned flow table."""

import logging
from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode, lit
from pyspark.sql.types import LongType, StringType

from flowsentry.operators import captures, cleaning, further_measures
from flowsentry.operators.further_measures import LIST_COLUMN
from flowsentry.schema import FLOW_COLUMNS, build_schema
from flowsentry.sources import files
from flowsentry.sources.daily_tables import DatePartitionedTable
from flowsentry.sources.exports import SUFFIX, read_export_files
from flowsentry.sources.ingested_flows import IngestedFlows
from flowsentry.sources.inputs import FILES_PER_BATCH, create_file_stream_reader
from flowsentry.sources.scratch import staged
from flowsentry.streaming.base import StreamJob

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_BUCKETS = 16
_INGESTED_FILES_SCHEMA = build_schema(file=StringType(), bucket=LongType())
_QUARANTINED_LINES_SCHEMA = build_schema(
    file=StringType(),
    position=LongType(),
    file_name=StringType(),
    text=StringType(),
    status=StringType(),
    bucket=LongType(),
)


def stream_export_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new export in ``input_dir``. Files must be added atomically.

    Spark's file source skips hidden files (names starting with ``_`` or ``.``), so each micro-batch
    also includes one row with a glob ``pattern`` that the job uses to discover them.
    """
    reader = create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    paths_df = reader.load(input_dir, "binaryFile", pathGlobFilter=f"*{SUFFIX}").select(
        "path"
    )
    heartbeat_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    hidden_glob_df = heartbeat_df.select(
        lit(f"{input_dir}/[_.]*{SUFFIX}").alias("pattern")
    )
    return paths_df.unionByName(hidden_glob_df, allowMissingColumns=True)


class ExportIngestJob(StreamJob):
    """Ingests the complete flows from each new export, deduplicating against earlier exports.

    Lines with too many fields go to ``quarantined_lines``. With ``all_columns``, the required columns
    are those supplied by any export, including extra columns, instead of the standard set.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, all_columns: bool = False
    ) -> None:
        super().__init__(spark, job_dir)
        self.all_columns = all_columns
        self.flows = IngestedFlows(spark, f"{job_dir}/flows")
        self.quarantine = DatePartitionedTable(
            spark,
            f"{job_dir}/quarantined_lines",
            _QUARANTINED_LINES_SCHEMA,
            ["file", "position"],
        )
        self._taken = DatePartitionedTable(
            spark, f"{job_dir}/unreported_files", _INGESTED_FILES_SCHEMA, ["file"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = (
            batch_df.collect()
        )  # At most files_per_batch rows, plus the glob pattern row.
        hidden_uris = self._not_taken({row.pattern for row in rows if row.pattern})
        visible_uris = [
            files.resolve_uri(self.spark, row.path) for row in rows if row.path
        ]
        for uris in batched([*visible_uris, *hidden_uris], FILES_PER_BATCH):
            self._ingest(uris)
        if hidden_uris:
            self._taken.append_new(self._ledger_rows(hidden_uris))

    def result(self) -> DataFrame:
        full_schema_df = self.spark.createDataFrame(
            [], captures.LOADED_FLOWS_SCHEMA
        ).limit(0)
        flows_df = cleaning.consolidate_labels(
            full_schema_df.unionByName(self.flows.read(), True)
        )
        return flows_df.select(
            *FLOW_COLUMNS[:-1], *[LIST_COLUMN] * self.all_columns, "label"
        )

    def _ingest(self, uris: Sequence[str]) -> None:
        exports = read_export_files(self.spark, uris, self.all_columns)
        with staged(
            captures.lines_with_extra_cells(exports).withColumn(
                "bucket", _derive_file_bucket()
            )
        ) as malformed_df:
            self.quarantine.append_new(malformed_df)
            log.info("Set aside %d lines with too many cells", malformed_df.count())
        standard_columns = (
            captures.supplied_columns(exports) if self.all_columns else FLOW_COLUMNS
        )
        extra_features_col = further_measures.pack_measures(exports.further_columns)
        with staged(
            captures.load_flows(exports).select(*FLOW_COLUMNS, extra_features_col)
        ) as flows_df:
            extra_feature_rows = (
                flows_df.select(explode(col(LIST_COLUMN)["feature"]))
                .distinct()
                .collect()
            )
            self.flows.merge(
                flows_df, standard_columns, [name for (name,) in extra_feature_rows]
            )

    def _not_taken(self, patterns: set[str]) -> list[str]:
        matched_uris = [
            uri for pattern in patterns for uri in files.glob_files(self.spark, pattern)
        ]
        if not matched_uris:
            return []
        return [
            row.file
            for row in self._taken.compare(
                self._ledger_rows(matched_uris)
            ).new.collect()
        ]

    def _ledger_rows(self, uris: Sequence[str]) -> DataFrame:
        files_df = self.spark.createDataFrame(pa.table({"file": uris}))
        return files_df.withColumn("bucket", _derive_file_bucket())


def _derive_file_bucket() -> Column:
    return crc32("file") % _FILE_BUCKETS
