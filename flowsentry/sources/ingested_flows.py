"""The deduplicated flow table that incoming exports are merged into."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    pmod,
    regexp_extract,
    size,
    try_to_date,
)
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from flowsentry.functions.numbers import is_complete
from flowsentry.operators import further_measures
from flowsentry.operators.captures import LOADED_FLOWS_SCHEMA
from flowsentry.operators.further_measures import LIST_COLUMN, LIST_TYPE
from flowsentry.operators.relational import fingerprint
from flowsentry.schema import FLOW_COLUMNS, build_schema
from flowsentry.sources.daily_tables import DatePartitionedTable
from flowsentry.sources.scratch import staged
from flowsentry.sources.tables import Table

_DEDUP_KEY_SCHEMA = build_schema(
    time_key=StringType(), _forward_hash=LongType(), _backward_hash=LongType()
)
_STORAGE_SCHEMA = StructType(
    [
        *LOADED_FLOWS_SCHEMA,
        *_DEDUP_KEY_SCHEMA,
        *build_schema(**{LIST_COLUMN: LIST_TYPE}, day=StringType()),
    ]
)
_COLUMNS_SCHEMA = build_schema(name=StringType(), is_standard=BooleanType())
_UNDATED_BUCKETS = 64


class IngestedFlows:
    """Date-partitioned flows, plus a ``columns`` table listing every column seen in any export.

    A flow is complete if it has a value for all of these columns. A later export can add a column,
    so completeness is checked again on read. Labels are stored unnormalised because they are part
    of the deduplication key.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DatePartitionedTable(
            spark, path, _STORAGE_SCHEMA, _DEDUP_KEY_SCHEMA.names
        )
        self.columns = Table(spark, f"{path}/_columns", schema=_COLUMNS_SCHEMA)

    def merge(
        self,
        flows: DataFrame,
        standard_columns: Sequence[str],
        extra_columns: Sequence[str],
    ) -> None:
        """Register the batch's columns and append its complete flows, skipping duplicates."""
        known_columns = set(map(tuple, self.columns.read().collect()))
        batch_columns = {(name, True) for name in standard_columns} | {
            (name, False) for name in extra_columns
        }
        if not batch_columns <= known_columns:
            columns_df = self.table.spark.createDataFrame(
                sorted(known_columns | batch_columns), _COLUMNS_SCHEMA
            )
            self.columns.replace(columns_df.coalesce(1))
        complete_df = _filter_complete_flows(
            flows.select(*FLOW_COLUMNS, LIST_COLUMN), known_columns | batch_columns
        ).distinct()
        time_key = coalesce("flow_ts", lit("")).alias("time_key")
        keyed_df = complete_df.select(
            "*", time_key, *fingerprint(complete_df)
        ).withColumn("day", _derive_day_partition())
        with staged(keyed_df) as staged_df:
            self.table.append_new(staged_df)

    def read(self) -> DataFrame:
        """Read complete flows with the known standard columns and the array of extra measures."""
        known_columns = set(map(tuple, self.columns.read().collect()))
        standard_columns = [
            name for name in FLOW_COLUMNS if (name, True) in known_columns
        ]
        return _filter_complete_flows(self.table.read(), known_columns).select(
            *standard_columns, LIST_COLUMN
        )


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read flows from plain Parquet, a job's output table or an `IngestedFlows` table."""
    ingested = IngestedFlows(spark, path)
    table = Table(spark, path)
    if ingested.columns.exists():
        return further_measures.unpack_measures(ingested.read())
    return table.read().drop("split") if table.exists() else spark.read.parquet(path)


def _filter_complete_flows(
    flows: DataFrame, columns: set[tuple[str, bool]]
) -> DataFrame:
    standard_fields = [
        field for field in LOADED_FLOWS_SCHEMA if (field.name, True) in columns
    ]
    return flows.filter(
        is_complete(standard_fields)
        & (size(LIST_COLUMN) == len(columns) - len(standard_fields))
    )


def _derive_day_partition() -> Column:
    """Extract the date from a day-first or ISO ``flow_ts``, falling back to a hash bucket."""
    day_first_date = regexp_extract("flow_ts", r"^(\d\d?/\d\d?/[12]\d{3})\b", 1)
    iso_date = regexp_extract("flow_ts", r"^([12]\d{3}-\d\d-\d\d)", 1)
    parsed_date = coalesce(
        try_to_date(day_first_date, "d/M/yyyy"), try_to_date(iso_date)
    )
    bucket = pmod("_forward_hash", lit(_UNDATED_BUCKETS))
    return coalesce(parsed_date.cast("string"), format_string("undated%d", bucket))
