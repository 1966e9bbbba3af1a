"""Training run tracking: each run's name, parameters, metrics and saved model."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from flowsentry.functions.times import utc_literal
from flowsentry.schema import TRAINING_RUNS_SCHEMA, build_schema
from flowsentry.sources.tables import Table

_METRICS_SCHEMA = build_schema(
    samples=LongType(), accuracy=DoubleType(), f1_weighted=DoubleType()
)
# These columns are null for externally trained runs.
SAVED_MODEL_SCHEMA = build_schema(
    train_rows=LongType(), model_version=StringType(), model_location=StringType()
)
RUN_RECORDS_SCHEMA = StructType(
    [*TRAINING_RUNS_SCHEMA, *_METRICS_SCHEMA, *SAVED_MODEL_SCHEMA]
)


class RunLog:
    """A table with one row per run, partitioned by ``run_id``. Reads as empty until first written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, "run_id", RUN_RECORDS_SCHEMA)

    def read(self) -> DataFrame:
        """Return all run records."""
        return self.table.read()

    def record(self, runs_df: DataFrame) -> None:
        """Upsert runs and their metrics by ``run_id``, leaving other runs unchanged."""
        missing_columns = {
            name: lit(None)
            for name in SAVED_MODEL_SCHEMA.names
            if name not in runs_df.columns
        }
        self.table.replace_partitions(
            runs_df.withColumns(missing_columns).to(RUN_RECORDS_SCHEMA)
        )

    def add(
        self,
        run_name: str,
        data_version: str | None,
        started_at: datetime,
        params: Mapping[str, object],
        result_df: DataFrame,
    ) -> int:
        """Log a new run from a single row of metrics and `SAVED_MODEL_SCHEMA` columns; return its ID."""
        run_id = max(map(int, self.table.partitions()), default=0) + 1
        param_values = [str(value) for value in params.values()]
        self.record(
            result_df.withColumns(
                {
                    "run_id": lit(run_id),
                    "run_name": lit(run_name),
                    "data_version": lit(data_version).cast("string"),
                    "started_at": utc_literal(started_at),
                    "params": map_from_arrays(lit(list(params)), lit(param_values)),
                }
            )
        )
        return run_id
