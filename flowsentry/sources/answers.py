"""Storage for the scoring service's prompts, narratives and responses, appended per batch."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from flowsentry.functions.times import utc_date
from flowsentry.operators.narratives import OUTCOME_SCHEMA, Narration
from flowsentry.operators.relational import filter_new_rows
from flowsentry.sources.daily_tables import DatePartitionedTable
from flowsentry.sources.scratch import staged
from flowsentry.sources.tables import Table

PARTITION_COLUMN = "decided_on"


def to_partition_date(timestamp_column: str = "logged_at") -> Column:
    """Derive the `ResponseStore` partition column: the UTC date of ``timestamp_column``."""
    return utc_date(col(timestamp_column)).alias(PARTITION_COLUMN)


class ResponseStore:
    """Append-only prompt, narrative and response tables under one folder.

    Input rows must include the `to_partition_date` column. Narratives are committed in chunks of
    about ``prompts_per_commit``, which limits the calls repeated after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_column: str,
        prompts_per_commit: int = 100_000,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.id_column = id_column
        self.prompts_per_commit = prompts_per_commit

    def add_prompts(self, prompts: DataFrame) -> None:
        """Append prompts, skipping ids that are already stored."""
        self._table("prompts", prompts).append_new(prompts)

    def add_responses(self, responses: DataFrame) -> None:
        """Append responses as JSON Lines, skipping ids that are already stored."""
        self._table("responses", responses, "json").append_new(responses)

    def responses(self, schema: StructType | None = None) -> DataFrame:
        """Read all responses. ``schema`` is required until the first batch has been written."""
        return (
            Table(self.spark, f"{self.folder}/responses", schema=schema)
            .read()
            .drop(PARTITION_COLUMN)
        )

    def add_narratives(self, prompts: DataFrame, narrate: Narration) -> DataFrame:
        """Request narratives for distinct, unanswered prompts; return one per input prompt.

        Every outcome is stored, so a prompt that failed and was retried has several stored rows.
        """
        key = self.id_column
        prompts = prompts.select(key, "prompt", PARTITION_COLUMN)
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in OUTCOME_SCHEMA
        )
        table = self._table(
            "narratives", prompts.select(key, "prompt", *null_columns, PARTITION_COLUMN)
        )
        prompt_count, dates, min_id, max_id = prompts.agg(
            count("*"), collect_set(PARTITION_COLUMN), F.min(key), F.max(key)
        ).first()

        def read_stored() -> DataFrame:
            return table.read(dates).filter(col(key).between(min_id, max_id))

        num_chunks = max(math.ceil(prompt_count / self.prompts_per_commit), 1)
        unanswered = filter_new_rows(
            prompts, prompt_count, read_stored().filter("answered"), [key]
        )
        unanswered = unanswered.withColumn(
            "piece", pmod(xxhash64(key), lit(num_chunks))
        )
        with staged(
            unanswered.repartition("piece").sortWithinPartitions("piece")
        ) as staged_df:
            for chunk_id in range(num_chunks):
                outcomes = narrate(
                    staged_df.filter(col("piece") == chunk_id).drop("piece")
                )
                table.append(
                    outcomes.select(
                        key, "prompt", *OUTCOME_SCHEMA.names, PARTITION_COLUMN
                    )
                )
        return self._best(read_stored()).join(prompts.select(key), key, "left_semi")

    def narratives(self) -> DataFrame:
        """Return one narrative per requested prompt, preferring a successful attempt."""
        return self._best(Table(self.spark, f"{self.folder}/narratives").read())

    def _best(self, outcomes: DataFrame) -> DataFrame:
        best_outcome = F.max(struct("answered", "narrative", "prompt")).alias("best")
        fields = ("best.prompt", "best.narrative", "best.answered")
        return (
            outcomes.groupBy(self.id_column)
            .agg(best_outcome)
            .select(self.id_column, *fields)
        )

    def _table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DatePartitionedTable:
        data_columns = [column for column in df.columns if column != PARTITION_COLUMN]
        schema = df.select(*data_columns, PARTITION_COLUMN).schema
        path = f"{self.folder}/{name}"
        return DatePartitionedTable(
            self.spark, path, schema, [self.id_column], file_format=file_format
        )
