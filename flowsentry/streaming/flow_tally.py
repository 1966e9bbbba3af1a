"""Streaming scoring of labelled flows to monitor a model against ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count
from pyspark.sql.types import StructType

from flowsentry.operators.cleaning import drop_incomplete, consolidate_labels
from flowsentry.operators.features import add_ratios, feature_names
from flowsentry.operators.scoring import classify
from flowsentry.sources.model_store import load_model
from flowsentry.sources.tables import Table
from flowsentry.streaming.base import StreamJob

_FLOW_COUNTS_SCHEMA = (
    "label string, prediction string, flow_count bigint, avg_confidence double"
)


class FlowTally(StreamJob):
    """Counts incoming flows by label and prediction, and publishes the counts after each micro-batch.

    State is bounded to one row per (label, prediction) pair, so it never needs eviction. Rate-limit
    the job with the source's ``files_per_batch`` and the ``trigger_seconds`` argument of `start`.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.model = load_model(spark, model_dir)
        self.table = Table(
            spark, f"{job_dir}/tally", schema=StructType.fromDDL(_FLOW_COUNTS_SCHEMA)
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        flows_df = consolidate_labels(
            drop_incomplete(source_df.select(*feature_names(source_df), "label"))
        )
        return (
            classify(add_ratios(flows_df), self.model, ["label"])
            .groupBy("label", "prediction")
            .agg(
                count("*").alias("flow_count"),
                avg("confidence").alias("avg_confidence"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df.repartition(1))

    def result(self) -> DataFrame:
        return self.table.read()
