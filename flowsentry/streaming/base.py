"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    On restart, Spark replays the in-flight micro-batch. `process` must therefore be idempotent,
    whether a previous attempt wrote none, some or all of its output.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, source_df: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger or, by default, an available-now trigger."""
        writer = self.prepare(source_df).writeStream.outputMode(self.output_mode)
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        checkpoint_dir = f"{self.folder}/checkpoint"
        return writer.foreachBatch(self.process).start(
            checkpointLocation=checkpoint_dir
        )

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(source_df).awaitTermination()
        return self.result()
