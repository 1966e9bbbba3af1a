"""Staging tables stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowsentry.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flowsentry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    fs, hadoop_path = files.get_hadoop_fs_and_path(
        spark, f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"
    )
    hadoop_path = fs.makeQualified(hadoop_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


class StagedRows:
    """A DataFrame materialised once to a scratch directory, which truncates its lineage."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "staged")
        rows.write.mode("append").parquet(self._folder)
        self._schema = rows.schema
        self.rows = self.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the staged data using any session of the same application."""
        return spark.read.schema(self._schema).parquet(self._folder)

    def release(self) -> None:
        """Delete this instance's scratch directory. The staged data cannot be read afterwards."""
        fs, hadoop_path = files.get_hadoop_fs_and_path(
            self.rows.sparkSession, self._folder
        )
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialise a DataFrame and retain it until the application exits."""
    return StagedRows(rows).rows


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly materialise a DataFrame for the duration of the ``with`` block."""
    staging_table = StagedRows(rows)
    try:
        yield staging_table.rows
    finally:
        staging_table.release()
