"""Readers for a data folder's input tables, each a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowsentry.schema import INPUT_SCHEMAS
from flowsentry.sources import files

# Streams process a backlog in micro-batches of this size, so a restart repeats at most one batch.
FILES_PER_BATCH = 1_000


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, empty_if_absent: bool = False
) -> DataFrame:
    """Read an input table with its declared schema."""
    path = get_input_path(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if empty_if_absent and not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week old."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at ``path``, at most ``files_per_batch`` per micro-batch."""
    fs, hadoop_path = files.get_hadoop_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        # File stream sources accept only folders and globs, so match a single file with a glob.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(path)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table with its declared schema."""
    return stream_parquet(
        spark, get_input_path(data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )
