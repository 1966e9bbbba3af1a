"""Read and write binary shard files on shared storage from Spark tasks.

Each task writes to a unique hidden temporary file and renames it on completion, so a lost executor
leaves no partial shard and a retry overwrites the shard instead of duplicating it. The folder's
manifest table is committed only after all tasks succeed and is the sole source of truth for readers.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from flowsentry.llm.frames import shuffle_partitions
from flowsentry.session import ship_package
from flowsentry.sources import files

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its full URI. Raise ``FileExistsError`` if it is not empty."""
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = files.get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return files.resolve_uri(spark, folder)


@contextmanager
def create_shard(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` if the block succeeds."""
    fs, path = files.get_arrow_fs_and_path(folder)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    fs, path = files.get_arrow_fs_and_path(uri)
    return fs.open_input_file(path)


def commit_manifest(shards: DataFrame, folder: str) -> DataFrame:
    """Run the shard-writing tasks, save their output rows as the manifest, and return it."""
    shards.write.parquet(f"{folder}/manifest")
    return read_manifest(shards.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's manifest: one row per ``file``, with its full URI in ``address``."""
    manifest = spark.read.parquet(f"{files.escape_glob(folder)}/manifest")
    uri = concat_ws("/", lit(files.resolve_uri(spark, folder)), "file")
    return manifest.withColumn("address", uri)


def read_shards(
    manifest: DataFrame,
    read_fn: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute manifest rows evenly across tasks and read each shard with ``read_fn``."""
    spark = manifest.sparkSession
    ship_package(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_fn(shard)

    partitioned = manifest.repartitionByRange(shuffle_partitions(spark), "file")
    return partitioned.mapInArrow(read_partition, schema)
