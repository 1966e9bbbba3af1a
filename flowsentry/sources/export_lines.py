"""Read Latin-1 files line by line, dividing large files into splits that are read in parallel.

Spark's built-in readers skip files whose names begin with ``_`` or ``.``, and its CSV reader skips
whitespace-only lines. Sensors write both, so tasks open the listed files directly through Arrow.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flowsentry.operators.relational import task_count
from flowsentry.session import ship_package
from flowsentry.sources import files

ENCODING = "ISO-8859-1"
_BLOCK_BYTES = 8 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def read_headers(files_df: DataFrame) -> DataFrame:
    """Read each file's ``header`` (first non-empty line), its end offset and the file ``size``.

    Files without a non-empty line are omitted.
    """
    ship_package(files_df.sparkSession)
    schema = "file string, header string, header_end long, size long"
    return files_df.mapInArrow(_read_header_batches, schema)


def read_data_lines(headers: DataFrame) -> DataFrame:
    """Return ``file``, byte ``position`` and ``text`` for each non-empty line after the header.

    ``headers`` is the output of `read_headers`.
    """
    spark = headers.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    total_bytes = headers.agg(F.sum("size")).first()[0] or 1
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = task_count(
        total_bytes, parallelism, _MIN_BYTES_PER_TASK, max_partition_bytes
    )
    split_size = -(-total_bytes // num_tasks)
    splits = headers.select(
        "file", expr(f"explode(sequence(header_end, size, {split_size})) AS start")
    )
    splits = splits.withColumn("end", col("start") + split_size).repartition(num_tasks)
    return splits.mapInArrow(
        _read_file_splits, "file string, position long, text string"
    )


def _open(uri: str) -> io.BufferedReader:
    fs, path = files.get_arrow_fs_and_path(uri)
    return io.BufferedReader(fs.open_input_file(path))


def _read_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        with _open(uri) as stream:
            lines = (line.removesuffix(b"\n").removesuffix(b"\r") for line in stream)
            if header := next(filter(None, lines), b"").decode(ENCODING):
                offsets = {"header_end": stream.tell(), "size": stream.raw.size()}
                yield pa.RecordBatch.from_pylist(
                    [{"file": uri, "header": header} | offsets]
                )


def _read_file_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each split, even if they extend past its end."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open(split["file"]) as stream:
            stream.seek(split["start"] - 1)
            stream.readline()
            while block := stream.read(
                min(max(split["end"] - stream.tell(), 0), _BLOCK_BYTES)
            ):
                block += b"" if block.endswith(b"\n") else stream.readline()
                yield _split_lines(split["file"], stream.tell() - len(block), block)


def _split_lines(uri: str, offset: int, block: bytes) -> pa.RecordBatch:
    positions = np.append(
        0, np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n")) + 1
    )
    content = block.replace(b"\r\n", b"\n").removesuffix(b"\r").decode(ENCODING)
    lines = pc.split_pattern(pa.array([content]), "\n").values
    columns = {
        "file": pa.repeat(uri, len(lines)),
        "position": offset + positions,
        "text": lines,
    }
    return pa.record_batch(columns).filter(pc.not_equal(lines, ""))
