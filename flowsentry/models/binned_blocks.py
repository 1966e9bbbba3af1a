"""Binned training data stored in blocks for iterative training.

Spark serialises rows one at a time when sending them to Python, which costs more than training on
them. Each row of this table therefore holds the arrays for many thousands of flows.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from flowsentry.models.batches import Batches, blocks, pack, unpack
from flowsentry.schema import build_schema
from flowsentry.session import ship_package
from flowsentry.sources.scratch import StagedRows

BYTES_PER_BLOCK = 6 << 20

_PASS_SETTINGS = {
    # Every pass has the same query shape, so adaptive re-planning would only add overhead.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # One task per staged file preserves the original partition balance.
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # These rows are too large to buffer thousands at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    # Margins and keys compress poorly, and no reader uses column statistics for data skipping.
    "spark.sql.parquet.compression.codec": "none",
    "parquet.column.statistics.enabled": "false",
}


class Block(NamedTuple):
    """Training arrays with rows along the last axis. Each row represents ``copies`` flows."""

    class_index: np.ndarray
    copies: np.ndarray
    keys: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    def to_batch(self) -> pa.RecordBatch:
        """Serialise the block as a single-row record batch."""
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in self._asdict().items()}
        )


_BLOCK_SCHEMA = build_schema(**dict.fromkeys(Block._fields, BinaryType()))


def read_blocks(batches: Batches) -> Iterator[Block]:
    """Deserialise blocks written by `Block.to_batch`. The arrays are read-only."""
    dtypes = (np.int32, np.int64, np.int64, np.uint8, np.float32)
    for row in (row for batch in batches for row in zip(*batch.columns)):
        arrays = [
            np.frombuffer(value.as_buffer(), dtype) for value, dtype in zip(row, dtypes)
        ]
        yield Block(
            *arrays[:3], *(matrix.reshape(-1, len(arrays[0])) for matrix in arrays[3:])
        )


def with_bins(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Replace the ``inputs`` column with ``bins``, a one-byte bin index per feature."""
    ship_package(rows.sparkSession)
    schema = StructType([*rows.drop("inputs").schema, *build_schema(bins=BinaryType())])
    return rows.mapInArrow(partial(_bin_rows, cuts), schema)


def uniform(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Return a pseudorandom value in [0, 1) per row, determined only by its key and the seeds."""
    hashes = keys.view(np.uint64) * _random_odd_uint64(seeds)
    hashes >>= 44
    return hashes.astype(np.int32).astype(np.float32) * 2.0**-20


class BinnedBlocks:
    """Caches rows of ``class_index``, ``copies``, ``key`` and ``bins`` as ``blocks``.

    Blocks preserve partitioning and survive executor loss. Rows get ``margin_count`` zero margins.
    """

    def __init__(
        self, rows: DataFrame, feature_count: int, margin_count: int = 0
    ) -> None:
        self._session = rows.sparkSession.newSession()
        for key, value in _PASS_SETTINGS.items():
            self._session.conf.set(key, value)
        rows_per_block = max(
            BYTES_PER_BLOCK // (20 + feature_count + 4 * margin_count), 1
        )
        to_blocks = partial(_to_blocks, rows_per_block, margin_count)
        self._stored = StagedRows(rows)
        self.blocks = (
            self._stored.read(self._session)
            .mapInArrow(to_blocks, _BLOCK_SCHEMA)
            .persist()
        )

    def rewrite(self, transform: Callable[[Batches], Batches]) -> None:
        """Apply ``transform`` to the blocks and replace them with the staged result."""
        staged = StagedRows(self.blocks.mapInArrow(transform, _BLOCK_SCHEMA))
        self.release()
        self._stored, self.blocks = staged, staged.read(self._session).persist()

    def release(self) -> None:
        """Unpersist the cached blocks and release the staged rows."""
        self.blocks.unpersist()
        self._stored.release()


@lru_cache(maxsize=1024)
def _random_odd_uint64(seeds: tuple[int, ...]) -> np.uint64:
    return np.random.SeedSequence(seeds).generate_state(1, np.uint64)[0] | np.uint64(1)


def _bin_rows(cuts: list[np.ndarray], batches: Batches) -> Batches:
    for batch in batches:
        inputs = batch["inputs"].flatten().to_numpy().reshape(-1, len(cuts)).T
        bins = [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(cuts, inputs)
        ]
        yield batch.drop_columns("inputs").append_column(
            "bins", pack(np.array(bins, np.uint8))
        )


def _to_blocks(size: int, margin_count: int, batches: Batches) -> Batches:
    for rows in blocks(batches, size):
        arrays = [rows[name].to_numpy() for name in ("class_index", "copies", "key")]
        arrays += [
            unpack(rows["bins"], np.uint8),
            np.zeros((margin_count, len(rows)), np.float32),
        ]
        block_count = max(round(len(rows) / size), 1)
        for parts in zip(
            *(np.array_split(array, block_count, axis=-1) for array in arrays)
        ):
            yield Block(*parts).to_batch()
