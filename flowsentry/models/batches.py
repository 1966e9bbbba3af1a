"""Convert between Arrow batches and the matrices used by tree models (one column per flow)."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

ROWS_PER_BLOCK = 60_000


def blocks(
    batches: Batches, min_rows: int = ROWS_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Concatenate Spark's batches into blocks large enough to amortise per-tree-node overhead."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def pack(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix column into one binary value, which Spark transfers faster than a list."""
    arrow_type = pa.binary(len(matrix) * matrix.itemsize)
    buffer = pa.py_buffer(matrix.T.tobytes())
    return pa.Array.from_buffers(arrow_type, matrix.shape[1], [None, buffer]).cast(
        pa.binary()
    )


def unpack(values: pa.Array, dtype: type) -> np.ndarray:
    """Restore a matrix encoded by `pack`. ``values`` must be a column of a batch from `blocks`."""
    buffer = values.buffers()[2][: values.total_values_length]
    return np.frombuffer(buffer, dtype).reshape(len(values), -1).T.copy()


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress a sparse integer array into a bitmap followed by the downcast nonzero values."""
    nonzero_mask = numbers.ravel() != 0
    nonzero_values = numbers.ravel().compress(nonzero_mask)
    dtype = np.min_scalar_type(-1 - int(np.abs(nonzero_values).max(initial=0)))
    return np.packbits(nonzero_mask).tobytes() + nonzero_values.astype(dtype).tobytes()


def decompress_array(data: bytes, shape: tuple[int, ...]) -> np.ndarray:
    """Decompress `squeeze` output. The dtype stays narrow, so accumulate into a wider array."""
    size = math.prod(shape)
    bitmap = np.frombuffer(data, np.uint8, -(-size // 8))
    nonzero_idx = np.flatnonzero(np.unpackbits(bitmap, count=size).view(bool))
    itemsize = (len(data) - len(bitmap)) // len(nonzero_idx) if len(nonzero_idx) else 1
    values = np.zeros(size, f"i{itemsize}")
    values[nonzero_idx] = np.frombuffer(data[len(bitmap) :], values.dtype)
    return values.reshape(shape)
