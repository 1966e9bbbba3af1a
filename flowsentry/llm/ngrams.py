"""Vectorised hashing of character n-grams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsentry.llm.batches import bounded_ranges, flat_bytes

_BYTES_PER_BATCH = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(
    strings: pa.Array, ngram_sizes: Sequence[int], bits: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket (below ``2**bits``) of each n-gram, ordered by row.

    Each string is wrapped in boundary markers so that prefixes and suffixes form distinct n-grams.
    """
    row_indices = [np.empty(0, np.int32)]
    buckets = [np.empty(0, np.int32)]
    sizes = pc.binary_length(strings).to_numpy() + 2
    for start, end in bounded_ranges(sizes, _BYTES_PER_BATCH):
        batch_indices, batch_buckets = _hash_batch(
            strings[start:end], ngram_sizes, bits, seed
        )
        row_indices.append((batch_indices + start).astype(np.int32))
        buckets.append(batch_buckets.astype(np.int32))
    return np.concatenate(row_indices), np.concatenate(buckets)


def _hash_batch(
    strings: pa.Array, ngram_sizes: Sequence[int], bits: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    marked = pc.binary_join_element_wise("\x02", strings.cast(pa.string()), "\x03", "")
    text = flat_bytes(marked)[0].tobytes().decode() + "\0" * max(ngram_sizes)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(marked).to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    remaining_chars = np.cumsum(lengths)[row_indices] - np.arange(len(row_indices))
    hashes = np.full(len(row_indices), seed + 1, np.uint64) << np.uint64(32)
    buckets = []
    for n in range(1, max(ngram_sizes) + 1):
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes + code_points[n - 1 :][: len(row_indices)]) * _MULTIPLIER
        if n in ngram_sizes:
            buckets.append((hashes >> np.uint64(64 - bits)).view(np.int64))
    valid = np.flatnonzero(remaining_chars[:, None] >= sorted(ngram_sizes))
    return (
        row_indices[valid // len(ngram_sizes)],
        np.stack(buckets, axis=1).ravel()[valid],
    )
