"""Split texts into passages using minimizers, so that identical byte windows get the same key.

A window's anchor (minimizer) is the position of its 8-byte n-gram with the smallest hash, which
depends only on the window's content. The possible offsets from a window's start to its anchor are
bucketed into bands. Adjacent windows with the same anchor and band form a passage, keyed by a hash
of its core: the bytes common to every window with that anchor and band. Each window belongs to
exactly one passage. Narrower bands give longer cores; with a band of 1 the core is the full window.
"""

from typing import NamedTuple

import numpy as np
import xxhash

_NGRAM_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, offset, length, core hash and full hash."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    cores: np.ndarray
    digests: np.ndarray


def max_band_width(window: int) -> int:
    """Return the band width that gives cores of about half the window length."""
    return (window - min(_NGRAM_BYTES, window)) // 2 + 1


def extract_passages(
    content: np.ndarray, offsets: np.ndarray, window: int, band: int
) -> Passages:
    """Split each text ``content[offsets[i]:offsets[i + 1]]`` into passages.

    Every text must be at least ``window`` bytes long.
    """
    run_starts, anchors = _anchor_runs(content, window)
    run_ends = np.append(run_starts[1:], len(content) - window + 1)

    # A passage also ends where the band changes and where a window would cross a text boundary.
    distances = np.arange(band, window, band)
    band_changes = (anchors[:, None] - distances + 1).ravel()
    run_ids = np.repeat(np.arange(len(run_starts)), len(distances))
    band_changes = band_changes[
        (band_changes > run_starts[run_ids]) & (band_changes < run_ends[run_ids])
    ]
    bounds = np.unique(
        np.concatenate([run_starts, band_changes, offsets, offsets[1:] - window + 1])
    )
    text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid = bounds[:-1] + window <= offsets[text_ids + 1]
    starts = bounds[:-1][valid]
    stops = bounds[1:][valid] + window - 1
    text_ids = text_ids[valid]

    anchor = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    core_starts = anchor - (anchor - starts) // band * band
    core_hashes = _hash_ranges(
        content, core_starts, core_starts - band + 1 + window, seed=1
    )
    digests = _hash_ranges(content, starts, stops, seed=2)
    return Passages(
        text_ids, starts - offsets[text_ids], stops - starts, core_hashes, digests
    )


def _anchor_runs(content: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor of each run of windows that share an anchor."""
    ngram_size = min(_NGRAM_BYTES, window)
    padded = np.append(content, np.zeros(_NGRAM_BYTES, np.uint8))
    ngrams = np.ndarray(len(content), "<u8", padded, strides=(1,))
    ngrams_per_window = window - ngram_size + 1
    num_windows = len(content) - window + 1
    positions = np.arange(_WINDOWS_PER_BATCH + ngrams_per_window, dtype=np.uint64)
    run_starts, anchors, previous_anchor = [], [], -1
    for base in range(0, num_windows, _WINDOWS_PER_BATCH):
        count = min(_WINDOWS_PER_BATCH, num_windows - base) + ngrams_per_window - 1
        hashes = ngrams[base : base + count] << np.uint64(
            8 * (_NGRAM_BYTES - ngram_size)
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes &= ~_POSITION_MASK
        hashes |= positions[:count]
        anchor = (_sliding_minimum(hashes, ngrams_per_window) & _POSITION_MASK).view(
            np.int64
        )
        changes = np.flatnonzero(np.diff(anchor, prepend=previous_anchor - base) != 0)
        run_starts.append(changes + base)
        anchors.append(anchor[changes] + base)
        previous_anchor = anchor[-1] + base
    return np.concatenate(run_starts), np.concatenate(anchors)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_ranges(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    text = content.tobytes()
    spans = zip(starts.tolist(), stops.tolist())
    hashes = [xxhash.xxh3_64_intdigest(text[start:stop], seed) for start, stop in spans]
    return np.array(hashes, np.uint64).view(np.int64)
