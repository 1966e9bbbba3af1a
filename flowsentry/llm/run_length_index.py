"""A run-length compressed Burrows-Wheeler transform (BWT) index for passage matching statistics.

The index stores one entry per run of equal symbols in the BWT and samples the suffix array only at
run boundaries (Gagie, Navarro and Prezza, 2018). Its size therefore scales with how much the
passages differ rather than with their length.
"""

from dataclasses import dataclass

import numpy as np

from flowsentry.llm.batches import lengths_to_offsets, ragged_range

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_COMPARISON = 16


@dataclass(frozen=True)
class RunLengthIndex:
    """Stores each BWT run's first row, that row's LF mapping, and two suffix array samples.

    LF-mapping a run's first row gives a row adjacent to the suffix that starts one position before
    another run's last sample. ``match_above`` is the length of their longest common prefix (LCP);
    ``match_below`` is the equivalent for the run's last row.
    """

    run_starts: np.ndarray
    preceding_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    match_above: np.ndarray
    match_below: np.ndarray
    passage_rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, content: np.ndarray, offsets: np.ndarray) -> "RunLengthIndex":
        """Index the passages ``content[offsets[i]:offsets[i + 1]]``."""
        separators = offsets[1:] + np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        symbols = np.full(len(content) + len(offsets), _SEPARATOR, np.uint16)
        symbols[ragged_range(separators - lengths, lengths)] = content + np.uint16(
            _FIRST_BYTE
        )
        symbols[-1] = _END

        suffixes, ranks = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        bounds = np.flatnonzero(np.concatenate([[True], bwt[1:] != bwt[:-1], [True]]))
        first_samples = suffixes[bounds[:-1]]
        last_samples = suffixes[bounds[1:] - 1]

        by_symbol = np.argsort(bwt[bounds[:-1]], kind="stable")
        lf_rows = np.empty(len(by_symbol), np.int64)
        lf_rows[by_symbol] = lengths_to_offsets(np.diff(bounds)[by_symbol])[:-1]
        upper, lower = by_symbol[:-1], by_symbol[1:]
        lcp_above, lcp_below = np.zeros((2, len(by_symbol)), np.int64)
        lcp_above[lower] = lcp_below[upper] = _common_prefix_lengths(
            symbols, (last_samples[upper] - 1) % len(symbols), first_samples[lower] - 1
        )
        samples = first_samples, last_samples
        return cls(
            bounds, lf_rows, *samples, lcp_above, lcp_below, ranks[separators], offsets
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All passages are traversed backwards through the index in one vectorised loop. Within a run,
        adjacent suffixes extend by the same symbol, so the match length grows by one; at a run
        boundary it resets to the LCP with the sampled neighbour. Matches stop at passage ends.
        """
        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths)
        rows = self.passage_rows[longest_first]
        ends = self.offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        statistics = np.empty(self.offsets[-1], np.int64)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n_active in enumerate(active_counts, start=1):
            rows = rows[:n_active]
            runs = np.searchsorted(self.run_starts, rows, "right") - 1
            run_offset = rows - self.run_starts[runs]
            at_end = rows + 1 == self.run_starts[runs + 1]
            lcp_above = np.where(
                run_offset == 0, self.match_above[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                at_end, self.match_below[runs], lcp_below[:n_active] + 1
            )
            statistics[ends[:n_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
            rows = self.preceding_rows[runs] + run_offset
        return statistics


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse. ``symbols`` must end in a unique smallest sentinel.

    Uses prefix doubling: each pass sorts the still-tied suffixes by a prefix twice as long.
    """
    count = len(symbols)
    prefix_length = 2 * _POSITION_BITS // _SYMBOL_BITS
    if count > MAX_SYMBOLS:
        raise ValueError(f"One index takes at most {MAX_SYMBOLS} symbols")
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(count, np.int64)
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + count]
    ranks = np.empty(count, np.int64)
    tied_rows = positions = np.arange(count)
    while len(positions):
        keys = np.sort(keys << _POSITION_BITS | positions)
        positions = keys & MAX_SYMBOLS
        keys = keys >> _POSITION_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = group_ranks = np.maximum.accumulate(
            tied_rows * is_group_start[:-1]
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_rows = tied_rows[tied]
        positions = positions[tied]
        keys = group_ranks[tied] << _POSITION_BITS | ranks[positions + prefix_length]
        prefix_length *= 2
    suffixes = np.empty(count, np.int64)
    suffixes[ranks] = np.arange(count)
    return suffixes, ranks


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_COMPARISON, symbols.dtype))
    windows = np.lib.stride_tricks.sliding_window_view(padded, _SYMBOLS_PER_COMPARISON)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        mismatches = (
            windows[left[active_pairs] + offset]
            != windows[right[active_pairs] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        lengths[active_pairs] = offset + first_mismatch
        active_pairs = active_pairs[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset += _SYMBOLS_PER_COMPARISON
    return lengths
