"""Bit-parallel traversal of shallow decision trees, 64 flows per word.

Each split predicate, such as "feature 3 < 7", is evaluated into a bitmap with one bit per flow and
shared by all trees. A split then costs a few bitmap operations instead of per-flow comparisons.
"""

import numpy as np

# The path-to-leaf lookup table covers every possible path, so it doubles in size with each level.
MAX_DEPTH = 12

_ALL_BITS = ~np.uint64(0)


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1)
    words = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def bin_answers(bins: np.ndarray, bin_count: int) -> np.ndarray:
    """Build a range-encoded bitmap index over the binned features.

    Row ``limit * len(bins) + feature`` marks the flows where ``bins[feature] <= limit``.
    """
    bit_count = (bin_count - 1).bit_length()
    bitmaps = np.empty((1 << bit_count, len(bins), -(-bins.shape[1] // 64)), np.uint64)
    bitmaps[0] = all_flows = pack_bits(np.ones(bins.shape[1], bool))
    for bit in range(bit_count):
        is_clear = pack_bits(bins & (1 << bit)) ^ all_flows
        lower_bitmaps = bitmaps[: 1 << bit]
        np.bitwise_or(lower_bitmaps, is_clear, out=bitmaps[1 << bit : 2 << bit])
        lower_bitmaps &= is_clear
    return bitmaps.reshape(len(bins) << bit_count, -1)


class TreePaths:
    """Root-to-leaf paths of a tree. Bit ``d`` of a path ID is the branch taken at depth ``d``.

    ``children`` has one column per node with its no and yes child; a leaf points to itself.
    ``bitmap_indices`` maps each split to its predicate bitmap. ``ends`` maps path IDs to leaves.
    """

    def __init__(self, children: np.ndarray, bitmap_indices: np.ndarray) -> None:
        is_split = children[0] != np.arange(children.shape[1])
        self.ends = nodes = np.zeros(1, np.intp)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while (
            len(splits := is_split[nodes].nonzero()[0])
            and len(self._levels) < MAX_DEPTH
        ):
            self._levels.append((splits, bitmap_indices[nodes[splits]]))
            nodes = children.take(nodes[splits], axis=1).ravel()
            self.ends = children.take(self.ends, axis=1).ravel()
        self.too_deep = len(splits) > 0

    def taken(self, bitmaps: np.ndarray, flow_count: int) -> np.ndarray:
        """Return the path ID of each flow, using the smallest dtype that fits."""
        word_count = bitmaps.shape[1]
        node_masks = np.full((1, word_count), _ALL_BITS)
        yes_by_depth = np.empty((len(self._levels), word_count), np.uint64)
        for depth, (splits, bitmap_indices) in enumerate(self._levels):
            child_masks = np.empty((2 * len(splits), word_count), np.uint64)
            no_masks = node_masks.take(splits, 0, child_masks[: len(splits)], "clip")
            yes_masks = bitmaps.take(
                bitmap_indices, 0, child_masks[len(splits) :], "clip"
            )
            yes_masks &= no_masks
            no_masks ^= yes_masks
            np.bitwise_or.reduce(yes_masks, axis=0, out=yes_by_depth[depth])
            node_masks = child_masks
        path_ids = np.zeros(word_count * 64, np.min_scalar_type(len(self.ends) - 1))
        for bits in np.unpackbits(yes_by_depth.view(np.uint8), axis=1)[::-1]:
            path_ids += path_ids
            path_ids += bits
        return path_ids[:flow_count]
