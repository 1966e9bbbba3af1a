"""Executor-side NumPy routines that `flowsentry.models.forest` runs on blocks of rows.

Counts are integers, so they do not depend on row or task order. They are stored sparsely, only for
the (node, class) pairs that occur, since most nodes of a deep tree hold few rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType, LongType

from flowsentry.models.batches import Batches, squeeze, decompress_array
from flowsentry.models.binned_blocks import Block, read_blocks, uniform
from flowsentry.models.trees import LEAF, Tree
from flowsentry.schema import build_schema

PARTIAL_COUNTS_SCHEMA = build_schema(
    tree=LongType(), part=LongType(), pairs=BinaryType(), counts=BinaryType()
)
SPLITS_SCHEMA = build_schema(
    tree=LongType(), part=LongType(), tests=BinaryType(), counts=BinaryType()
)

# A tree's open nodes are shuffled in parts of this size to bound reducer memory.
NODES_PER_PART = 256

_POISSON_CDF = np.cumsum(
    [1 / (math.e * math.factorial(draws)) for draws in range(9)]
).tolist()
# Relative gains below this tolerance are treated as rounding error.
_MIN_GAIN = 1e-14
# Traverse trees in chunks small enough for the working arrays to fit in the CPU cache.
_FLOWS_PER_TRAVERSAL = 12_000


class GrowingTree(NamedTuple):
    """A partially built tree. ``candidates`` has one row of candidate features per open node."""

    tree: Tree
    open_nodes: np.ndarray
    candidates: np.ndarray


def bootstrap_weights(keys: np.ndarray, seed: int, tree_id: int) -> np.ndarray:
    """Return each row's Poisson bootstrap sample count for the given tree."""
    random_values = uniform(keys, seed % 2**64, tree_id)
    return sum(
        (random_values >= threshold).view(np.uint8) for threshold in _POISSON_CDF
    )


def route_to_nodes(tree: Tree, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the node that each selected row reaches, like `Tree.walk`.

    The tree must split on bins and store each no child immediately after its yes child.

    Each node is packed into one integer holding its feature's offset in ``bins`` and the next node.
    Adding a bin to the low byte carries, selecting the no child, unless it is below the threshold.
    """
    is_split = tree.feature != LEAF
    node_ids = np.arange(len(tree.feature))
    targets = np.where(
        is_split, (tree.no.astype(np.int64) << 8) - tree.threshold, node_ids << 8
    )
    shift = len(node_ids).bit_length() + 8
    transitions = (
        tree.feature.astype(np.int64) * is_split * bins.shape[1]
    ) << shift | targets
    depth, level = 0, node_ids[:1]
    while len(level := level[is_split[level]]):
        depth = depth + 1
        level = np.concatenate([tree.yes[level], tree.no[level]])

    leaves = np.zeros(len(row_indices), np.int64)
    for start in range(0, len(row_indices), _FLOWS_PER_TRAVERSAL):
        chunk, nodes = (
            arr[start : start + _FLOWS_PER_TRAVERSAL] for arr in (row_indices, leaves)
        )
        for _ in range(depth):
            transition = transitions.take(nodes, mode="wrap")
            np.right_shift(transition, shift, out=nodes)
            nodes += chunk
            transition &= (1 << shift) - 1
            transition += bins.take(nodes, mode="wrap")
            np.right_shift(transition, 8, out=nodes)
    return leaves


@dataclass(frozen=True)
class LevelPass:
    """One pass over the training rows, which splits the open nodes of all trees."""

    seed: int
    bins: int
    class_weights: np.ndarray
    growing: dict[int, GrowingTree]
    nodes_per_part: int

    def count_classes(self, batches: Batches) -> Batches:
        """Map side: count the sampled rows by node, class, candidate feature and bin."""
        for block in read_blocks(batches):
            for tree_id in self.growing:
                if parts := list(self._count(block, tree_id)):
                    yield pa.RecordBatch.from_pylist(parts)

    def choose_splits(self, partial_counts: pa.Table) -> pa.Table:
        """Reduce side: choose the split that minimizes Gini impurity for each node of a part."""
        tree_id, part = (partial_counts[name][0].as_py() for name in ("tree", "part"))
        start = part * self.nodes_per_part
        candidates = self.growing[tree_id].candidates[
            start : start + self.nodes_per_part
        ]
        pairs, counts = self._merge(partial_counts, candidates.shape[1])
        nodes, classes = np.divmod(
            pairs - start * len(self.class_weights), len(self.class_weights)
        )
        yes_counts = counts.cumsum(axis=2).reshape(len(pairs), 1, -1)
        split_counts = np.concatenate(
            [yes_counts, yes_counts[:, :, -1:] - yes_counts], axis=1
        )

        totals, square_sums = np.zeros((2, len(candidates), *split_counts.shape[1:]))
        for class_index in np.unique(classes):
            class_nodes = nodes[classes == class_index]
            weights = (
                split_counts[classes == class_index] * self.class_weights[class_index]
            )
            totals[class_nodes] += weights
            square_sums[class_nodes] += np.square(weights)
        purity = (square_sums / np.maximum(totals, 1)).sum(axis=1)
        best = purity.argmax(axis=1)
        has_gain = purity.max(axis=1) > purity[:, -1] * (1 + _MIN_GAIN)

        feature = candidates[np.arange(len(best)), best // self.bins]
        splits = np.column_stack(
            [np.where(has_gain, feature, LEAF), best % self.bins + 1]
        )
        child_counts = np.zeros((len(best), 2, len(self.class_weights)), np.int64)
        child_counts[nodes, :, classes] = split_counts[
            np.arange(len(pairs)), :, best[nodes]
        ]
        fields = tree_id, part, splits.astype(np.int32).tobytes(), squeeze(child_counts)
        return pa.Table.from_pylist([dict(zip(SPLITS_SCHEMA.names, fields))])

    def read_splits(
        self, split_bytes: bytes, count_bytes: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a part into each node's feature (or `LEAF`), threshold and child class counts."""
        splits = np.frombuffer(split_bytes, np.int32).reshape(-1, 2)
        return splits, decompress_array(
            count_bytes, (len(splits), 2, len(self.class_weights))
        )

    def _count(self, block: Block, tree_id: int) -> Iterator[dict]:
        tree, open_nodes, candidates = self.growing[tree_id]
        draws = bootstrap_weights(block.keys, self.seed, tree_id)
        class_count = len(self.class_weights)
        slot_by_node = np.full(len(tree.feature), -1)
        slot_by_node[open_nodes] = np.arange(len(open_nodes))
        row_indices = np.flatnonzero(draws > 0)
        slots = slot_by_node.take(route_to_nodes(tree, block.bins, row_indices))
        in_open_node = np.flatnonzero(slots >= 0)
        row_indices = row_indices.take(in_open_node)
        slots = slots.take(in_open_node)

        row_pairs = slots * class_count + block.class_index.take(row_indices)
        occurs = np.bincount(row_pairs) > 0
        pairs = np.flatnonzero(occurs)
        offsets = ((occurs.cumsum() - 1) * self.bins).take(row_pairs)
        weights = (draws.take(row_indices) * block.copies.take(row_indices)).astype(
            float
        )
        counts = np.empty((len(pairs), candidates.shape[1], self.bins))
        for candidate_index, starts in enumerate(
            candidates.T.astype(np.intp) * len(block.keys)
        ):
            cells = offsets + block.bins.take(
                starts.take(slots) + row_indices, mode="clip"
            )
            sums = np.bincount(cells, weights, len(pairs) * self.bins)
            counts[:, candidate_index] = sums.reshape(-1, self.bins)

        parts = pairs // (class_count * self.nodes_per_part)
        for part in np.unique(parts).tolist():
            part_slice = slice(*parts.searchsorted([part, part + 1]))
            fields = (
                tree_id,
                part,
                pairs[part_slice].tobytes(),
                squeeze(counts[part_slice]),
            )
            yield dict(zip(PARTIAL_COUNTS_SCHEMA.names, fields))

    def _merge(
        self, partial_counts: pa.Table, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        block_pairs = [
            np.frombuffer(buf, np.int64) for buf in partial_counts["pairs"].to_pylist()
        ]
        pairs = np.unique(np.concatenate(block_pairs))
        counts = np.zeros((len(pairs), width, self.bins), np.int64)
        for keys, buf in zip(block_pairs, partial_counts["counts"].to_pylist()):
            counts[pairs.searchsorted(keys)] += decompress_array(
                buf, (len(keys), width, self.bins)
            )
        return pairs, counts
