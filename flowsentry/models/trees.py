"""Common in-memory representation of gradient-boosted tree and random forest classifiers.

Inputs are matrices of shape (n_features, n_flows), matching Arrow's columnar layout.
"""

from dataclasses import dataclass, replace
from enum import StrEnum
from functools import cached_property

import numpy as np

from flowsentry.models.bit_paths import TreePaths, pack_bits
from flowsentry.schema import DEFAULT_MODEL_VERSION

LEAF = -1
# Every scoring task holds the whole model in memory.
MAX_MODEL_BYTES = 512 * 1024 * 1024
# Node indices fit in a uint8 for trees up to this size.
_SMALL_TREE_NODES = 256
# Number of traversal steps to run before filtering out flows that have reached a leaf.
_STEPS_PER_CHECK = 3
# Limits memory use: the masks shared across trees take one bit per split condition per flow.
_MAX_SPLIT_CONDITIONS = 16_384
# A `Router` evaluates every split, whereas traversal only evaluates those on a flow's path.
_MAX_ROUTED_NODES = 4_096


class LinkFunction(StrEnum):
    """Function that converts per-class sums of leaf values to probabilities."""

    SOFTMAX = "softmax"
    IDENTITY = "identity"


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as parallel arrays indexed by node; the root is node 0.

    Values below ``threshold`` go to ``yes``, NaN to ``missing`` and all others to ``no``.
    ``value`` has one column per class the tree contributes to, starting at ``first_class``.
    It has one row per node, unless ``value_row`` maps nodes to rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    missing: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    first_class: int
    boost_round: int
    value_row: np.ndarray | None = None

    @property
    def classes(self) -> range:
        """Indices of the classes this tree contributes to."""
        return range(self.first_class, self.first_class + self.value.shape[1])

    @property
    def children(self) -> np.ndarray:
        """Child indices per node: ``no`` in row 0, ``yes`` in row 1. Leaves point to themselves."""
        return np.where(
            self.feature == LEAF, np.arange(len(self.feature)), [self.no, self.yes]
        )

    def values_of(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the value row for each of the given nodes."""
        return self.value[nodes if self.value_row is None else self.value_row[nodes]]

    def with_distinct_values(self) -> "Tree":
        """Return a copy with deduplicated value rows. Most forest leaves vote for one class."""
        value = np.ascontiguousarray(self.values_of())
        rows = value.view(f"V{value[0].nbytes}").ravel()
        _, unique_indices, value_row = np.unique(
            rows, return_index=True, return_inverse=True
        )
        return replace(
            self, value=value[unique_indices], value_row=value_row.astype(np.int32)
        )

    def in_feature_units(self, bin_edges: list[np.ndarray]) -> "Tree":
        """Return a copy with bin-index thresholds replaced by the lower edges of those bins."""
        is_split = self.feature != LEAF
        threshold = np.zeros(len(self.feature))
        offsets = np.cumsum([0, *map(len, bin_edges)])[self.feature[is_split]]
        threshold[is_split] = np.concatenate(bin_edges)[
            offsets + self.threshold[is_split] - 1
        ]
        return replace(self, threshold=threshold, value=self.value.astype(float))

    def goes_yes(self, node: int, inputs: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the flows that ``node`` would route to its ``yes`` child."""
        values = inputs[self.feature[node]]
        threshold = self.threshold[node]
        return _is_below(values, threshold, self.missing[node] == self.yes[node])

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index for each flow."""
        if len(self.feature) <= _SMALL_TREE_NODES:
            return np.broadcast_to(self._select_leaves(0, inputs), inputs.shape[1])
        return self.walk(inputs, np.arange(inputs.shape[1]))

    def walk(self, inputs: np.ndarray, flows: np.ndarray) -> np.ndarray:
        """Return leaf indices for the given flows, evaluating only the splits on their paths."""
        is_split = self.feature != LEAF
        edges = np.where(
            is_split, [self.no, self.yes, self.missing], np.arange(len(is_split))
        )
        edges = edges.T.ravel()
        offsets = self.feature.astype(np.intp) * is_split * inputs.shape[1]
        leaves, node = np.zeros((2, len(flows)), np.intp)
        inputs = inputs.ravel()
        active = np.arange(len(flows))
        while len(flows):
            for _ in range(_STEPS_PER_CHECK):
                values = inputs.take(
                    offsets.take(node, mode="clip") + flows, mode="clip"
                )
                branch = (values < self.threshold.take(node, mode="clip")).view(
                    np.uint8
                )
                branch += 2 * np.isnan(values).view(np.uint8)
                node = edges.take(3 * node + branch, mode="clip")
            leaves[active] = node
            pending = np.flatnonzero(is_split.take(node))
            flows = flows.take(pending)
            node = node.take(pending)
            active = active.take(pending)
        return leaves

    def add_to(self, outputs: np.ndarray, inputs: np.ndarray) -> None:
        """Add each flow's leaf values to the matching class rows of ``outputs`` in place."""
        class_rows = slice(self.classes.start, self.classes.stop)
        leaves = self.leaves(inputs)
        value_rows = leaves if self.value_row is None else self.value_row.take(leaves)
        outputs[class_rows] += self.value.T.take(value_rows, axis=1)

    def _select_leaves(self, node: int, inputs: np.ndarray) -> np.ndarray:
        """Evaluate every split for every flow; faster than random access for small trees."""
        if self.feature[node] == LEAF:
            return np.uint8(node)
        yes_leaves = self._select_leaves(self.yes[node], inputs)
        no_leaves = self._select_leaves(self.no[node], inputs)
        return no_leaves ^ (
            self.goes_yes(node, inputs).view(np.uint8) * (yes_leaves ^ no_leaves)
        )


class Router:
    """Evaluate a tree using condition masks shared across trees; see `flowsentry.models.bit_paths`.

    ``ends`` maps each path to its leaf. Trees that are too deep fall back to regular traversal.
    """

    def __init__(self, tree: Tree, condition_ids: np.ndarray) -> None:
        self.tree = tree
        self._paths = TreePaths(tree.children, condition_ids)
        self.ends = (
            np.arange(len(tree.feature)) if self._paths.too_deep else self._paths.ends
        )

    def paths(self, inputs: np.ndarray, condition_masks: np.ndarray) -> np.ndarray:
        """Return each flow's index into ``ends``."""
        if self._paths.too_deep:
            return self.tree.leaves(inputs)
        return self._paths.taken(condition_masks, inputs.shape[1])

    def add_to(
        self, outputs: np.ndarray, inputs: np.ndarray, condition_masks: np.ndarray
    ) -> None:
        """Add leaf values to ``outputs`` like `Tree.add_to`, using the shared condition masks."""
        paths = self.paths(inputs, condition_masks)
        for class_index, values in zip(
            self.tree.classes, self.tree.values_of(self.ends).T
        ):
            outputs[class_index] += values.take(paths, mode="clip")


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble with ``features`` in input order and ``classes`` sorted by code point.

    A model whose arrays exceed ``max_bytes`` is not sent to the executors.
    """

    features: tuple[str, ...]
    classes: tuple[str, ...]
    trees: tuple[Tree, ...]
    link: LinkFunction
    version: str = DEFAULT_MODEL_VERSION
    max_bytes: int = MAX_MODEL_BYTES

    @property
    def size_in_bytes(self) -> int:
        """Total memory used by the trees' arrays."""
        fields = (field for tree in self.trees for field in vars(tree).values())
        return sum(field.nbytes for field in fields if isinstance(field, np.ndarray))

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Return the summed leaf values, one row per class."""
        outputs = np.zeros((len(self.classes), inputs.shape[1]))
        if self._shared_questions is None:
            for tree in self.trees:
                tree.add_to(outputs, inputs)
            return outputs
        conditions, routers = self._shared_questions
        masks = np.empty((len(conditions), -(-inputs.shape[1] // 64)), np.uint64)
        for row, (feature, threshold, include_nan) in enumerate(conditions):
            masks[row] = pack_bits(
                _is_below(inputs[feature], np.float64(threshold), include_nan)
            )
        for router in routers:
            router.add_to(outputs, inputs, masks)
        return outputs

    def probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Convert the raw scores from `outputs` to class probabilities."""
        return (
            softmax(outputs)
            if self.link == LinkFunction.SOFTMAX
            else outputs / _sum_over_classes(outputs)
        )

    @cached_property
    def _shared_questions(
        self,
    ) -> tuple[list[tuple[int, float, bool]], list[Router]] | None:
        """Distinct split conditions and per-tree routers, or None if a size limit is exceeded."""
        id_map: dict[tuple[int, float, bool], int] = {}
        routers = []
        for tree in self.trees:
            is_split, condition_ids = tree.feature != LEAF, np.zeros(
                len(tree.feature), np.intp
            )
            fields = tree.feature, tree.threshold, tree.missing == tree.yes
            conditions = zip(*(field[is_split].tolist() for field in fields))
            condition_ids[is_split] = [
                id_map.setdefault(cond, len(id_map)) for cond in conditions
            ]
            if (
                len(id_map) > _MAX_SPLIT_CONDITIONS
                or len(condition_ids) > _MAX_ROUTED_NODES
            ):
                return None
            routers.append(Router(tree, condition_ids))
        return list(id_map), routers


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities, one row per class."""
    weights = np.exp(margins - margins.max(axis=0))
    return weights / _sum_over_classes(weights)


def _is_below(values: np.ndarray, threshold: float, include_nan: bool) -> np.ndarray:
    return ~(values >= threshold) if include_nan else values < threshold


def _sum_over_classes(scores: np.ndarray) -> np.ndarray:
    """Sum in class order. With ``ndarray.sum``, the order and rounding depend on batch size."""
    return sum(scores)
