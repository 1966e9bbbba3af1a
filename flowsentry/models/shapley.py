"""Exact Shapley values of a tree ensemble for a batch of flows.

The value of a feature subset is the output obtained by following the flow at splits on those
features and taking the cover-weighted mean of both children at all others (Lundberg et al., 2020).
For a leaf with value ``v``, let ``z[k]`` be the fraction of cover that satisfies the splits on
feature ``k`` along its path and ``o[k]`` be 1 if the flow satisfies them. Feature ``j`` contributes

    v * (o[j] - z[j]) * integral over t in [0, 1] of product over k != j of (z[k] + t*(o[k] - z[k]))

The integrand is a polynomial, so Gauss-Legendre quadrature gives the integral exactly. It depends
on the flow only through the bits ``o`` and is computed once per bit pattern.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

from flowsentry.models.trees import LEAF, Tree, TreeEnsemble

# Up to this many features per path, enumerating all patterns is faster than finding distinct ones.
_TABULATED_FEATURES = 8

# Maps each feature on a path to the cover fraction and the mask of flows that satisfy its splits.
Path = dict[int, tuple[float, np.ndarray]]


def base_value(model: TreeEnsemble, class_index: int) -> float:
    """Return the value of the empty feature subset: the class's mean output in training."""
    total = 0.0
    for tree, values in _trees_for_class(model, class_index):
        is_leaf = tree.feature == LEAF
        total += (values[is_leaf] * tree.cover[is_leaf]).sum() / tree.cover[0]
    return float(total)


def shapley_values(
    model: TreeEnsemble, class_index: int, inputs: np.ndarray
) -> np.ndarray:
    """Return each feature's contribution to one class's output, in the shape of ``inputs``."""
    contributions = np.zeros(inputs.shape)
    for tree, values in _trees_for_class(model, class_index):
        for leaf, path in _leaf_paths(tree, 0, {}, inputs):
            if path and values[leaf]:
                cover_fractions, masks = zip(*path.values())
                patterns, pattern_indices = _encode_patterns(masks)
                attributions = values[leaf] * _shapley_weights(
                    np.array(cover_fractions), patterns
                )
                for feature, attribution in zip(path, attributions):
                    contributions[feature] += attribution.take(pattern_indices)
    return contributions


def _trees_for_class(
    model: TreeEnsemble, class_index: int
) -> Iterator[tuple[Tree, np.ndarray]]:
    for tree in model.trees:
        if class_index in tree.classes:
            yield tree, tree.values_of()[:, class_index - tree.first_class]


def _leaf_paths(
    tree: Tree, node: int, path: Path, inputs: np.ndarray
) -> Iterator[tuple[int, Path]]:
    feature = tree.feature[node]
    if feature == LEAF:
        yield node, path
        return
    cover_fraction, mask = path.get(feature, (1.0, True))
    goes_yes = tree.goes_yes(node, inputs)
    for child, branch_mask in ((tree.yes[node], goes_yes), (tree.no[node], ~goes_yes)):
        path_entry = (
            cover_fraction * tree.cover[child] / tree.cover[node],
            mask & branch_mask,
        )
        yield from _leaf_paths(tree, child, path | {feature: path_entry}, inputs)


def _encode_patterns(masks: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return a bit matrix with one column per pattern, and each flow's column index."""
    width = len(masks)
    codes = np.zeros(len(masks[0]), np.min_scalar_type(2**width - 1))
    for bits in reversed(masks):
        codes += codes + bits
    if width <= _TABULATED_FEATURES:
        distinct = np.arange(2**width)
        pattern_indices = codes.astype(np.intp)
    else:
        distinct, pattern_indices = np.unique(codes, return_inverse=True)
    return (
        distinct >> np.arange(width, dtype=distinct.dtype)[:, None]
    ) & 1, pattern_indices


def _shapley_weights(cover_fractions: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Evaluate the formula in the module docstring, without ``v``, per feature and pattern."""
    deltas = patterns - cover_fractions[:, None]
    integrals = 0.0
    for point, weight in _quadrature(len(cover_fractions)):
        factors = cover_fractions[:, None] + point * deltas
        integrals = integrals + weight * factors.prod(axis=0) / factors
    return deltas * integrals


@cache
def _quadrature(width: int) -> list[tuple[float, float]]:
    points, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
    return list(zip((points + 1) / 2, weights / 2))
