"""Executor-side NumPy routines that `flowsentry.models.boosting` runs on blocks of rows.

All sums are integers, so they do not depend on row or task order. For split finding, gradients are
quantized to multiples of 1/16 with unbiased stochastic rounding (Shi et al., "Quantized Training
of Gradient Boosting Decision Trees", 2022). Gradients of well-fitted flows mostly round to 0 and
can be skipped. Leaf values use gradients at practically full precision.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType, IntegerType

from flowsentry.models.batches import Batches, squeeze, decompress_array
from flowsentry.models.binned_blocks import Block, read_blocks, uniform
from flowsentry.models.bit_paths import bin_answers
from flowsentry.models.trees import Router, Tree
from flowsentry.schema import build_schema

if TYPE_CHECKING:
    from flowsentry.models.boosting import BoostedTrees

PARTIAL_SUMS_SCHEMA = build_schema(tree=IntegerType(), sums=BinaryType())
RESULTS_SCHEMA = build_schema(tree=IntegerType(), result=BinaryType())

_SPLIT_SCALE = 16
_LEAF_SCALE = 2**20
# Buffer rows with nonzero gradients across blocks to amortize the per-tree overhead.
_GATHERED_ROWS = 32_000
# Once this fraction of a block has nonzero gradients, buffering costs more than it saves.
_DENSITY_THRESHOLD = 0.35
_BUSY_NODE_ROWS = 10_000
# A set of trees is stored as a one-byte bitmask.
_TREES_PER_SET = 8
# Terms of rows sampled once are at most 16, so both sums over two million rows fit in one double.
_HESSIAN_UNIT = 2.0**26
# Histogram cell updates per chunk, sized to fit in the CPU cache.
_CELLS_PER_STEP = 24_000


class Split(NamedTuple):
    """A split that sends bins of ``feature`` below ``threshold`` to the yes child."""

    feature: int
    threshold: int
    yes_hessian: float
    no_hessian: float


def add_trees(
    trees: list[Tree], feature_count: int, bin_count: int, batches: Batches
) -> Batches:
    """Add the leaf values of ``trees`` to the stored ``margins``."""
    routers = [_build_router(tree, feature_count) for tree in trees]
    for block in read_blocks(batches):
        margins = _compute_margins(block, routers, bin_answers(block.bins, bin_count))
        yield block._replace(margins=margins).to_batch()


@dataclass(frozen=True)
class Scan:
    """The aggregations to compute in one pass over the training rows.

    Trees are indexed consecutively: first the ``growing`` ones, which need a histogram for each
    open node, then the ``grown`` ones, which need only per-node totals. The ``recent`` trees are
    fitted but not yet included in the stored margins.
    """

    settings: "BoostedTrees"
    number: int
    feature_count: int
    recent: list[Tree]
    grown: list[Tree]
    growing: list[tuple[Tree, list[int]]]

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The array shape of each tree's sums."""
        feature_count = self.feature_count
        bins = self.settings.bins
        hist_shapes = [
            (feature_count, len(open_nodes), bins, 2) for _, open_nodes in self.growing
        ]
        return hist_shapes + [(len(tree.feature), 3) for tree in self.grown]

    def sum_gradients(self, batches: Batches) -> Batches:
        """Map side: compute a partition's partial sums, one row per tree."""
        acc = _ScanAccumulator(self)
        for block in read_blocks(batches):
            acc.add(block)
        yield _to_tree_batch(
            dict(enumerate(map(squeeze, acc.by_tree()))), PARTIAL_SUMS_SCHEMA.names
        )

    def read_results(
        self, results: Iterable[tuple[int, bytes]]
    ) -> tuple[list[list[Split | None]], list[np.ndarray]]:
        """Decode splits for growing trees and per-node gradient, hessian and cover for grown ones."""
        by_tree = [np.frombuffer(result) for _, result in sorted(results)]
        splits = [
            [
                Split(int(feature), int(threshold), *hessians) if gain > 0 else None
                for gain, feature, threshold, *hessians in result.reshape(
                    -1, 5
                ).tolist()
            ]
            for result in by_tree[: len(self.growing)]
        ]
        return splits, [
            result.reshape(-1, 3) for result in by_tree[len(self.growing) :]
        ]


class _RowBatch(NamedTuple):
    """Per-batch inputs shared by the trees of all classes. ``by_row`` is ``bins`` transposed."""

    bins: np.ndarray
    by_row: np.ndarray
    answers: np.ndarray
    dither: np.ndarray
    draws_in_round: Callable[[int], np.ndarray]


class _ScanAccumulator:
    """Accumulates one task's partial sums for a `Scan`.

    Histograms store gradient and hessian as one complex number, so one addition updates both.
    """

    def __init__(self, scan: Scan) -> None:
        self._scan, self._settings = scan, scan.settings
        self._recent = [_build_router(tree, scan.feature_count) for tree in scan.recent]
        self._grown = [_build_router(tree, scan.feature_count) for tree in scan.grown]
        shapes = scan.shapes
        growing_count = len(scan.growing)
        self._histograms = [
            np.zeros(shape[:-1], complex) for shape in shapes[:growing_count]
        ]
        self._totals = [np.zeros(shape, np.int64) for shape in shapes[growing_count:]]
        self._growing = defaultdict(list)
        self._gathered = defaultdict(list)
        for (tree, open_nodes), histograms in zip(scan.growing, self._histograms):
            router = _build_router(tree, scan.feature_count)
            offsets = np.full(len(tree.feature), -1)
            offsets[open_nodes] = np.arange(len(open_nodes)) * scan.settings.bins
            feature_hists = histograms.reshape(scan.feature_count, -1)
            self._growing[tree.first_class].append(
                (router, offsets[router.ends], feature_hists)
            )

    def add(self, block: Block) -> None:
        """Accumulate a block of rows, one class at a time."""
        copies = block.copies.astype(float)
        expected_draws = self._settings.subsample * copies
        max_weight = np.ceil(expected_draws).astype(np.float32) * _SPLIT_SCALE
        rows = self._rows(block.keys, expected_draws, block.bins)
        margins = _compute_margins(block, self._recent, rows.answers)

        for class_index, gradients in enumerate(_iter_probabilities(margins)):
            variances = gradients * (1 - gradients)  # Equal to hessian / 2.
            gradients -= block.class_index == class_index
            for router, totals in zip(self._grown, self._totals):
                if router.tree.first_class == class_index:
                    weight = rows.draws_in_round(router.tree.boost_round) * _LEAF_SCALE
                    terms = (
                        np.rint(gradients * weight),
                        np.rint(2 * variances * weight),
                        copies,
                    )
                    sums = _sum_by_path(router.paths(rows.bins, rows.answers), terms)
                    np.add.at(totals, router.ends[: len(sums)], sums)
            if class_index not in self._growing:
                continue
            is_active = np.abs(gradients) * max_weight + rows.dither >= 1
            if np.count_nonzero(is_active) >= _DENSITY_THRESHOLD * len(is_active):
                self._add_to_histograms(
                    class_index, rows, gradients, variances, is_active
                )
                continue
            active = np.flatnonzero(is_active)
            columns = block.keys, expected_draws, rows.by_row, gradients, variances
            self._gathered[class_index].append(
                [col.take(active, 0, mode="clip") for col in columns]
            )
            if (
                sum(len(keys) for keys, *_ in self._gathered[class_index])
                >= _GATHERED_ROWS
            ):
                self._add_gathered(class_index)

    def by_tree(self) -> list[np.ndarray]:
        """Flush buffered rows and return the accumulated sums for each tree."""
        for class_index in list(self._gathered):
            self._add_gathered(class_index)
        return [
            histograms.view(float) for histograms in self._histograms
        ] + self._totals

    def _rows(
        self, keys: np.ndarray, expected_draws: np.ndarray, bins: np.ndarray
    ) -> _RowBatch:
        bins, row_bins = np.ascontiguousarray(bins), np.ascontiguousarray(bins.T)
        dither = uniform(keys, self._settings.seed, 2, self._scan.number)
        draws_in_round = cache(partial(self._subsample, expected_draws, keys))
        return _RowBatch(
            bins,
            row_bins,
            bin_answers(bins, self._settings.bins),
            dither,
            draws_in_round,
        )

    def _add_gathered(self, class_index: int) -> None:
        keys, expected_draws, row_bins, *terms = map(
            np.concatenate, zip(*self._gathered.pop(class_index))
        )
        rows = self._rows(keys, expected_draws, row_bins.T)
        self._add_to_histograms(class_index, rows, *terms, np.ones(len(keys), bool))

    def _add_to_histograms(
        self,
        class_index: int,
        rows: _RowBatch,
        gradients: np.ndarray,
        variances: np.ndarray,
        is_active: np.ndarray,
    ) -> None:
        """Add rows to the histograms of a class's trees. Inactive rows contribute nothing.

        Most rows are sampled once and fall in the hot (most populated) node of several trees. They
        are aggregated once into a histogram for that set of trees, which is then added to each.
        """
        bin_count = self._settings.bins
        for trees in batched(self._growing[class_index], _TREES_PER_SET):
            node_masks = np.zeros(len(gradients), np.uint8)
            hot_nodes = []
            for router, path_offsets, feature_hists in trees:
                paths = router.paths(rows.bins, rows.answers)
                draws = rows.draws_in_round(router.tree.boost_round)
                dominant_path = _estimate_dominant_path(paths)
                is_pending = is_active & (draws > 0)
                hot_offset = path_offsets[dominant_path]
                is_dominant = is_pending & (paths == dominant_path)
                if hot_offset < 0:
                    is_pending ^= is_dominant
                elif np.count_nonzero(is_dominant) >= _BUSY_NODE_ROWS:
                    is_dominant &= draws == 1
                    is_pending ^= is_dominant
                    node_masks += is_dominant.view(np.uint8) * (1 << len(hot_nodes))
                    hot_nodes.append(
                        feature_hists[:, hot_offset : hot_offset + bin_count]
                    )
                row_indices = np.flatnonzero(is_pending)
                offsets = path_offsets.take(paths.take(row_indices))
                row_indices, offsets = row_indices[offsets >= 0], offsets[offsets >= 0]
                columns = gradients, variances, rows.dither, draws
                terms = _quantize_gradients(*(col.take(row_indices) for col in columns))
                _accumulate_rows(
                    feature_hists, offsets, rows.by_row.take(row_indices, 0), *terms
                )
            if hot_nodes:
                terms = _quantize_gradients(gradients, variances, rows.dither, 1)
                _accumulate_node_sets(hot_nodes, node_masks, rows.bins, *terms)

    def _subsample(
        self, expected_draws: np.ndarray, keys: np.ndarray, boost_round: int
    ) -> np.ndarray:
        random_values = uniform(keys, self._settings.seed, 1, boost_round)
        return np.floor(expected_draws + random_values).astype(np.float32)


def _iter_probabilities(margins: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the rows of `flowsentry.models.trees.softmax`, overwriting ``margins``."""
    max_margin, total = margins.max(axis=0), np.zeros_like(margins[0])
    for row in margins:
        row -= max_margin
        total += np.exp(row, out=row)
    return (np.divide(row, total, out=row) for row in margins)


def _estimate_dominant_path(paths: np.ndarray) -> int:
    """Estimate the most common path from a sample. A poor estimate only affects performance."""
    return int(np.bincount(paths[::64], minlength=1).argmax())


def _sum_by_path(paths: np.ndarray, terms: tuple[np.ndarray, ...]) -> np.ndarray:
    """Sum integer-valued terms by path, up to the highest path ID present.

    If one path dominates, its sums are derived by subtracting all other paths from the totals.
    """
    dominant_path = _estimate_dominant_path(paths)
    is_other = paths != dominant_path
    if 2 * np.count_nonzero(is_other) > len(paths):
        paths = paths.astype(np.intp)
        return np.array([np.bincount(paths, term) for term in terms], np.int64).T
    others = np.flatnonzero(is_other)
    paths = paths.take(others).astype(np.intp)
    sums = np.array(
        [np.bincount(paths, term.take(others), dominant_path + 1) for term in terms]
    )
    sums = sums.astype(np.int64).T
    sums[dominant_path] = [int(term.sum(dtype=float)) for term in terms] - sums.sum(
        axis=0
    )
    return sums


def _quantize_gradients(
    gradients: np.ndarray,
    variances: np.ndarray,
    dither: np.ndarray,
    draws: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Stochastically round the sampled rows' gradients and hessians to integer units of 1/16."""
    weight = draws * _SPLIT_SCALE
    quantized = np.trunc(np.copysign(np.abs(gradients) * weight + dither, gradients))
    return quantized, 2 * np.trunc(variances * weight + dither)


def _accumulate_rows(
    feature_hists: np.ndarray,
    node_offsets: np.ndarray,
    row_bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> None:
    """Add each row to its node's histograms, which start at the row's entry in ``node_offsets``."""
    width = len(feature_hists)
    terms = np.empty(len(row_bins), complex)
    terms.real, terms.imag = gradients, hessians
    starts = np.arange(width) * feature_hists.shape[1]
    chunk_size = -(-_CELLS_PER_STEP // width)
    for chunk_start in range(0, len(row_bins), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        cells = row_bins[chunk] + starts
        cells += node_offsets[chunk, None]
        np.add.at(feature_hists.reshape(-1), cells.ravel(), terms[chunk].repeat(width))


def _accumulate_node_sets(
    nodes: list[np.ndarray],
    node_masks: np.ndarray,
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> None:
    """Add rows sampled once to the histograms of the ``nodes`` selected by their ``node_masks``."""
    bin_count = nodes[0].shape[1]
    terms = hessians.astype(float) * _HESSIAN_UNIT + gradients
    offsets = node_masks.astype(np.uint16) * bin_count
    size = bin_count << len(nodes)
    by_mask = np.array(
        [np.bincount(offsets + feature_bins, terms, size) for feature_bins in bins]
    )
    for histograms in reversed(nodes):
        by_mask, with_node = np.split(by_mask, 2, axis=1)
        packed_sums = with_node.reshape(len(bins), -1, bin_count).sum(axis=1)
        hessian_sums = np.rint(packed_sums / _HESSIAN_UNIT)
        histograms += packed_sums - hessian_sums * _HESSIAN_UNIT + 1j * hessian_sums
        by_mask += with_node


def merge_sums(
    settings: "BoostedTrees",
    shapes: list[tuple[int, ...]],
    growing: int,
    batches: Batches,
) -> Batches:
    """Reduce side: merge partial sums and yield each tree's best splits or per-node totals."""
    merged = {}
    for batch in batches:
        for tree, sums in zip(batch["tree"].to_pylist(), batch["sums"].to_pylist()):
            if tree not in merged:
                merged[tree] = np.zeros(shapes[tree], np.int64)
            merged[tree] += decompress_array(sums, shapes[tree])
    scales = [_LEAF_SCALE, _LEAF_SCALE, 1]
    results = {
        tree: (
            _find_best_splits(settings, sums) if tree < growing else sums / scales
        ).tobytes()
        for tree, sums in merged.items()
    }
    yield _to_tree_batch(results, RESULTS_SCHEMA.names)


def _find_best_splits(settings: "BoostedTrees", histograms: np.ndarray) -> np.ndarray:
    """Return the gain and `Split` fields of the best split for each open node."""
    bins = settings.bins
    nodes = np.arange(histograms.shape[1])
    yes_sums = histograms.transpose(1, 3, 0, 2).copy().cumsum(axis=3) / _SPLIT_SCALE
    yes_sums = yes_sums.reshape(len(nodes), 2, -1)
    parent_sums = yes_sums[:, :, -1:]
    no_sums = parent_sums - yes_sums

    def score(sums: np.ndarray) -> np.ndarray:
        return np.square(sums[:, 0]) / (sums[:, 1] + settings.l2_penalty)

    is_valid = np.minimum(yes_sums[:, 1], no_sums[:, 1]) >= settings.min_child_hessian
    gains = (score(yes_sums) + score(no_sums) - score(parent_sums)) * is_valid
    best = gains.argmax(axis=1)
    fields = (
        best // bins,
        best % bins + 1,
        yes_sums[nodes, 1, best],
        no_sums[nodes, 1, best],
    )
    return np.column_stack((gains[nodes, best], *fields))


def _build_router(tree: Tree, feature_count: int) -> Router:
    """Build a router that evaluates splits using the bitmaps from `bin_answers`."""
    return Router(
        tree, (tree.threshold.astype(np.intp) - 1) * feature_count + tree.feature
    )


def _compute_margins(
    block: Block, recent: list[Router], bitmaps: np.ndarray
) -> np.ndarray:
    margins = block.margins.copy()
    for router in recent:
        router.add_to(margins, block.bins, bitmaps)
    return margins


def _to_tree_batch(by_tree: dict[int, bytes], names: list[str]) -> pa.RecordBatch:
    columns = pa.array(by_tree, pa.int32()), pa.array(by_tree.values(), pa.binary())
    return pa.record_batch(list(columns), names=names)
