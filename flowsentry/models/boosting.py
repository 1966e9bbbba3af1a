"""Multiclass gradient-boosted trees as a sequence of Spark aggregations.

MLlib only supports binary boosting and scans the data once per level of every tree: 300 rounds of
depth 8 for ten classes take 24,000 scans. This learner takes ``rounds + max_depth``, because

* the trees of all classes share a scan, and
* rounds are pipelined. Each scan starts one round's trees, adds a level to those of the rounds in
  progress, and fits the leaves of the oldest. A split is thus chosen a few rounds ahead, but every
  leaf value is a Newton step of the softmax loss on the margins of all earlier rounds. A round's
  splits and leaves all use the same row subsample.

In a scan, tasks sum gradients by tree node, feature and bin (`flowsentry.models.histograms`); the
sums are shuffled by tree; and only the best split of each node is collected. Every few rounds the
margins are checkpointed to shared storage, so a lost executor only requires reading them again.
"""

import logging
from collections import deque
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import Row
from pyspark.sql.functions import count, xxhash64

from flowsentry.models import histograms
from flowsentry.models.binned_blocks import BinnedBlocks, with_bins
from flowsentry.models.training_set import TrainingSet
from flowsentry.models.trees import LEAF, LinkFunction, Tree, TreeEnsemble
from flowsentry.operators.relational import task_count
from flowsentry.operators.sampling import SEED

log = logging.getLogger(__name__)

ROUNDS_PER_CHECKPOINT = 8
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters of a gradient-boosted model with one tree per round and class."""

    name: ClassVar[str] = "boosted_trees"

    rounds: int = 300
    max_depth: int = 8
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = SEED
    bins: int = 64
    l2_penalty: float = 1.0
    min_child_hessian: float = 1.0

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= 256:
            raise ValueError("bins must lie between 2 and 256")
        if (
            min(self.rounds, self.max_depth, self.l2_penalty, self.min_child_hessian)
            <= 0
        ):
            raise ValueError(
                "rounds, max_depth, l2_penalty and min_child_hessian must be positive"
            )

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        """Fit the model. The result is deterministic regardless of input partitioning."""
        cuts = training.cut_points(self.bins)
        classes = range(len(training.classes.names))
        fitted: list[Tree] = []
        in_progress: deque[list[_TreeBuilder]] = deque()
        rows = _BinnedRows(training, cuts)
        try:
            for scan_index in range(self.rounds + self.max_depth):
                grown = in_progress.popleft() if scan_index >= self.max_depth else []
                if scan_index < self.rounds:
                    in_progress.append(
                        [_TreeBuilder(index, scan_index + 1) for index in classes]
                    )
                growing = [
                    tree for trees in in_progress for tree in trees if tree.open_nodes
                ]
                scan = histograms.Scan(
                    settings=self,
                    number=scan_index,
                    feature_count=len(cuts),
                    recent=fitted[rows.trees_included :],
                    grown=[tree.shape() for tree in grown],
                    growing=[(tree.shape(), tree.open_nodes) for tree in growing],
                )
                splits, node_sums = scan.read_results(rows.aggregate(scan))
                for tree, tree_splits in zip(growing, splits):
                    tree.grow(tree_splits, self.min_child_hessian)
                fitted += map(self._with_leaf_values, scan.grown, node_sums)
                if len(fitted) - rows.trees_included >= ROUNDS_PER_CHECKPOINT * len(
                    classes
                ):
                    log.info(
                        "Fitted %d of %d rounds", fitted[-1].boost_round, self.rounds
                    )
                    rows.checkpoint(fitted, self.bins)
        finally:
            rows.release()
        return training.ensemble(
            [tree.in_feature_units(cuts) for tree in fitted], LinkFunction.SOFTMAX
        )

    def _with_leaf_values(self, tree: Tree, node_sums: np.ndarray) -> Tree:
        gradient, hessian, cover = node_sums.T.copy()
        for node in np.flatnonzero(tree.feature != LEAF)[::-1]:
            cover[node] = cover[tree.yes[node]] + cover[tree.no[node]]
        value = -self.learning_rate * gradient / (hessian + self.l2_penalty)
        return replace(tree, cover=cover, value=value[:, None].astype(np.float32))


class _TreeBuilder:
    """Builds a tree level by level, using bin indices as thresholds."""

    def __init__(self, class_index: int, boost_round: int) -> None:
        self.class_index = class_index
        self.boost_round = boost_round
        self.nodes = [
            (LEAF, 0, 0)
        ]  # Feature, threshold and the first of two adjacent children.
        self.open_nodes = [0]

    def grow(
        self, splits: list[histograms.Split | None], min_child_hessian: float
    ) -> None:
        """Apply ``splits`` to the open nodes and open the children eligible for another split."""
        parents, self.open_nodes = self.open_nodes, []
        for parent, split in zip(parents, splits):
            if split is not None:
                self.nodes[parent] = (split.feature, split.threshold, len(self.nodes))
                for hessian in (split.yes_hessian, split.no_hessian):
                    if hessian >= 2 * min_child_hessian:
                        self.open_nodes.append(len(self.nodes))
                    self.nodes.append((LEAF, 0, 0))

    def shape(self) -> Tree:
        """Return the current tree structure, without covers or leaf values."""
        feature, threshold, yes = np.array(self.nodes, np.int32).T
        no = yes + (feature != LEAF)
        empty = np.empty((0, 1))
        threshold = threshold.astype(np.uint8)
        return Tree(
            feature,
            threshold,
            yes,
            no,
            no,
            empty,
            empty,
            self.class_index,
            self.boost_round,
        )


class _BinnedRows(BinnedBlocks):
    """Distributed training rows with the margins of the first ``trees_included`` trees.

    Flows with the same class and bins are deduplicated into one weighted row.
    """

    def __init__(self, training: TrainingSet, cuts: list[np.ndarray]) -> None:
        cores = training.rows.sparkSession.sparkContext.defaultParallelism
        row_count = training.row_count
        self._tasks = task_count(row_count, cores, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
        self._feature_count = len(cuts)
        self.trees_included = 0
        deduplicated_df = (
            with_bins(training.rows, cuts)
            .groupBy("class_index", "bins")
            .agg(
                count("*").alias("copies"), xxhash64("class_index", "bins").alias("key")
            )
            .repartition(self._tasks, "key")
        )
        super().__init__(deduplicated_df, len(cuts), len(training.classes.names))

    def aggregate(self, scan: histograms.Scan) -> list[Row]:
        """Run one scan over all rows and return its results, one row per tree."""
        if not (shapes := scan.shapes):
            return []
        partial_sums_df = self.blocks.mapInArrow(
            scan.sum_gradients, histograms.PARTIAL_SUMS_SCHEMA
        )
        merge = partial(histograms.merge_sums, scan.settings, shapes, len(scan.growing))
        partitioned_df = partial_sums_df.repartition(
            min(self._tasks, len(shapes)), "tree"
        )
        return partitioned_df.mapInArrow(merge, histograms.RESULTS_SCHEMA).collect()

    def checkpoint(self, trees: list[Tree], bins: int) -> None:
        """Checkpoint the margins of all ``trees``, replacing the previously stored margins."""
        new_trees = trees[self.trees_included :]
        self.rewrite(
            partial(histograms.add_trees, new_trees, self._feature_count, bins)
        )
        self.trees_included = len(trees)
