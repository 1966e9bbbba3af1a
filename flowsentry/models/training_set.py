"""Labelled flows in the input format shared by both learners."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    lag,
    row_number,
    sort_array,
)

from flowsentry.models.batches import Batches, blocks
from flowsentry.models.trees import LinkFunction, Tree, TreeEnsemble
from flowsentry.operators.classes import MAX_CLASSES, ClassDictionary
from flowsentry.session import ship_package

# Learners need finite values with finite midpoints. Missing values sort below all others.
_MAX_VALUE = 1e300
_MISSING_SENTINEL = -1e305

# Resolution (0.07%) of the logarithmic grid used to count values before choosing cut points.
_GRID_STEPS_PER_DOUBLING = 1024
_GRID_COUNTS_SCHEMA = (
    "feature bigint, grid bigint, rows bigint, low double, high double"
)
_VALUES_PER_BLOCK = 4_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Training data. ``rows`` has a ``class_index`` and finite ``inputs`` in ``features`` order."""

    rows: DataFrame
    row_count: int
    features: tuple[str, ...]
    classes: ClassDictionary
    has_unknowns: tuple[bool, ...]

    @classmethod
    def of(
        cls,
        flows_df: DataFrame,
        features: Sequence[str],
        max_classes: int = MAX_CLASSES,
    ) -> "TrainingSet":
        """Build a training set from ``label`` and ``features``; no other column reaches a model."""
        classes = ClassDictionary.of(flows_df, max_classes)
        if not classes.names:
            raise ValueError("There are no labelled rows to train on")
        missing_conditions = [
            f"`{name}` IS NULL OR isnan(`{name}`)" for name in features
        ]
        row_count, *has_missing = flows_df.selectExpr(
            "count(*)", *(f"bool_or({condition})" for condition in missing_conditions)
        ).first()
        inputs_sql = ", ".join(
            f"if({condition}, {_MISSING_SENTINEL}D, greatest(least(`{name}`, {_MAX_VALUE}D), -{_MAX_VALUE}D))"
            for name, condition in zip(features, missing_conditions)
        )
        encoded_df = flows_df.select(
            classes.encode(col("label")).alias("class_index"),
            expr(f"array({inputs_sql}) AS inputs"),
        )
        return cls(encoded_df, row_count, tuple(features), classes, tuple(has_missing))

    def cut_points(self, bins: int) -> list[np.ndarray]:
        """Return the ascending thresholds that divide each feature into at most ``bins`` bins.

        Binning gives equal weight to row counts and distinct values, so the unusual values of rare
        attacks get bins too. Exact counts, unlike a quantile sketch, do not depend on row order.
        """
        ship_package(self.rows.sparkSession)
        feature_window = Window.partitionBy("feature")
        grid_window = feature_window.orderBy("grid")
        row_quantile = (F.sum("rows").over(grid_window) - col("rows")) / self.row_count
        value_quantile = (row_number().over(grid_window) - 1) / count("*").over(
            feature_window
        )
        thresholds_df = (
            self.rows.select("inputs")
            .mapInArrow(partial(count_on_grid, len(self.features)), _GRID_COUNTS_SCHEMA)
            .groupBy("feature", "grid")
            .agg(
                F.sum("rows").alias("rows"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
            .select(
                "feature",
                floor((row_quantile + value_quantile) / 2 * bins).alias("bin"),
                ((lag("high").over(grid_window) + col("low")) / 2).alias("threshold"),
            )
            .filter("bin > 0")
            .groupBy("feature", "bin")
            .agg(F.min("threshold").alias("threshold"))
            .groupBy("feature")
            .agg(sort_array(collect_list("threshold")))
        )
        cuts_by_feature = dict(thresholds_df.collect())
        return [
            np.array(cuts_by_feature.get(index, []))
            for index in range(len(self.features))
        ]

    def ensemble(self, trees: Sequence[Tree], link: LinkFunction) -> TreeEnsemble:
        """Build an ensemble from trees fitted on this training set.

        Missing values follow the same branch as in training. If a feature had no missing values in
        training, they default to the child with the larger cover.
        """
        has_missing = np.array(self.has_unknowns)

        def route_missing(tree: Tree) -> Tree:
            to_yes = has_missing[tree.feature] | (
                tree.cover[tree.yes] >= tree.cover[tree.no]
            )
            return replace(tree, missing=np.where(to_yes, tree.yes, tree.no))

        return TreeEnsemble(
            self.features, self.classes.names, tuple(map(route_missing, trees)), link
        )


def count_on_grid(feature_count: int, batches: Batches) -> Batches:
    """Pre-aggregate ``inputs`` by feature and grid step to avoid exploding values into rows."""
    for block in blocks(batches, _VALUES_PER_BLOCK // feature_count):
        inputs = block["inputs"].flatten().to_numpy().reshape(-1, feature_count)
        for feature, column in enumerate(inputs.T):
            values, counts = np.unique(column, return_counts=True)
            log_magnitudes = np.log2(np.abs(np.where(values == 0, 1, values))) + 1075
            grid = (np.sign(values) * log_magnitudes * _GRID_STEPS_PER_DOUBLING).astype(
                np.int64
            )
            starts = np.flatnonzero(np.diff(grid, prepend=grid[:1] - 1))
            columns = {
                "feature": np.full(len(starts), feature),
                "grid": grid[starts],
                "rows": np.add.reduceat(counts, starts),
                "low": values[starts],
                "high": np.maximum.reduceat(values, starts),
            }
            yield pa.record_batch(columns)
