"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from flowsentry.llm.batches import align_batches_to_groups
from flowsentry.llm.frames import aggregate_for_skew_join
from flowsentry.sources.scratch import StagedRows

EDGE_SCHEMA = "child long, parent long"
_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> StagedRows:
    """Map each node to its component's root, given edges from a ``child`` to a smaller ``parent``.

    The root is the component's smallest node, and every other node is the child of exactly one
    output edge. The edge count never grows. Each iteration is staged, and the caller must release
    the final result.
    """
    current = StagedRows(edges)
    while True:
        edges = current.rows
        parents = aggregate_for_skew_join(
            edges, "child", F.min("parent").alias("grandparent")
        )
        new_edges = edges.join(
            parents.withColumnRenamed("child", "parent"), "parent", "left"
        ).select("child", coalesce("grandparent", "parent").alias("parent"))
        sorted_edges = new_edges.repartition("child").sortWithinPartitions("child")
        previous = current
        current = StagedRows(sorted_edges.mapInArrow(_contract_partition, EDGE_SCHEMA))
        previous.release()
        if _is_star_forest(current.rows):
            return current


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning star forest rooted at each component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def contract_edges(
    edges: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into spanning stars, buffering a bounded number at a time."""
    pending, count = [], 0
    for left, right in edges:
        pending.append((left, right))
        count += len(left)
        if count >= _EDGES_PER_BATCH:
            stars = spanning_stars(*np.concatenate(pending, axis=1))
            pending, count = [stars], len(stars[0])
            if count >= _EDGES_PER_BATCH // 2:
                yield pa.record_batch(list(stars), ["child", "parent"])
                pending, count = [], 0
    if count:
        stars = spanning_stars(*np.concatenate(pending, axis=1))
        yield pa.record_batch(list(stars), ["child", "parent"])


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = align_batches_to_groups(batches, ["child"])
    return contract_edges(
        (batch["child"].to_numpy(), batch["parent"].to_numpy()) for batch in groups
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge, counting both endpoints."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS unsettled")
    )
    return not nodes.filter("unsettled").count()
