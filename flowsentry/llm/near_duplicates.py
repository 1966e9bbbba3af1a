"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

The upper levels of each tree are built from a sample and partition the distinct fingerprints into
shards. Shards overlap at their boundaries, so every close pair shares a shard, where the lower
levels are built and searched. The sample affects only how evenly the shards are balanced.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flowsentry.llm import batches, components, vantage_tree
from flowsentry.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    shuffle_partitions,
    prepare_udf_input,
    aggregate_for_skew_join,
)
from flowsentry.sources.scratch import stage, staged

_SEED = 42
_TEXT_BYTES_PER_BATCH = 4 << 20
_SHINGLES_PER_BATCH = 1 << 15
_SAMPLE_PER_SHARD = 64
_ROUTING_BATCH_SIZE = 1 << 16
_MAX_TILE_POINTS = 1 << 19
_TILE_KEYS = ["tree", "shard", "point_slice", "query_slice"]


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash: the bits set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        votes += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > len(words) - width + 1), "little")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. ``component_id``
    is null only if every id in the component is null.
    """
    labeled = _assign_components(documents, shingle_words, max_distance, **options)
    return labeled.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, **options: int
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``near_duplicate_groups``.

    Ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    canonical = _assign_components(
        documents, shingle_words, max_distance, **options
    ).filter("doc = first")
    canonical = stage(canonical.groupBy("doc").count())
    unique_keys = canonical.filter("count = 1")
    duplicate_keys = canonical.filter("count > 1")
    unique_docs = join_findings(documents, unique_keys, "left_semi")
    if not duplicate_keys.count():
        return unique_docs
    duplicates = join_findings(documents, duplicate_keys, "inner")
    row = struct("document.*")
    deduped = duplicates.groupBy("finding.doc").agg(
        min_by(row, row.cast("string")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int = 4_096,
    max_sample: int = 1 << 22,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    Shards hold about ``shard_rows`` distinct fingerprints, or more once the tree sample reaches
    ``max_sample``. A shard too large for one task is split into tiles that are searched separately.
    """
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    shard_rows = max(shard_rows, total * _SAMPLE_PER_SHARD // max_sample)
    stride = max(shard_rows // _SAMPLE_PER_SHARD, 1)
    sampled = fingerprints.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    sample = np.sort(_to_uint64(sampled.limit(2 * max_sample).toArrow()["fingerprint"]))
    bounds = vantage_tree.covering_bounds(max_distance)
    trees = spark.sparkContext.broadcast(
        [
            vantage_tree.build(sample, tree_bounds, shard_rows // stride, False)
            for tree_bounds in bounds
        ]
    )
    schema = "tree int, shard int, fingerprint long, resident boolean"
    sharded = fingerprints.mapInArrow(
        lambda batch_iter: _route_to_shards(batch_iter, trees.value), schema
    )
    tiles = _assign_tiles(sharded, min(4 * shard_rows, _MAX_TILE_POINTS))
    tiles = tiles.repartition(shuffle_partitions(spark), *_TILE_KEYS)
    search_fn = partial(_search_tiles, bounds=bounds)
    return tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        search_fn, components.EDGE_SCHEMA
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, **options: int
) -> DataFrame:
    """Return each ``doc``, its ``fingerprint`` and its component's canonical document, ``first``."""
    texts = prepare_udf_input(documents).select(document_key().alias("doc"), "text")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = stage(
        texts.mapInArrow(fingerprint_fn, f"{DOCUMENT_KEY}, fingerprint long")
    )
    nulls_last = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    with staged(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    ) as distinct:
        forest = components.connected_components(
            find_near_duplicate_edges(
                distinct.select("fingerprint"), max_distance, **options
            )
        )
        with_roots = distinct.join(
            forest.rows, col("fingerprint") == col("child"), "left"
        )
        with_roots = with_roots.select(
            "fingerprint", "first", expr("nvl(parent, fingerprint) AS root")
        )
        canonical = aggregate_for_skew_join(
            with_roots, "root", F.min("first")["doc"].alias("first")
        )
        labeled = stage(with_roots.drop("first").join(canonical, "root").drop("root"))
        forest.release()
    return fingerprints.join(labeled, "fingerprint")


def _compute_fingerprints(
    texts: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.bounded_batches(texts, "text", _TEXT_BYTES_PER_BATCH):
        encoded_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [simhash(text, shingle_words) for text in encoded_texts], np.uint64
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": fingerprints.view(np.int64)}
        )


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _route_to_shards(
    batch_iter: Iterator[pa.RecordBatch], trees: list
) -> Iterator[pa.RecordBatch]:
    for batch in batches.coalesce_batches(batch_iter, _ROUTING_BATCH_SIZE):
        fingerprints = _to_uint64(batch["fingerprint"])
        for tree_id, tree in enumerate(trees):
            leaves, primaries, replicas = zip(
                *vantage_tree.route_to_leaves(tree, fingerprints, fingerprints[:0])
            )
            sizes = list(map(len, primaries + replicas))
            shard_ids = np.array([leaf.number for leaf in leaves * 2], np.int32)
            yield pa.record_batch(
                {
                    "tree": np.full(sum(sizes), tree_id, np.int32),
                    "shard": np.repeat(shard_ids, sizes),
                    "fingerprint": np.concatenate(primaries + replicas).view(np.int64),
                    "resident": np.arange(sum(sizes)) < len(fingerprints),
                }
            )


def _assign_tiles(sharded: DataFrame, tile_rows: int) -> DataFrame:
    """Slice each shard's points and queries, creating one tile per (point, query) slice pair."""
    # Safe to broadcast: one row per shard, and the sample size bounds the shard count.
    slice_counts = sharded.groupBy("tree", "shard").agg(
        ceil(count_if("resident") / tile_rows).alias("point_slices"),
        ceil(count("*") / (4 * tile_rows)).alias("query_slices"),
    )
    tiles = sharded.join(
        broadcast(slice_counts.filter("point_slices > 0")), ["tree", "shard"]
    )
    point_flags = when(col("resident"), array(lit(True), lit(False)))
    tiles = tiles.withColumn(
        "is_point", explode(point_flags.otherwise(array(lit(False))))
    )
    for side, is_on_side in (("point", col("is_point")), ("query", ~col("is_point"))):
        n_slices = col(f"{side}_slices")
        hash_slice = array(pmod(xxhash64("fingerprint", lit(side)), n_slices))
        slice_ids = when(is_on_side, hash_slice).otherwise(
            sequence(lit(0), n_slices - 1)
        )
        tiles = tiles.withColumn(f"{side}_slice", explode(slice_ids))
    return tiles.select(*_TILE_KEYS, "fingerprint", "is_point")


def _search_tiles(
    tiles: Iterator[pa.RecordBatch], bounds: list
) -> Iterator[pa.RecordBatch]:
    def iter_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches.align_batches_to_groups(tiles, _TILE_KEYS):
            starts = batches.group_starts(batch, _TILE_KEYS)
            fingerprints = np.split(_to_uint64(batch["fingerprint"]), starts[1:])
            point_masks = np.split(
                batch["is_point"].to_numpy(zero_copy_only=False), starts[1:]
            )
            for tree_id, tile, is_point in zip(
                batch["tree"].to_numpy()[starts], fingerprints, point_masks
            ):
                if is_point.any():
                    pairs = vantage_tree.find_close_pairs(
                        tile[is_point], tile[~is_point], bounds[tree_id]
                    )
                    for queries, points in pairs:
                        yield queries.view(np.int64), points.view(np.int64)

    return components.contract_edges(iter_pairs())
