"""Pack tokenised documents into training sequences with little padding.

Only a length histogram is collected to the driver. The cutting plan built from it has one slot per
piece, and the pieces in each size class are assigned to slots by rank.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from flowsentry.llm import tokens
from flowsentry.llm.batches import lengths_to_offsets
from flowsentry.llm.cutting_stock import CuttingPlan, plan_cutting
from flowsentry.llm.frames import shuffle_partitions, prepare_udf_input
from flowsentry.sources.scratch import stage

# Caps the broadcast table of rank offsets, which has one row per size class and salt.
_MAX_SALTS = 4_096


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4_096,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows, append ``end_id`` and assign the pieces to sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's tokens,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, the ``offset`` in that sequence, and ``ids`` as
    little-endian unsigned 32-bit integers.

    Documents that fit in a sequence stay whole; longer ones are split at multiples of ``capacity``.
    If the sequence count exceeds its lower bound by more than the fraction ``max_padding`` plus one
    sequence, the maximum piece length is halved until it no longer does.

    Null or empty text yields only ``end_id``. All rows are packed, including duplicates and null
    ids. Pieces in a size class are ranked by hash, length and id, so row order does not matter.
    """
    spark = documents.sparkSession
    pieces = stage(
        _split_pieces(
            _tokenize_documents(documents, tokenizer_path, end_id, capacity), capacity
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count

    min_bins = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
    max_length = capacity
    plan = plan_cutting(histogram)
    while plan.bins > min_bins * (1 + max_padding) + 1:
        max_length = -(-max_length // 2)
        plan = plan_cutting(_histogram_after_split(histogram, max_length))
    if max_length < capacity:
        pieces = _split_pieces(pieces, max_length)

    with_slots = _rank_pieces(pieces, plan).join(
        broadcast(_build_slots(spark, plan)), "size_class"
    )
    assigned = with_slots.filter("rank >= first_rank AND rank < end_rank").select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(*_piece_order())
    end_offset = F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned.select(
        *["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"],
        (end_offset - col("length")).alias("offset"),
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4_096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, ``offsets``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padding = lit(pad_id.to_bytes(tokens.ID_BYTES, "little"))
    padded = rpad(ids, (length * tokens.ID_BYTES).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        "n_tokens",
        padded.alias("ids"),
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise documents into rows of at most ``capacity`` tokens to keep row size bounded."""
    tokenizer = tokens.broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, lengths in tokens.encode_batches(
            batches, tokenizer.value, end_id
        ):
            counts = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(lengths)), counts)
            starts = (
                np.arange(len(doc_idx)) - lengths_to_offsets(counts)[doc_idx]
            ) * capacity
            offsets = np.append(lengths_to_offsets(lengths)[doc_idx] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "doc_tokens": lengths[doc_idx],
                    "start": starts,
                    "ids": tokens.ids_to_binary_array(ids, offsets),
                }
            )

    schema = "doc_id long, doc_tokens long, start long, ids binary"
    return prepare_udf_input(documents).mapInArrow(tokenize_batches, schema)


def _split_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Split pieces to at most ``max_length`` tokens and add length and checksum columns."""
    step = max_length * tokens.ID_BYTES
    split_offsets = explode(sequence(lit(0), F.length("ids") - 1, lit(step))).alias(
        "cut"
    )
    split = pieces.select("*", split_offsets).select(
        "doc_id",
        "doc_tokens",
        expr(f"start + cut div {tokens.ID_BYTES}").alias("start"),
        substring("ids", col("cut") + 1, step).alias("ids"),
    )
    length = expr(f"length(ids) div {tokens.ID_BYTES}")
    return split.withColumns({"length": length, "ids_crc32": crc32("ids")})


def _histogram_after_split(histogram: np.ndarray, max_length: int) -> np.ndarray:
    full_pieces, remainders = np.divmod(np.arange(len(histogram)), max_length)
    result = np.zeros_like(histogram)
    np.add.at(result, remainders, histogram)
    result[0], result[max_length] = 0, histogram @ full_pieces
    return result


def _piece_order() -> list[Column]:
    return [desc("length"), *map(col, ["doc_id", "start", "doc_tokens", "ids_crc32"])]


def _rank_pieces(pieces: DataFrame, plan: CuttingPlan) -> DataFrame:
    """Assign a zero-based rank within each size class, salting the window to avoid skew."""
    spark = pieces.sparkSession
    lengths = np.arange(1, plan.sizes.max(initial=0) + 1)
    size_classes = pa.table(
        {"length": lengths, "size_class": np.searchsorted(plan.sizes, lengths)}
    )
    n_salts = min(4 * shuffle_partitions(spark), _MAX_SALTS)
    salted = pieces.join(
        broadcast(spark.createDataFrame(size_classes)), "length"
    ).withColumn("salt", pmod(xxhash64("doc_id", "start", "ids_crc32"), lit(n_salts)))
    offset = F.sum("count").over(
        Window.partitionBy("size_class").orderBy("salt")
    ) - col("count")
    salt_counts = salted.groupBy("size_class", "salt").count()
    rank_offsets = salt_counts.select(
        "size_class", "salt", offset.alias("ranks_before")
    )
    salt_window = Window.partitionBy("size_class", "salt").orderBy(*_piece_order())
    return salted.join(broadcast(rank_offsets), ["size_class", "salt"]).withColumn(
        "rank", col("ranks_before") + row_number().over(salt_window) - 1
    )


def _build_slots(spark: SparkSession, plan: CuttingPlan) -> DataFrame:
    """Build the lookup from rank ranges to sequences, with one row per pattern and size class."""
    slot_counts = plan.patterns * plan.repeats[:, None]
    end_ranks = np.cumsum(slot_counts, axis=0)
    pattern, size_class = np.nonzero(plan.patterns)
    slots = {
        "size_class": size_class,
        "first_rank": (end_ranks - slot_counts)[pattern, size_class],
        "end_rank": end_ranks[pattern, size_class],
        "first_sequence": lengths_to_offsets(plan.repeats)[pattern],
        "per_sequence": plan.patterns[pattern, size_class],
    }
    return spark.createDataFrame(pa.table(slots))
