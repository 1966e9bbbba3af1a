"""General-purpose DataFrame utilities that tolerate data skew."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# A lookup table is broadcast only if it is within both limits.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Larger tables use a salted join with this many salt values per key.
NUM_SALTS = 64
# Key hashes take eight bytes each.
MAX_BROADCAST_HASHES = 2_000_000


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a small single-partition DataFrame from literal expressions."""
    return spark.range(1, numPartitions=1).select(*columns)


def pinned(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame on the driver for reuse across queries. The input must be small."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema).coalesce(1)


def select_without_pushdown(
    rows: DataFrame, passthrough_cols: Sequence[str], *exprs: Column
) -> DataFrame:
    """Like ``select``, but block predicate pushdown for expensive columns that are filtered later.

    The optimiser pushes a filter below a projection by inlining the projected expressions, once
    per reference. It cannot push such a filter below the generator used here.
    """
    return rows.select(*passthrough_cols, inline(array(struct(*exprs))))


def task_count(
    row_count: int, cores: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the task count: one per core, adjusted to keep rows per task within the bounds."""
    parallelism = min(cores, math.ceil(row_count / min_rows_per_task))
    return max(parallelism, math.ceil(row_count / max_rows_per_task), 1)


def fingerprint(rows: DataFrame) -> list[Column]:
    """Return a 128-bit row hash as two columns, to avoid shuffling full rows.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # Hash functions skip nulls, so (1, null) and (null, 1) would collide without null flags.
    null_flags = ", ".join(f"`{name}` IS NULL" for name in rows.columns)
    quoted_cols = [f"`{name}`" for name in rows.columns]
    return [
        expr(f"xxhash64({null_flags}, {', '.join(quoted_cols)}) AS _forward_hash"),
        expr(f"xxhash64({', '.join(reversed(quoted_cols))}) AS _backward_hash"),
    ]


class LookupTable:
    """A lookup table with one row per join key, for joining to much larger tables.

    It is evaluated and sized on creation. If it is small, ``rows`` is a materialised copy used in
    broadcast joins; otherwise joins are salted so that a hot key does not end up in one task.
    """

    def __init__(
        self, rows: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS
    ) -> None:
        # Rows past the byte limit are collected as nulls, so sizing cannot exhaust driver memory.
        row_struct = struct(*rows.columns)
        cumulative_window = (
            Window.partitionBy(lit(0))
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        within_limit = (
            F.sum(octet_length(row_struct.cast("string"))).over(cumulative_window)
            <= MAX_BROADCAST_BYTES
        )
        (collected,) = (
            rows.limit(max_rows + 1)
            .select(when(within_limit, row_struct))
            .toArrow()
            .columns
        )
        head = pa.Table.from_struct_array(collected.combine_chunks())
        self.key = key
        self.is_empty = head.num_rows == 0
        self.is_small = head.num_rows <= max_rows and not collected.null_count
        self.rows = (
            rows.sparkSession.createDataFrame(head, rows.schema)
            if self.is_small
            else rows
        )

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` with this table, using a broadcast or salted join."""
        if self.is_small:
            return rows.join(broadcast(self.rows), self.key)
        # Salt by partition ID: it is stable across retries and, unlike a row hash, spreads duplicates.
        salted = rows.withColumn("_salt", spark_partition_id() % NUM_SALTS)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        )
        return salted.join(replicated, [self.key, "_salt"]).drop("_salt")


def filter_new_rows(
    rows: DataFrame, row_count: int, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``existing_df``. Keys must not be null.

    An anti join shuffles the existing table regardless of batch size. When ``row_count`` is small
    enough, that table is pre-filtered with a broadcast semi join on the batch's key hashes.
    """
    existing_keys = existing_df.select(*keys)
    if row_count <= MAX_BROADCAST_HASHES:
        key_hash = xxhash64(*keys).alias("_key_hash")
        batch_hashes = broadcast(rows.select(key_hash))
        existing_keys = existing_keys.select("*", key_hash).join(
            batch_hashes, "_key_hash", "left_semi"
        )
    return rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)


def with_global_row_number(
    rows: DataFrame, bucket: Column, order_by: Sequence[Column | str], start: int
) -> DataFrame:
    """Add ``place``, a global row number from ``start``, ordered by ``bucket``, then ``order_by``.

    Rows are numbered within each bucket and offset by the total size of the preceding buckets, so
    no window partition exceeds one bucket or the list of bucket sizes. ``rows`` is read twice.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    bucket_offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", bucket_offset.alias("_offset"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("_bucket").orderBy(*order_by)
    )
    global_row_number = col("_offset") + bucket_row_number + (start - 1)
    with_offsets = LookupTable(offsets, "_bucket").attach_to(bucketed)
    return with_offsets.select(global_row_number.alias("place"), *rows.columns)
