"""Deterministic splits and samples.

Randomness comes from hashing each row's values with the seed, so results do not depend on row
order, partitioning or task retries.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
)

from flowsentry.functions.labels import is_threat
from flowsentry.operators.relational import LookupTable, with_global_row_number
from flowsentry.sources.scratch import stage

SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"

# Hashes are bucketed by their leading bits, so one task sorts about 1/16,384 of a class.
BUCKET_BITS = 14


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a 64-bit hash that depends only on the row's values and the seed."""
    return expr(f"xxhash64({seed}, {', '.join(f'`{name}`' for name in df.columns)})")


def uniform_hash(df: DataFrame, seed: int) -> Column:
    """Return `row_hash` scaled to the range [0, 1)."""
    return shiftrightunsigned(row_hash(df, seed), 11) / float(2**53)


def held_out_size(total: Column, test_share: Fraction = TEST_FRACTION) -> Column:
    """Return the test set size: ``total * test_share``, rounded up."""
    numerator, denominator = test_share.as_integer_ratio()
    return call_function("div", total * numerator + (denominator - 1), lit(denominator))


def with_sampling_hashes(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add two independent hashes: ``_pick`` for sampling and ``_turn`` for ordering.

    Stage the result so that counting passes read only the group key and one hash column.
    """
    return df.withColumns({"_pick": row_hash(df, seed), "_turn": row_hash(df, ~seed)})


def sample_exact(
    hashed_df: DataFrame,
    group_key: Column,
    quota_fn: Callable[[DataFrame], DataFrame],
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add a ``chosen`` flag that is true for exactly ``quota`` rows of each group.

    ``hashed_df`` must come from `with_sampling_hashes`. ``quota_fn`` adds the ``quota`` column to
    a DataFrame holding each group's ``size``. The rows with the lowest hashes are selected without
    shuffling them, by comparing each hash with its group's cutoff. Duplicate rows are ranked only
    when the quota covers some, but not all, of them.
    """
    keyed_df = hashed_df.withColumn("_group", group_key)
    cutoffs = LookupTable(
        _find_cutoffs(keyed_df.select("_group", "_pick"), quota_fn, bucket_bits),
        "_group",
    )
    joined_df = cutoffs.attach_to(keyed_df)
    flagged_df = joined_df.withColumn(
        "chosen", expr("_pick < _cut OR _pick = _cut AND _places > 0")
    )
    needs_tiebreak = expr("_places > 0 AND _places < _copies")
    if tied_hashes := [
        cutoff
        for (cutoff,) in cutoffs.rows.filter(needs_tiebreak).select("_cut").collect()
    ]:
        is_tied = col("_pick").isin(tied_hashes) & needs_tiebreak & expr("_pick = _cut")
        rank = row_number().over(Window.partitionBy("_group").orderBy("_turn"))
        tied_df = joined_df.filter(is_tied).withColumn("chosen", rank <= col("_places"))
        flagged_df = flagged_df.filter(~is_tied).union(tied_df)
    return flagged_df.drop("_group", "_cut", "_places", "_copies")


def _find_cutoffs(
    hashes: DataFrame, quota_fn: Callable[[DataFrame], DataFrame], bucket_bits: int
) -> DataFrame:
    """Return each group's cutoff hash, the number of rows with that hash, and how many to select.

    Per-bucket counts locate the bucket containing the cutoff, so only that bucket is sorted.
    """
    hashes = hashes.filter(
        "_group IS NOT NULL"
    )  # Matching filters let both join sides reuse a scan.
    hashes = hashes.withColumn("_bucket", shiftright("_pick", 64 - bucket_bits))

    def filter_to_cutoff(counts: DataFrame, order_col: str) -> DataFrame:
        running_total = F.sum("count").over(
            Window.partitionBy("_group").orderBy(order_col)
        )
        remaining_df = counts.withColumn(
            "left", col("quota") - running_total + col("count")
        )
        return remaining_df.filter("left + int(quota = 0) BETWEEN 1 AND count")

    bucket_counts = hashes.groupBy("_group", "_bucket").count()
    sizes = bucket_counts.groupBy("_group").agg(F.sum("count").alias("size"))
    cutoff_buckets = filter_to_cutoff(
        bucket_counts.join(quota_fn(sizes), "_group"), "_bucket"
    )
    cutoff_buckets = cutoff_buckets.selectExpr(
        "_group", "_bucket AS _last", "left AS quota"
    )
    candidates = (
        LookupTable(cutoff_buckets, "_group")
        .attach_to(hashes)
        .filter("_bucket = _last")
    )
    cutoff_hashes = filter_to_cutoff(
        candidates.groupBy("_group", "quota", "_pick").count(), "_pick"
    )
    return cutoff_hashes.selectExpr(
        "_group", "_pick AS _cut", "left AS _places", "count AS _copies"
    )


def _train_quotas(sizes: DataFrame, test_share: Fraction) -> DataFrame:
    """Allocate training rows across classes using the largest remainder method."""
    all_classes = (
        Window.partitionBy()
    )  # Unpartitioned, but there is only one row per class.
    total = col("total")
    train_size = col("places")
    numerator = train_size.cast("decimal(19)") * col(
        "size"
    )  # Overflows bigint at 3 billion rows.
    unallocated = train_size - F.sum("whole").over(all_classes)
    remainder_rank = row_number().over(Window.orderBy(desc("remainder"), "_group"))
    return (
        sizes.withColumn("total", F.sum("size").over(all_classes))
        .withColumn("places", total - held_out_size(total, test_share))
        .withColumns(
            {
                "whole": call_function("div", numerator, total),
                "remainder": numerator % total,
            }
        )
        .withColumn("quota", col("whole") + (remainder_rank <= unallocated).cast("int"))
    )


def stratified_split(
    flows: DataFrame, test_share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column, stratified by class and exact to within one row."""
    return split_hashed_rows(stage(with_sampling_hashes(flows, seed)), test_share)


def split_hashed_rows(
    hashed_df: DataFrame, test_share: Fraction = TEST_FRACTION
) -> DataFrame:
    """Like `stratified_split`, for `with_sampling_hashes` output the caller stages and releases."""
    flagged_df = sample_exact(
        hashed_df, col("label"), partial(_train_quotas, test_share=test_share)
    )
    split = when(col("chosen"), TRAIN).otherwise(TEST)
    return flagged_df.withColumn("split", split).drop("_pick", "_turn", "chosen")


def stable_split(
    flows: DataFrame, test_share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` by row hash. The ratio is approximate, but a flow's split never changes."""
    is_test = uniform_hash(flows, seed) < float(test_share)
    return flows.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def split_sizes(flows: DataFrame) -> DataFrame:
    """Return the ``train_rows`` and ``test_rows`` counts for each class."""
    return flows.groupBy("label").agg(
        *(
            count_if(col("split") == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        )
    )


def _number_in_hash_order(hashed_df: DataFrame, columns: list[str]) -> DataFrame:
    bucket = shiftright("_turn", 64 - BUCKET_BITS)
    return with_global_row_number(hashed_df, bucket, ["_turn", "_pick"], 0).select(
        "place", *columns
    )


def shuffle(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``place``, a zero-based row number in pseudo-random order."""
    return _number_in_hash_order(stage(with_sampling_hashes(df, seed)), df.columns)


def _balanced_quotas(sizes: DataFrame) -> DataFrame:
    return sizes.selectExpr(
        "*", "if(count(*) OVER () = 2, min(size) OVER (), 0) AS quota"
    )


def balanced_sample(flows: DataFrame, seed: int = SEED) -> DataFrame:
    """Undersample the majority class (benign or threat) and number rows in pseudo-random order."""
    hashed_df = stage(with_sampling_hashes(flows, seed))
    flagged_df = sample_exact(hashed_df, is_threat(col("label")), _balanced_quotas)
    return _number_in_hash_order(flagged_df.filter("chosen"), flows.columns)
