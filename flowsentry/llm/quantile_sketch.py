"""Quantile sketches as tables of logarithmic buckets (DDSketch; Masson et al., 2019).

A sketch is the set of ``bucket, count`` rows for one key. Sketches merge by summing counts, in any
order and without added error, so they can be stored and combined across tasks, groups and crawls.
Quantile estimates have at most 1% relative error, and values below 1e-6 are treated as 0.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_INDEXABLE_VALUE = 1e-6


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a non-negative column, ignoring nulls."""
    bucket = ceil(log(col(value_col) / _MIN_INDEXABLE_VALUE) / math.log(_GAMMA))
    bucket = (
        when(col(value_col) > _MIN_INDEXABLE_VALUE, bucket).otherwise(0).alias("bucket")
    )
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and an estimate of each named quantile (inverse CDF) per key."""
    key_window = Window.partitionBy(*keys)
    cumulative = merge(sketches, keys).withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy("bucket")),
            "n_values": F.sum("count").over(key_window),
        }
    )
    bucket_value = _MIN_INDEXABLE_VALUE * F.pow(_GAMMA, "bucket") * (1 - RELATIVE_ERROR)
    value = when(col("bucket") > 0, bucket_value).otherwise(0.0)
    estimates = (
        F.min(when(col("reached") >= quantile * col("n_values"), value)).alias(name)
        for name, quantile in quantiles.items()
    )
    return cumulative.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"), *estimates
    )
