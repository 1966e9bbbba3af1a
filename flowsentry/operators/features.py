"""Feature engineering and profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
)

from flowsentry.functions.ratios import RATIOS
from flowsentry.schema import IDENTITY_COLUMNS

PERCENTILES = (1, 25, 50, 75, 99)
# Bounds the relative rank error of approximate quantiles at 1/1,000.
QUANTILE_ACCURACY = 1_000

_NON_FEATURE_COLUMNS = {*IDENTITY_COLUMNS, "label", "split"}


def add_ratios(flows: DataFrame) -> DataFrame:
    """Add each ratio feature whose input columns are all present."""
    available_cols = set(flows.columns)
    return flows.withColumns(
        {
            name: ratio.column()
            for name, ratio in RATIOS.items()
            if ratio.inputs <= available_cols
        }
    )


def feature_names(flows: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in flows.columns if name not in _NON_FEATURE_COLUMNS]


def feature_table(flows: DataFrame) -> DataFrame:
    """Select measures and ratios, then ``label`` and ``split`` if present; drop identity columns."""
    with_ratios = add_ratios(flows)
    passthrough_cols = [name for name in ("label", "split") if name in flows.columns]
    return with_ratios.select(*feature_names(with_ratios), *passthrough_cols)


def _unpivot_features(features: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per flow and ``feature``, replacing NaN in ``value`` with null."""
    long_df = features.unpivot(
        list(id_cols), feature_names(features), "feature", "value"
    )
    return long_df.withColumn("value", nanvl("value", lit(None)))


def profile_by_class(features: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and zero count per class and feature, ignoring NaN."""
    return (
        _unpivot_features(features, "label")
        .groupBy("label", "feature")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            count_if(col("value") == 0).alias("zero_count"),
        )
    )


def estimate_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles using one sketch per feature, ignoring NaN."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary_exprs = []
    for name in feature_names(features):
        value_expr = f"nanvl(`{name}`, NULL)"
        summary_exprs.append(
            f"struct('{name}' AS feature, count({value_expr}) AS value_count,"
            f" approx_percentile({value_expr}, array({probabilities}), {QUANTILE_ACCURACY}) AS estimate)"
        )
    return (
        features.selectExpr(f"array({', '.join(summary_exprs)}) AS summaries")
        .select(inline("summaries"), lit(list(percentiles)).alias("percentile"))
        .select("feature", "value_count", inline(arrays_zip("percentile", "estimate")))
        .select("feature", "percentile", "value_count", "estimate")
    )
