"""Reports over the full audit log.

Each report uses map-side partial aggregation, so data skewed toward one source or class adds no
extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from flowsentry.functions.attributions import (
    TOP_FEATURE_COUNT,
    entries_from_json,
    json_has_entries,
)
from flowsentry.functions.labels import (
    is_high_severity,
    is_threat,
    needs_narrative,
    severity,
)
from flowsentry.functions.pseudonyms import is_pseudonym
from flowsentry.functions.times import utc_date
from flowsentry.operators.decisions import UNKNOWN, with_technique
from flowsentry.operators.relational import select_without_pushdown

# Placeholders for the top attack when there are no threats or no rows, respectively.
NO_ATTACK = "None"
NO_EVENTS = "\N{EM DASH}"

# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# Approximate quantiles have a relative rank error of at most 1/500.
QUANTILE_ACCURACY = 500


def _is_threat_prediction() -> Column:
    return is_threat(col("prediction"))


def _log_date() -> Column:
    return utc_date(col("logged_at")).alias("log_date")


def _model_version() -> Column:
    return expr("coalesce(nullif(model_version, ''), 'unknown') AS model_version")


def with_features(audit_df: DataFrame) -> DataFrame:
    """Add a ``features`` column parsed from the stored ``top_features`` JSON."""
    features = entries_from_json(col("top_features")).alias("features")
    return select_without_pushdown(audit_df, audit_df.columns, features)


def summary_kpis(audit_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute event and threat counts, threat rate, mean confidence, top attack and time range."""
    events, total = col("events"), F.sum("events")
    threats = F.sum(when(_is_threat_prediction(), events).otherwise(0))
    top_attack = F.min(
        when(_is_threat_prediction(), struct((-events).alias("rank"), "prediction"))
    )
    placeholder = when(total > 0, NO_ATTACK).otherwise(NO_EVENTS)
    per_prediction_df = audit_df.groupBy(*group_cols, "prediction").agg(
        count("*").alias("events"),
        F.sum("confidence").alias("confidence_sum"),
        F.min("logged_at").alias("oldest_at"),
        F.max("logged_at").alias("newest_at"),
    )
    return per_prediction_df.groupBy(*group_cols).agg(
        coalesce(total, lit(0)).alias("total_events"),
        coalesce(threats, lit(0)).alias("threats"),
        coalesce(100 * threats / total, lit(0.0)).alias("threat_rate_pct"),
        (F.sum("confidence_sum") / total).alias("avg_confidence"),
        coalesce(top_attack["prediction"], placeholder).alias("top_attack"),
        F.min("oldest_at").alias("oldest_at"),
        F.max("newest_at").alias("newest_at"),
    )


def daily_kpis(audit_df: DataFrame) -> DataFrame:
    """Compute the summary KPIs for each UTC day."""
    dated_df = audit_df.withColumn("log_date", _log_date())
    return summary_kpis(dated_df, "log_date").drop("oldest_at", "newest_at")


def severity_by_technique(audit_df: DataFrame) -> DataFrame:
    """Report threats by severity, source count and last seen per stored tactic and technique."""
    high_count = count_if(is_high_severity(col("confidence")))
    return (
        audit_df.filter(_is_threat_prediction())
        .fillna(UNKNOWN, ["tactic", "technique_id"])
        .groupBy("tactic", "technique_id")
        .agg(
            high_count.alias("high_count"),
            (count("*") - high_count).alias("medium_count"),
            count_distinct("ip_hash").alias("source_count"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def latest_threat_per_source(audit_df: DataFrame) -> DataFrame:
    """Return the counts and latest threat for each ``ip_hash`` with at least one threat."""
    detail_cols = ("prediction", "confidence", "technique_id")
    return (
        audit_df.groupBy("ip_hash")
        .agg(
            count_if(_is_threat_prediction()).alias("threat_count"),
            count("*").alias("event_count"),
            F.max(
                when(
                    _is_threat_prediction(),
                    struct("logged_at", "audit_id", *detail_cols),
                )
            ).alias("newest"),
        )
        .filter("threat_count > 0")
        .select("*", "newest.*")
        .select(
            "ip_hash",
            "threat_count",
            "event_count",
            "audit_id",
            "logged_at",
            *detail_cols,
        )
        .withColumn("severity", severity(col("prediction"), col("confidence")))
    )


def explode_features(audit_df: DataFrame) -> DataFrame:
    """Return one row per stored feature attribution, with its 1-based position as ``place``."""
    return (
        with_features(audit_df)
        .selectExpr(
            "audit_id", "prediction", "posexplode(features) AS (position, item)"
        )
        .selectExpr("audit_id", "position + 1 AS place", "prediction", "item.*")
    )


def top_feature_ranking(
    audit_df: DataFrame, top_n: int = TOP_FEATURE_COUNT
) -> DataFrame:
    """Return the ``top_n`` features most often listed in ``top_features`` per threat class."""
    rank_window = Window.partitionBy("prediction").orderBy(desc("mentions"), "feature")
    return (
        explode_features(audit_df.filter(_is_threat_prediction()))
        .groupBy("prediction", "feature")
        .agg(
            count("*").alias("mentions"),
            avg(F.abs("shap_value")).alias("mean_abs_shap"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("prediction", "place", "feature", "mentions", "mean_abs_shap")
    )


def compliance_violations(audit_df: DataFrame) -> DataFrame:
    """Return one row per audit record and failed compliance check.

    The offending value is deliberately omitted because it may be a raw IP address.
    """
    checks = {
        "bad_pseudonym": ~is_pseudonym(col("ip_hash")),
        "no_model_version": expr("coalesce(model_version, '') = ''"),
        "no_features": ~json_has_entries(col("top_features")),
        "wrong_technique": expr(
            "NOT (technique_id <=> technique.technique_id AND tactic <=> technique.tactic)"
        ),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in checks.items())
    )
    return (
        with_technique(audit_df)
        .select("audit_id", explode(violations).alias("violation"), "logged_at")
        .dropna(subset="violation")
    )


def model_version_report(audit_df: DataFrame) -> DataFrame:
    """Summarize the active period, threat counts and severity for each model version."""
    confidence = col("confidence")
    return audit_df.groupBy(_model_version()).agg(
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        count("*").alias("total_events"),
        count_if(_is_threat_prediction()).alias("threats"),
        count_if(_is_threat_prediction() & is_high_severity(confidence)).alias(
            "high_severity"
        ),
        count_if(_is_threat_prediction() & needs_narrative(confidence)).alias(
            "narratives_due"
        ),
        avg(confidence).alias("avg_confidence"),
    )


def distinct_sources(audit_df: DataFrame) -> DataFrame:
    """Estimate distinct sources per day and prediction without shuffling ``ip_hash`` values."""
    event_count = count("*")
    estimate = hll_sketch_estimate(hll_sketch_agg("ip_hash", DISTINCT_SKETCH_BITS))
    return audit_df.groupBy(_log_date(), "prediction").agg(
        event_count.alias("event_count"),
        greatest(least(estimate, event_count), lit(1)).alias("source_estimate"),
    )


def top_threat_sources(audit_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find sources with at least ``min_share`` of all threats using one frequent-items sketch.

    The count error is under a fifth of that share. Sources with half the share never appear.
    """
    top_k = int(2 / min_share)
    max_tracked = int(20 / min_share)
    return (
        audit_df.filter(_is_threat_prediction())
        .selectExpr(
            f"approx_top_k(ip_hash, {top_k}, {max_tracked}) AS leaders",
            "count(*) AS total_threats",
        )
        .selectExpr("inline(leaders) AS (ip_hash, threat_estimate)", "total_threats")
        .filter(col("threat_estimate") >= col("total_threats") * (0.75 * min_share))
    )


def confidence_quantiles(audit_df: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of confidence per model version and prediction."""
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        "confidence", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return audit_df.groupBy(_model_version(), "prediction").agg(
        count("*").alias("event_count"),
        *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
    )
