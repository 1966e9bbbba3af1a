"""Approximate queries stay within their stated error bounds of the exact result."""

from collections import Counter, defaultdict

import pytest

from flowsentry.operators import audit_reports, scoring
from flowsentry.operators.features import add_ratios
from flowsentry.plans import audit, flows, flows_sql, saved_model
from flowsentry.sources.model_store import load_model
from tests.comparing import run_sql
from tests.rows import flow, create_input_df


def query_grouped_values(sql, data_dir):
    """Run the query and return the last column's values, grouped by the other columns."""
    groups = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        *key, value = row.values()
        groups[tuple(key)].append(value)
    return groups


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_feature_quantiles(spark, data_dir):
    sql = f"SELECT feature, value FROM ({flows_sql.FEATURE_VALUES}) WHERE value IS NOT NULL"
    values = query_grouped_values(sql, data_dir)
    rows = flows.feature_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == 5 * len(values)
    for feature, percentile, value_count, estimate in rows:
        assert value_count == len(values[feature,])
        assert_is_quantile(estimate, values[feature,], percentile / 100, 0.005)


def test_confidence_quantiles(spark, data_dir):
    version_expr = "if(model_version <> '', model_version, 'unknown')"
    values = query_grouped_values(
        f"SELECT {version_expr}, prediction, confidence FROM audit_log", data_dir
    )
    rows = audit.confidence_quantiles_approx(spark, data_dir).collect()
    assert {row[:2]: row.event_count for row in rows} == {
        k: len(v) for k, v in values.items()
    }
    for row in rows:
        for percentile in (10, 50, 90):
            assert_is_quantile(
                row[f"p{percentile}"], values[row[:2]], percentile / 100, 0.01
            )


def test_distinct_sources(spark, data_dir):
    sources = query_grouped_values(
        "SELECT logged_at::DATE, prediction, ip_hash FROM audit_log", data_dir
    )
    rows = audit.distinct_sources_approx(spark, data_dir).collect()
    assert {row[:2]: row.event_count for row in rows} == {
        k: len(v) for k, v in sources.items()
    }
    for row in rows:
        assert row.source_estimate == pytest.approx(
            len(set(sources[row[:2]])), rel=0.05, abs=2
        )
        assert 1 <= row.source_estimate <= row.event_count


def assert_heavy_hitters(rows, counts):
    total = counts.total()
    assert {row.ip_hash for row in rows} >= {
        key for key in counts if counts[key] >= total / 100
    }
    for row in rows:
        assert row.total_threats == total
        assert counts[row.ip_hash] >= total / 200
        assert row.threat_estimate == pytest.approx(
            counts[row.ip_hash], abs=total / 200
        )


def test_top_threat_sources(spark, data_dir):
    threats = query_grouped_values(
        "SELECT ip_hash FROM audit_log WHERE prediction <> 'BENIGN'", data_dir
    )[()]
    assert_heavy_hitters(
        audit.top_threat_sources_approx(spark, data_dir).collect(), Counter(threats)
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    audit_df = spark.range(300_000, numPartitions=12).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id < 4500 THEN 1 WHEN id % 66 = 1 THEN 2"
        " WHEN id % 210 = 2 THEN 3 ELSE id END) AS ip_hash",
        "'Bot' AS prediction",
        "TIMESTAMP_NTZ '2026-03-08 02:30:00' AS logged_at",
    )
    counts = Counter(audit_df.toArrow()["ip_hash"].to_pylist())
    assert_heavy_hitters(audit_reports.top_threat_sources(audit_df).collect(), counts)
    estimate = audit_reports.distinct_sources(audit_df).first().source_estimate
    assert estimate == pytest.approx(len(counts), rel=0.05)


def assert_valid_importance_estimates(estimates, features_df, model):
    explained = scoring.explain(features_df, model, []).collect()
    shap_by_feature = zip(*(row.shap_values for row in explained))
    exact = dict(
        zip(model.features, (sum(map(abs, v)) / len(v) for v in shap_by_feature))
    )
    actual = {row.feature: row.mean_abs_shap for row in estimates}
    assert actual == pytest.approx(exact, abs=0.05 * max(exact.values(), default=0))
    assert all(actual[name] == 0 for name in exact if exact[name] == 0)
    assert all(row.flow_count == len(explained) for row in estimates)


def test_flow_importance(spark, data_dir):
    estimates = saved_model.flow_importance_approx(spark, data_dir).collect()
    features_df = add_ratios(flows.flows_clean(spark, data_dir))
    model = load_model(spark, data_dir)
    assert_valid_importance_estimates(estimates, features_df, model)


def test_importance_sample_grows_until_error_bound_is_met(spark, sample_dir):
    near_duplicates_df = create_input_df(
        spark, "flows", [flow(7, flow_id=str(i)) for i in range(5_000)]
    )
    features_df = add_ratios(
        flows.flows_clean(spark, sample_dir).union(near_duplicates_df)
    )
    model = load_model(spark, sample_dir)
    estimates = scoring.estimate_importance(
        features_df, features_df.count(), model, first_sample=20
    ).collect()
    assert_valid_importance_estimates(estimates, features_df, model)
