"""Every query whose result SQL can state returns exactly that result."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowsentry.plans import (
    audit,
    audit_sql,
    captures,
    captures_sql,
    detections,
    detections_sql,
    flows,
    flows_sql,
    requests,
    requests_sql,
    runs,
    runs_sql,
    saved_model,
    saved_model_sql,
)
from tests.comparing import assert_matches_sql, get_physical_plan

EXPECTED_SQL = {
    captures.capture_load: captures_sql.CAPTURE_LOAD,
    captures.capture_header_check: captures_sql.CAPTURE_HEADER_CHECK,
    captures.capture_line_validation: captures_sql.CAPTURE_LINE_VALIDATION,
    flows.flows_dedupe: flows_sql.FLOWS_DEDUPE,
    flows.flows_clean: flows_sql.FLOWS_CLEAN,
    flows.cleaning_counts: flows_sql.CLEANING_COUNTS,
    flows.missing_value_profile: flows_sql.MISSING_VALUE_PROFILE,
    flows.label_distribution: flows_sql.LABEL_DISTRIBUTION,
    flows.label_consolidation_report: flows_sql.LABEL_CONSOLIDATION_REPORT,
    flows.class_dictionary: flows_sql.CLASS_DICTIONARY,
    flows.feature_profile_by_class: flows_sql.FEATURE_PROFILE_BY_CLASS,
    flows.flow_technique_counts: flows_sql.FLOW_TECHNIQUE_COUNTS,
    flows.source_pseudonyms: flows_sql.SOURCE_PSEUDONYMS,
    saved_model.saved_model_release_gate: saved_model_sql.SAVED_MODEL_RELEASE_GATE,
    saved_model.boosting_round_curve: saved_model_sql.BOOSTING_ROUND_CURVE,
    saved_model.score_flows_bulk: saved_model_sql.SCORE_FLOWS_BULK,
    saved_model.labelled_flow_stream_scoring: saved_model_sql.LABELLED_FLOW_COUNTS,
    runs.run_metrics_log: runs_sql.RUN_METRICS_LOG,
    runs.confusion_matrix: runs_sql.CONFUSION_MATRIX,
    runs.classification_report: runs_sql.CLASSIFICATION_REPORT,
    runs.missed_attack_rates: runs_sql.MISSED_ATTACK_RATES,
    runs.run_quality_gate: runs_sql.RUN_QUALITY_GATE,
    runs.class_coverage_check: runs_sql.CLASS_COVERAGE_CHECK,
    runs.prediction_count_check: runs_sql.PREDICTION_COUNT_CHECK,
    runs.model_comparison: runs_sql.MODEL_COMPARISON,
    runs.alert_precision_by_confidence: runs_sql.ALERT_PRECISION_BY_CONFIDENCE,
    requests.request_body_validation: requests_sql.REQUEST_BODY_VALIDATION,
    requests.request_feature_alignment: requests_sql.REQUEST_FEATURE_ALIGNMENT,
    requests.request_feature_coverage: requests_sql.REQUEST_FEATURE_COVERAGE,
    requests.predict_requests: requests_sql.PREDICT_REQUESTS,
    requests.request_attributions: requests_sql.REQUEST_ATTRIBUTIONS,
    requests.train_serve_skew: requests_sql.TRAIN_SERVE_SKEW,
    requests.score_and_audit_requests: requests_sql.AUDITED_REQUESTS,
    requests.score_and_audit_stream: requests_sql.AUDITED_BODIES,
    detections.top_features_per_detection: detections_sql.TOP_FEATURES_PER_DETECTION,
    detections.feature_importance_by_class: detections_sql.FEATURE_IMPORTANCE_BY_CLASS,
    detections.technique_enrichment: detections_sql.TECHNIQUE_ENRICHMENT,
    detections.technique_match_report: detections_sql.TECHNIQUE_MATCH_REPORT,
    detections.technique_coverage: detections_sql.TECHNIQUE_COVERAGE,
    detections.detection_responses: detections_sql.DETECTION_RESPONSES,
    detections.detection_feed_lines: detections_sql.DETECTION_FEED_LINES,
    detections.source_history_lookup: detections_sql.SOURCE_HISTORY_LOOKUP,
    detections.audit_append_stream: detections_sql.AUDITED_DETECTIONS,
    detections.hourly_threat_counts_stream: detections_sql.HOURLY_THREAT_COUNTS,
    detections.source_status_upsert_stream: detections_sql.SOURCE_STATUS,
    audit.audit_recent: audit_sql.AUDIT_RECENT,
    audit.dashboard_snapshot: audit_sql.DASHBOARD_SNAPSHOT,
    audit.live_feed: audit_sql.LIVE_FEED,
    audit.latest_threat_detail: audit_sql.LATEST_THREAT_DETAIL,
    audit.audit_view: audit_sql.AUDIT_VIEW,
    audit.audit_daily_kpis: audit_sql.AUDIT_DAILY_KPIS,
    audit.severity_by_technique: audit_sql.SEVERITY_BY_TECHNIQUE,
    audit.latest_threat_per_source: audit_sql.LATEST_THREAT_PER_SOURCE,
    audit.audit_feature_rows: audit_sql.AUDIT_FEATURE_ROWS,
    audit.audit_top_feature_ranking: audit_sql.AUDIT_TOP_FEATURE_RANKING,
    audit.audit_compliance_check: audit_sql.AUDIT_COMPLIANCE_CHECK,
    audit.model_version_report: audit_sql.MODEL_VERSION_REPORT,
    audit.live_kpis_stream: audit_sql.LIVE_KPIS,
    audit.live_feed_stream: audit_sql.LIVE_THREAT_FEED,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, sample_dir, odd_dir, empty_dir, query):
    def check(data_dir):
        result = query(spark, data_dir)
        assert_matches_sql(result, EXPECTED_SQL[query], data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )

    # On tables this small most time goes into planning, which threads do side by side.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check, (sample_dir, odd_dir, empty_dir)))
