"""Physical plans read only the required data and avoid unnecessary shuffles."""

import re

import pytest

from flowsentry.plans import audit, detections, flows, requests, runs
from tests.comparing import get_physical_plan


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (audit.audit_recent, 0),
        (audit.audit_feature_rows, 0),
        (audit.audit_compliance_check, 0),
        (audit.latest_threat_per_source, 1),
        (flows.flows_clean, 1),
        (flows.stratified_split_approx, 1),
        (flows.source_pseudonyms, 2),
        (detections.technique_enrichment, 1),
        (detections.analyst_prompts, 1),
        (requests.request_feature_alignment, 1),
    ],
)
def test_single_scan_without_joins_or_python_udfs(spark, tiny_dir, query, shuffles):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert (count("Scan", plan), count("Exchange", plan)) == (1, shuffles)
    assert not re.search("Join|EvalPython|MapInArrow", plan)


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (
            audit.severity_by_technique,
            "Not(EqualTo(prediction,BENIGN))",
            "top_features",
        ),
        (detections.technique_match_report, "IsNotNull(prediction)", "attributions"),
        (
            detections.source_history_lookup,
            "Not(EqualTo(prediction,BENIGN))",
            "attributions",
        ),
        (runs.missed_attack_rates, "Not(EqualTo(true_label,BENIGN))", "confidence"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, tiny_dir, query, pushed, unread):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert pushed in plan
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


def test_scoring_uses_single_map_in_arrow(spark, tiny_dir):
    plan = get_physical_plan(requests.request_attributions(spark, tiny_dir))
    assert (count("MapInArrow", plan), count("Exchange", plan)) == (1, 1)
    assert "source_ip" not in plan
