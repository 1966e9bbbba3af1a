"""Tests for request serving, flow replay and narrative generation. All LLM responses are stubbed."""

import io
import json
import urllib.request
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from flowsentry.jobs import replay, serving
from flowsentry.operators import narratives
from flowsentry.operators.features import add_ratios
from flowsentry.operators.requests import checked_bodies, derive_omitted_ratios
from flowsentry.operators.scoring import classify
from flowsentry.plans import detections, detections_sql, flows, requests, saved_model
from flowsentry.schema import REQUEST_BODIES_SCHEMA
from flowsentry.sources.answers import ResponseStore
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.daily_tables import Quarantine
from flowsentry.sources.inputs import read_input, stream_parquet
from flowsentry.sources.model_store import load_model
from flowsentry.sources.tables import Table
from flowsentry.streaming.auditing import ScoringService
from tests.comparing import assert_matches_sql
from tests.rows import (
    make_timestamp,
    detection,
    flow,
    create_input_df,
    ip_hash,
    request,
)


def read_stored_text(directory):
    """Return the contents of all Parquet and JSON files under a directory as one string."""
    tables = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in directory.rglob("*.parquet")
    ]
    return "\n".join(tables + [path.read_text() for path in directory.rglob("*.json")])


def test_overlapping_batches_are_audited_once_without_raw_ips(spark, odd_dir, tmp_path):
    requests_df = read_input(spark, odd_dir, "score_requests")
    for batch_df in (
        requests_df.filter("request_id <= 31"),
        requests_df.filter("request_id >= 25"),
    ):
        responses_df = serving.serve_requests(
            batch_df, odd_dir, f"{tmp_path}/audit", str(tmp_path)
        )

    predictions = {row.request_id: row.prediction for row in responses_df.collect()}
    audit_df = AuditLog(spark, f"{tmp_path}/audit").decisions("request_id")
    assert sorted(audit_df["request_id", "prediction"].collect()) == sorted(
        predictions.items()
    )
    quarantined_df = Quarantine(spark, f"{tmp_path}/quarantine").table.read()[
        "origin_id", "reason"
    ]
    expected_reasons = [(30, "no_features"), (34, "null_value"), (35, "infinite_value")]
    assert sorted(quarantined_df.collect()) == expected_reasons
    prompted_ids = {
        row.request_id for row in Table(spark, f"{tmp_path}/prompts").read().collect()
    }
    assert (
        prompted_ids
        == {key for key, label in predictions.items() if label != "BENIGN"}
        != set()
    )
    assert "192.0.2." not in read_stored_text(tmp_path)


def test_derives_omitted_ratios_and_preserves_provided_values(spark):
    features = {
        "total_fwd_packets": 3.0,
        "total_backward_packets": 1.0,
        "pkt_rate": 9.0,
    }
    requests_df = create_input_df(
        spark,
        "score_requests",
        [request(1, features=features), request(2, features=None)],
    )
    derived_row, null_features_row = derive_omitted_ratios(requests_df).collect()
    assert derived_row.features == pytest.approx(
        features | {"fwd_bwd_ratio": 0.75, "fwd_bytes_ratio": 0}
    )
    assert null_features_row.features is None


def test_rejected_bodies_are_quarantined(spark, odd_dir, tmp_path):
    bodies_df = read_input(spark, odd_dir, "request_bodies")
    rejected_df = serving.validate_bodies(bodies_df, odd_dir, str(tmp_path)).filter(
        "status != 'ok'"
    )
    quarantined_df = Quarantine(spark, f"{tmp_path}/quarantine").table.read()[
        "origin_id", "reason"
    ]
    assert sorted(quarantined_df.collect()) == sorted(
        rejected_df["body_id", "status"].collect()
    )


def test_accepts_valid_bodies_exceeding_jvm_parser_limits(spark, setting):
    setting("spark.sql.variant.allowDuplicateKeys", "false")
    nested_array = "[" * 30_000 + "]" * 30_000
    valid_prefix = '"source_ip": "a]", "features": {"pkt_rate": 2'
    cases = {
        f'{{{valid_prefix}}}, "more": {nested_array}}}': ("ok", 0, 2.0),
        f'{{{valid_prefix}.5{"0" * 1_200}, "other": {"9" * 5_000}}}}}': ("ok", 1, 2.5),
        f'{{{valid_prefix}, "{"k" * 60_000}": 1}}}}': ("ok", 1, 2.0),
        f'{{{valid_prefix}, "pkt_rate": 3}}}}': ("ok", 0, 3.0),
        f'{{{valid_prefix}{"0" * 1_200}}}}}': ("bad_value", None, float("inf")),
        f'{{"features": {{"pkt_rate": {nested_array}}}}}': ("bad_value", None, None),
        f'{{"features": {nested_array}}}': ("bad_features", None, None),
        f'{{"features": {{}}, "source_ip": {nested_array}}}': (
            "bad_source_ip",
            None,
            None,
        ),
    }
    malformed_values = (
        nested_array[1:],
        nested_array[:-1],
        nested_array.replace("[]", "[1,]"),
        "[[NaN]]",
        "[{]}",
        '[["]]',
    )
    cases |= {
        f'{{{valid_prefix}}}, "more": {text}}}': ("malformed", None, None)
        for text in malformed_values
    }
    bodies = [
        {"body_id": n, "received_at": make_timestamp(n), "body": body}
        for n, body in enumerate(cases)
    ]
    validated_rows = checked_bodies(
        create_input_df(spark, "request_bodies", bodies), ["pkt_rate"]
    ).collect()
    actual = [
        (row.status, row.unknown_features, row.pkt_rate) for row in validated_rows
    ]
    assert actual == list(cases.values())
    assert validated_rows[0].ip_hash == ip_hash("a]")
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_second_replay_is_fully_audited(spark, odd_dir, tmp_path):
    test_df = create_input_df(spark, "flows", list(map(flow, range(1, 8))))
    input_dir = f"{tmp_path}/inbox"
    for _ in range(2):
        replay.send_requests(test_df, input_dir, balanced=False)
    service = ScoringService(spark, f"{tmp_path}/job", f"{tmp_path}/audit", odd_dir)
    audit_df = service.catch_up(stream_parquet(spark, input_dir, REQUEST_BODIES_SCHEMA))
    assert sorted(row.body_id for row in audit_df.collect()) == list(range(14))


def test_bulk_scoring_counts_skipped_flows_and_stores_no_raw_ips(
    spark, odd_dir, tmp_path
):
    archive_df = read_input(spark, odd_dir, "flows")
    scores = serving.score_archive(archive_df, odd_dir, str(tmp_path))
    assert (
        scores.unscored_flows
        == archive_df.distinct().count() - scores.detections.count()
        == 7
    )
    assert "192.0.2." not in read_stored_text(tmp_path)


def test_replay_predictions_match_direct_scoring(spark, tiny_dir):
    feed = saved_model.replay_feed_stream(spark, tiny_dir).orderBy("body_id").collect()
    test_df = add_ratios(flows.stratified_split(spark, tiny_dir)).filter(
        "split = 'test'"
    )
    scored_df = classify(test_df, load_model(spark, tiny_dir), ["label"])
    direct_predictions = [row[:3] for row in scored_df.collect()]
    threats = sorted(row for row in direct_predictions if row[0] != "BENIGN")

    assert [row.body_id for row in feed] == list(range(2 * len(threats)))
    assert sorted(row[1:4] for row in feed if row.label != "BENIGN") == threats
    assert {row[1:4] for row in feed} <= set(direct_predictions)
    assert all(row.feed_line.startswith(f"[{row.body_id:05d}] ") for row in feed)


def test_prompts_include_expected_text_and_omit_source_ip(spark, data_dir):
    prompts_df = detections.analyst_prompts(spark, data_dir)
    assert_matches_sql(prompts_df.drop("prompt"), detections_sql.PROMPT_TEXTS, data_dir)
    for row in prompts_df.join(
        read_input(spark, data_dir, "detections"), "detection_id"
    ).collect():
        assert all(
            text in row.prompt
            for text in (*row[1:5], row.prediction, "three sentences")
        )
        assert not row.source_ip or row.source_ip not in row.prompt


def run_threat_narration(
    detections_df, narrator, output_dir, required_only=False, **options
):
    store = ResponseStore(
        detections_df.sparkSession, str(output_dir), "detection_id", **options
    )
    return serving.narrate_threats(
        detections_df, narratives.live_narration(narrator), store, required_only
    )


def test_rerun_retries_only_failed_narratives(spark, odd_dir, tmp_path):
    def time_out_on_bot(prompt):
        if "Bot" in prompt or "bot" in prompt:
            raise TimeoutError("no reply")
        return " First answer. "

    def run_and_count_narratives(narrator):
        narratives_df = run_threat_narration(
            read_input(spark, odd_dir, "detections"), narrator, tmp_path
        )
        return dict(narratives_df.groupBy("narrative").count().collect())

    success_counts = {
        "First answer.": detections.analyst_prompts(spark, odd_dir).count() - 1
    }
    assert run_and_count_narratives(time_out_on_bot) == success_counts | {
        "LLM unavailable: TimeoutError: no reply": 1
    }
    assert run_and_count_narratives(lambda _: "Second answer.") == success_counts | {
        "Second answer.": 1
    }


def test_interrupted_run_preserves_committed_narratives(spark, tmp_path):
    def interrupt_second_commit(prompts_df):
        if next(commit_counter):
            raise KeyboardInterrupt
        return narratives.narrate(prompts_df, lambda _: "Before the stop.")

    run_threat_narration(
        create_input_df(spark, "detections", [detection(100)]),
        lambda _: "Earlier batch.",
        tmp_path,
    )
    batch_df = create_input_df(spark, "detections", list(map(detection, range(20))))
    commit_counter = count()
    store = ResponseStore(spark, str(tmp_path), "detection_id", prompts_per_commit=10)
    with pytest.raises(KeyboardInterrupt):
        serving.narrate_threats(batch_df, interrupt_second_commit, store)
    rows = run_threat_narration(batch_df, lambda _: "After.", tmp_path).collect()
    counts = Counter(row.narrative for row in rows)
    assert (
        counts.keys() == {"Earlier batch.", "Before the stop.", "After."}
        and counts.total() == 21
    )


def test_narratives_can_be_limited_to_high_confidence_threats(spark, odd_dir, tmp_path):
    prompts_df = detections.analyst_prompts(spark, odd_dir)
    narratives_df = run_threat_narration(
        read_input(spark, odd_dir, "detections"), None, tmp_path, True
    )
    assert (
        0
        < narratives_df.count()
        == prompts_df.filter("narrative_required").count()
        < prompts_df.count()
    )
    assert all(
        row.narrative.startswith("LLM unavailable") for row in narratives_df.collect()
    )


def test_falls_back_to_latest_recorded_response_without_llm(spark, odd_dir):
    narratives_df = detections.threat_narratives(spark, odd_dir)
    narratives_by_id = dict(narratives_df["detection_id", "narrative"].collect())
    assert len(narratives_by_id) == detections.analyst_prompts(spark, odd_dir).count()
    assert [narratives_by_id[key] for key in (1, 2, 13, 14, 250)] == [
        " Second. ",
        "LLM unavailable: timed out",
        "",
        "LLM unavailable: ",
        "LLM unavailable: no call was recorded",
    ]
    responses = requests.narrated_responses(spark, odd_dir).collect()
    assert {(row.wants_narrative, row.narrative) for row in responses} == {
        (False, None),
        (True, narratives_by_id[250]),
    }


def test_backlog_lists_high_confidence_threats_without_narratives(spark, odd_dir):
    backlog = {
        row.detection_id: row
        for row in detections.narrative_backlog(spark, odd_dir).collect()
    }
    attempted = {
        key: row[4:7] for key, row in backlog.items() if row.reason != "never_asked"
    }
    assert attempted == {
        2: ("failed", 2, "timed out"),
        13: ("empty", 1, None),
        14: ("failed", 1, None),
    }
    unattempted_ids = {
        -45,
        11,
        12,
        16,
        20,
        21,
        35,
        36,
        37,
        *range(40, 45),
        250,
        1_234_567,
    }
    assert backlog.keys() - attempted.keys() == unattempted_ids
    assert backlog[250][1:7] == (
        make_timestamp(250),
        "DDoS",
        0.95,
        "never_asked",
        0,
        None,
    )
    assert "DDoS" in backlog[250].prompt


def test_backoff_narrator_attempts_every_prompt_during_transient_outage(monkeypatch):
    def flaky_narrator(prompt):
        if prompt < 30:
            raise ConnectionError(f"refused {prompt}")
        return "Fine."

    delays = []
    monkeypatch.setattr(narratives.time, "sleep", delays.append)
    responses = list(map(narratives.BackoffNarrator(flaky_narrator), range(1_000)))
    failures = [
        (f"LLM unavailable: ConnectionError: refused {n}", False) for n in range(30)
    ]
    assert responses == failures + [("Fine.", True)] * 970
    assert delays == [0.05, 0.1, 0.2, 0.4, 0.8, 1.6, *[2.0] * 5]


def test_ollama_client_posts_prompt_and_returns_response(monkeypatch):
    def fake_urlopen(http_request, timeout):
        payload = json.loads(http_request.data)
        echo = [http_request.full_url, payload["model"], payload["prompt"]]
        return io.StringIO(json.dumps({"response": echo}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    narrator = narratives.OllamaNarrator("http://models.example/", "small")
    assert narrator("Explain.") == [
        "http://models.example/api/generate",
        "small",
        "Explain.",
    ]
