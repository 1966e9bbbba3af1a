"""Relational operators return the same rows above and below their size thresholds."""

import random

import pytest

from flowsentry.operators import dashboard, history, relational
from tests.comparing import get_physical_plan
from tests.rows import (
    make_timestamp,
    make_audit_row,
    detection,
    create_input_df,
    ip_hash,
)


@pytest.mark.parametrize("max_rows, broadcast", [(3, True), (2, False)])
def test_broadcasts_lookup_table_only_within_row_limit(
    spark, setting, max_rows, broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(3).selectExpr("id AS key", "id * 10 AS value")
    fact_df = spark.range(100).selectExpr("if(id < 50, 0, id % 4) AS key", "id")
    joined_df = relational.LookupTable(lookup_df, "key", max_rows).attach_to(fact_df)
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == broadcast
    expected = [(key, row_id, key * 10) for key, row_id in fact_df.collect() if key < 3]
    assert sorted(joined_df.collect()) == sorted(expected)


@pytest.mark.parametrize("claimed_rows", [10, relational.MAX_BROADCAST_HASHES + 1])
def test_filter_new_rows_excludes_existing_rows(spark, claimed_rows):
    new_df = relational.filter_new_rows(
        spark.range(10), claimed_rows, spark.range(3, 500), ["id"]
    )
    assert sorted(row.id for row in new_df.collect()) == [0, 1, 2]


def test_fingerprints_match_distinct_semantics(spark):
    values = [None, 0.0, -0.0, 1.0, float("nan")]
    rows = [(a, b, text) for a in values for b in values for text in (None, "")]
    df = spark.createDataFrame(rows, "a double, b double, text string")
    assert df.select(relational.fingerprint(df)).distinct().count() == 4 * 4 * 2


@pytest.mark.parametrize("limit", [0, 7, dashboard.MAX_TOP_ROWS + 1, -1, None])
def test_export_recent_records_supports_any_limit(spark, limit):
    rows = [
        make_audit_row(i, logged_at=make_timestamp(i * 37 % 50)) for i in range(120)
    ]
    ids = [row["audit_id"] for row in sorted(rows, key=lambda row: row["logged_at"])][
        ::-1
    ]
    recent_df = dashboard.export_recent_records(
        create_input_df(spark, "audit_log", rows), limit
    )
    expected = ids if limit == -1 else ids[:limit]
    assert sorted(recent_df.select("place", "audit_id").collect()) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("slot_seconds", [1, 10, 1_000])
def test_source_history_matches_brute_force_join(spark, slot_seconds):
    rng = random.Random(slot_seconds)
    source_ips = ["192.0.2.1"] * 5 + ["192.0.2.2", "192.0.2.3"]
    audit_rows = [
        make_audit_row(
            i,
            logged_at=make_timestamp(rng.randrange(-100, 120) / 2),
            ip_hash=ip_hash(rng.choice(source_ips)),
            prediction=rng.choice(["BENIGN", "BENIGN", "Bot", "DDoS"]),
        )
        for i in range(300)
    ]
    threats = [
        detection(
            i,
            detected_at=make_timestamp(rng.randrange(5, 160) / 2),
            source_ip=rng.choice([*source_ips, "192.0.2.4"]),
        )
        for i in range(150)
    ]

    def compute_history_brute_force(threat):
        source_hash = ip_hash(threat["source_ip"])
        prior_events = [
            r
            for r in audit_rows
            if r["ip_hash"] == source_hash and r["logged_at"] < threat["detected_at"]
        ]
        attacks = [row for row in prior_events if row["prediction"] != "BENIGN"]
        latest_attack = max(
            attacks, key=lambda row: (row["logged_at"], row["audit_id"]), default={}
        )
        counts = (threat["detection_id"], source_hash, len(prior_events), len(attacks))
        return (
            *counts,
            latest_attack.get("logged_at"),
            latest_attack.get("prediction"),
        )

    history_df = history.source_history(
        create_input_df(spark, "detections", threats * 2),
        create_input_df(spark, "audit_log", audit_rows),
        slot_seconds,
    )
    assert sorted(history_df.collect()) == list(
        map(compute_history_brute_force, threats)
    )
