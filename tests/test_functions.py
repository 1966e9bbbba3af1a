"""Tests comparing column expressions with plain Python reference implementations."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from flowsentry.functions import attributions, labels, numbers, times
from flowsentry.functions.pseudonyms import pseudonym
from flowsentry.functions.techniques import TECHNIQUES, lookup_technique
from flowsentry.operators.requests import checked_bodies
from tests.comparing import collect_rows
from tests.rows import FEATURES, make_timestamp, create_input_df, ip_hash


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def run(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return df.select(expression(col("value"))).toArrow().column(0).to_pylist()

    return run


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounding_uses_exact_float_value(evaluate, places):
    rng = random.Random(places)
    midpoints = [(step + 0.5) / 10**places for step in range(-2_000, 2_000)]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-6, 10) for _ in range(2_000)
    ]
    values = [
        *midpoints,
        *(math.nextafter(midpoint, 0) for midpoint in midpoints),
        *random_values,
    ]
    rounded = evaluate(
        lambda v: numbers.round_half_even(v, places), [*values, 1e308], "double"
    )
    assert rounded == [*(round(value, places) for value in values), 1e308]
    formatted = evaluate(
        lambda value: numbers.format_fixed(value, places), values, "double"
    )
    assert formatted == [f"{value:z.{places}f}" for value in values]


def test_short_decimals_omit_exponent_and_extra_trailing_zeros(evaluate):
    values = [2.31, -1.0, 0.0003, -1e-9, 100.0, 1e7]
    formatted = evaluate(
        lambda value: numbers.format_short_decimal(value, 4), values, "double"
    )
    assert formatted == ["2.31", "-1.0", "0.0003", "0.0", "100.0", "10000000.0"]


def test_label_consolidation_requires_exact_match_after_trimming(evaluate):
    expected = {
        "\xa0DoS Hulk\t": "DDoS",
        "Web Attack \xef\xbf\xbd XSS": "Web Attack",
        "Web Attack \x96 XSS": "Web Attack \x96 XSS",
        "dos hulk": "dos hulk",
        "　": "",
        None: None,
    }
    assert evaluate(labels.class_of, expected) == list(expected.values())


def test_technique_lookup_covers_all_attack_classes_and_returns_first_match(evaluate):
    expected = {
        "DDoS": "T1498",
        "PortScan": "T1046",
        "Bot": "T1071",
        "FTP-Patator": "T1110",
        "SSH-Patator": "T1110.001",
        "Web Attack": "T1190",
        "Infiltration": "T1078",
        "Heartbleed": "T1557",
    }
    assert expected.keys() == TECHNIQUES.keys()
    expected |= {"BENIGN": None, "DoS Hulk": None, None: None}
    expected |= {"Robot": "T1071", "PORTSCAN+ddos": "T1498"}
    actual = evaluate(lambda name: lookup_technique(name)["technique_id"], expected)
    assert actual == list(expected.values())


def test_pseudonym_hashes_addresses_without_normalizing(evaluate):
    actual = evaluate(pseudonym, ["192.168.1.1", " 192.168.1.1", "b\xfccher", None])
    assert actual == [
        "c5eb5a4cc76a5cdb",
        *map(ip_hash, [" 192.168.1.1", "b\xfccher", "0.0.0.0"]),
    ]


def test_timestamp_functions_ignore_session_time_zone(evaluate):
    values = [
        make_timestamp(0),
        make_timestamp(0.000001),
        make_timestamp(1_802.25),
        make_timestamp(3_599.999999),
        make_timestamp(-2e9),
    ]
    formatted = evaluate(times.iso_text, values, "timestamp_ntz")
    assert formatted == [f"{value.isoformat()}+00:00" for value in values]
    hours = evaluate(times.hour_start, values, "timestamp_ntz")
    assert hours == [
        value.replace(minute=0, second=0, microsecond=0) for value in values
    ]


def generate_corrupted_json(text, count):
    """Yield fuzzed copies of a JSON string with a few characters deleted, inserted or repeated."""
    rng = random.Random(text)
    tokens = [
        *'{}[]",:\\ \n\t0-+.eE',
        "null",
        "NaN",
        "Infinity",
        "true",
        "'",
        "//",
        "\\u0041",
        "",
    ]
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            prefix_end = rng.randrange(len(mutated) + 1)
            suffix_start = max(
                0, prefix_end + rng.choice([0, 0, 1, 1, 2, rng.randint(-30, 30)])
            )
            mutated = mutated[:prefix_end] + rng.choice(tokens) + mutated[suffix_start:]
        yield mutated


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def test_attribution_parsing_matches_standard_json_parser(spark, evaluate):
    def parse_entries(text):
        items = parse_strict_json(text)
        return [
            {"feature": item["feature"], "shap_value": item["shap_value"]}
            for item in (items if isinstance(items, list) else [])
            if isinstance(item, dict)
            and isinstance(item.get("feature"), str)
            and isinstance(item.get("shap_value"), float)
        ]

    valid_json = (
        '[{"feature": "a", "shap_value": -1.25}, {"feature":"b","shap_value":3e-2}]'
    )
    payloads = [
        *generate_corrupted_json(valid_json, 3_000),
        '[{"feature": 1, "shap_value": 1, "feature": "last"}]',
        json.dumps([{"feature": "long", "shap_value": 0.5}] * 20_000),
    ]
    expected = list(map(parse_entries, payloads))
    assert evaluate(attributions.entries_from_json, payloads) == expected
    assert evaluate(attributions.json_has_entries, payloads) == list(
        map(bool, expected)
    )


def test_request_body_validation_matches_standard_json_parser(spark):
    def validate_body(text):
        body = parse_strict_json(text)
        if not isinstance(body, dict):
            return {"status": "malformed"}
        features = body.get("features")
        source_ip = body.get("source_ip", "0.0.0.0")
        if not isinstance(features, dict):
            return {"status": "bad_features"}
        if not isinstance(source_ip, str):
            return {"status": "bad_source_ip"}
        values = {name: features.get(name, 0.0) for name in FEATURES}
        if not all(
            isinstance(value, float) and math.isfinite(value)
            for value in values.values()
        ):
            return {"status": "bad_value"}
        unknown_count = len(features.keys() - values.keys())
        return values | {
            "status": "ok",
            "unknown_features": unknown_count,
            "ip_hash": ip_hash(source_ip),
        }

    valid_json = '{"features": {"pkt_rate": 10.25, "flow_duration":-3e2}, "source_ip": "192.0.2.1"}'
    payloads = [
        *generate_corrupted_json(valid_json, 3_000),
        '{"features": {"pkt_rate": 1, "x": 1, "pkt_rate": 2, "x": 2}}',
        '{"features": {"pkt_rate": "bad", "pkt_rate": 2}}',
        '{"features": {"pkt_rate": 1}, "features": 2}',
        '{"features": {"pkt_rate": 1'
        + "0" * 40
        + ', "flow_duration": 0.'
        + "123456789" * 6
        + "}}",
        '{"features": {}}, 1',
        '{"features": {}}] [',
        json.dumps({"features": {f"extra_{index}": index for index in range(5_000)}}),
    ]
    bodies = [{"body_id": index, "body": text} for index, text in enumerate(payloads)]
    validated_rows = collect_rows(
        checked_bodies(create_input_df(spark, "request_bodies", bodies), FEATURES)
    )
    assert len(validated_rows) == len(payloads)
    for row in validated_rows:
        expected = validate_body(payloads[row["body_id"]])
        assert {name: row[name] for name in expected} == expected, payloads[
            row["body_id"]
        ]
