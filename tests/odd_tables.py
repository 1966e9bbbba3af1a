"""Small input tables covering edge cases. All data, including corrupted text, is synthetic."""

import json

from flowsentry.schema import FLOW_COLUMNS, MEASURES
from flowsentry.sources.exports import HEADER_NAMES
from tests.rows import (
    FEATURES,
    INF,
    NAN,
    make_timestamp,
    make_audit_row,
    detection,
    make_attributions,
    flow,
    ip_hash,
    request,
)

SECONDS_PER_DAY = 86_400

_LABELS = [
    *(
        "DDoS",
        "DoS Hulk",
        "\xa0DoS slowloris\t",
        "dos hulk",
        "DoS Hulk x",
        "PortScan",
        "Bot",
    ),
    *(
        "Web Attack \xef\xbf\xbd XSS",
        "Web Attack \x96 XSS",
        "benign",
        "",
        "　",
        "\U0001f600",
    ),
]
FLOWS = [
    *map(flow, range(1, 12)),
    *(flow(20 + index, label=label) for index, label in enumerate(_LABELS)),
    *[flow(1)] * 20,
    flow(1, label=" BENIGN"),
    flow(0),
    flow(0, flow_iat_max=-0.0),
    flow(40, flow_duration=-1.0),
    flow(41, flow_duration=-1e-9, label="Heartbleed"),
    flow(42, source_ip=""),
    *[flow(43, flow_bytes_s=value) for value in (None, None, NAN, NAN, INF, -INF)],
    flow(43, flow_packets_s=None),
    flow(43, flow_bytes_s=None, flow_packets_s=INF),
    flow(44, source_ip=None),
    flow(44, flow_ts=None),
    flow(44, label=None),
    *[dict.fromkeys(FLOW_COLUMNS)] * 2,
]


def export_line(number: int, **cells: str) -> str:
    """Format a flow as a CSV line in the standard column order."""
    return ",".join(
        map(str, (flow(number, flow_ts="08/03/2026 02:30") | cells).values())
    )


def _move_label_first(line: str) -> str:
    *cells, label = line.split(",")
    return ",".join([label, *cells])


HEADER = ",".join(HEADER_NAMES.values())
_NUMBERS = (
    "8.0E+01",
    " +80. ",
    ".5",
    "-0",
    "1e999",
    "-INF",
    "Infinity",
    "",
    "NA",
    "nan",
    "null",
)
_INVALID_NUMBERS = ("12d", "0x1p3", "NAN", " NA", "1 2", "1e", "-", "\xb2", " ")
EXPORTS = {
    "plain.csv": [
        HEADER,
        *map(export_line, range(1, 9)),
        export_line(1),
        export_line(2, label="Web Attack \xef\xbf\xbd XSS"),
        export_line(3, label="\xa0BENIGN "),
        export_line(4, label="NA"),
        export_line(5, flow_id="#\\ \x85"),
        export_line(6, flow_ts="31/02/2026"),
        *(export_line(80, flow_duration=cell) for cell in _NUMBERS + _INVALID_NUMBERS),
    ],
    "messy + 100% [2].csv": [
        "",
        "\r",
        HEADER.replace(",", " ,\t") + "\r",
        export_line(80) + "\r",
        "",
        "," * 24,
        ",,,",
        HEADER.replace(",", " ,\t"),
        export_line(9)[:40],
        export_line(9) + export_line(10),
    ],
    "reordered.csv": [
        _move_label_first(HEADER) + ",Idle Max,Protocol",
        _move_label_first(export_line(1)) + ",7,junk",
        _move_label_first(export_line(11, label="DoS Hulk")) + ",7,",
    ],
    "narrow.csv": ["Flow Duration,Fwd Header Length,Label", "5,20,Bot"],
    "_night.csv": [
        HEADER,
        export_line(14),
        " \t",
        export_line(15, flow_ts="2026-03-08T02:30"),
    ],
    ".spool.csv": ["", HEADER, export_line(16), export_line(1)],
    "idle.csv": [HEADER],
    "empty.csv": [""],
    "unfinished.csv.tmp": [HEADER, export_line(12)],
    "upper.CSV": [HEADER, export_line(13)],
}

_EXTRA_HEADERS = "Idle Max,IDLE MAX,Idle Max,tcp.mss (\xb5),Protocol"
WIDE_EXPORTS = {
    "basic.csv": [HEADER, export_line(1)],
    "wide.csv": [
        f"{HEADER},{_EXTRA_HEADERS},Site,",
        *(
            f"{export_line(2)},{idle},2,3,4,6,north,9"
            for idle in ("1", "1.0", "5", "inf", "x", "")
        ),
        f"{export_line(3, label='DoS Hulk')},-0,2,3,4,6,north,9",
        f"{export_line(4)},1,2,3,4,6,north,9,9",
    ],
    "_moved.csv": [
        f" tcp.mss (\xb5) ,Idle Max.1,{HEADER},Protocol,IDLE MAX,Idle Max,Spare",
        f"4,3,{export_line(3, label='DoS Hulk')},6,2,0,inf",
        f"4,3,{export_line(3, label='DDoS')},6,2,0,",
    ],
    "later.csv.tmp": [f"{HEADER},Queue", f"{export_line(5)},1"],
}


def to_capture_lines(exports: dict[str, list[str]]) -> list[dict]:
    """Convert exports to ``capture_lines`` rows, out of order and with gaps in the line numbers."""
    return [
        {"file_name": name, "line_no": 3 * index - 2, "line": line.encode("latin-1")}
        for name, lines in exports.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _make_split_node(
    feature: str, threshold: float, yes_child: int, missing_child: int, cover: float
) -> dict:
    children = {
        "yes_child": yes_child,
        "no_child": yes_child + 1,
        "missing_child": missing_child,
    }
    return {"feature": feature, "threshold": threshold, "cover": cover} | children


def _make_leaf_node(value: float, cover: float) -> dict:
    return {"leaf_value": value, "cover": cover}


# One path splits on a feature twice, two classes always tie, and one class has no first-round tree.
_RATE_TREE = [
    _make_split_node("pkt_rate", 1.0, 1, 2, 10),
    _make_leaf_node(-0.5, 7),
    _make_leaf_node(0.75, 3),
]
_TREES = [
    (
        1,
        "BENIGN",
        [
            _make_split_node("flow_duration", 20.0, 1, 1, 10),
            _make_split_node("fwd_bwd_ratio", 0.25, 3, 4, 7),
            _make_leaf_node(-1.0, 3),
            _make_leaf_node(0.25, 1),
            _make_split_node("flow_duration", 5.0, 5, 6, 6),
            _make_leaf_node(2.0, 2),
            _make_leaf_node(0.5, 4),
        ],
    ),
    (1, "DDoS", _RATE_TREE),
    (1, "Bot", _RATE_TREE),
    (
        3,
        "BENIGN",
        [
            _make_split_node("syn_flag_count", 3.0, 1, 1, 9),
            _make_leaf_node(0.125, 2),
            _make_leaf_node(-0.125, 7),
        ],
    ),
    (3, "PortScan", [_make_leaf_node(0.25, 10)]),
]
MODEL_TABLES = {
    "model_trees": [
        {
            "tree_id": 50 - index,
            "boost_round": boost_round,
            "class_name": class_name,
            "nodes": nodes,
        }
        for index, (boost_round, class_name, nodes) in enumerate(_TREES)
    ],
    "model_features": [
        {"feature": name, "feature_pos": FEATURES.index(name)}
        for name in sorted(FEATURES)
    ],
}

SCORE_REQUESTS = [
    *map(request, (1, 1, 1, 5, 20, 25)),
    request(30, features=None),
    request(31, features={}, source_ip=None),
    request(
        32, features=dict.fromkeys(reversed(MEASURES), 30.0), source_ip=" 192.0.2.1"
    ),
    request(
        33,
        features={"flow_duration": NAN, "total_fwd_packets": 1.0},
        source_ip="b\xfccher",
    ),
    request(
        34,
        features={"flow_duration": None},
        received_at=make_timestamp(-SECONDS_PER_DAY),
    ),
    request(35, features={"flow_duration": -INF}),
    request(
        36,
        features={"Flow_Duration": INF, " pkt_rate": None, "": 1.0},
        received_at=make_timestamp(SECONDS_PER_DAY),
    ),
    request(37, features={"flow_duration": -1e-9, "fwd_bwd_ratio": 0.25}),
]

_BODIES = [
    json.dumps({"features": dict.fromkeys(FEATURES, 25), "source_ip": "192.0.2.1"}),
    json.dumps({"features": {"pkt_rate": 1e-7, "other": 2}}, indent=1),
    json.dumps(
        {"source_ip": "b\xfccher", "features": {"other": [None]}, "more": {"a": 1}}
    ),
    '{"features": {"pkt\\u005frate": 2E0}}',
    *(f'{{"features": {text}}}' for text in ("{}", "null", "[]", '"{}"')),
    *(f'{{"features": {{}}, "source_ip": {text}}}' for text in ('""', "null", "7")),
    *(
        f'{{"features": {{"pkt_rate": {text}}}}}'
        for text in ("null", '"1"', "true", "1e999")
    ),
    *(
        None,
        "",
        "{}",
        "[]",
        "7",
        "hello",
        '{"features": {"pkt_rate": 1',
        '{"features": {}} {}',
    ),
]
REQUEST_BODIES = [
    {
        "body_id": index,
        "received_at": make_timestamp(index * SECONDS_PER_DAY / 8),
        "body": body,
    }
    for index, body in enumerate(_BODIES)
]

_PREDICTION_LABELS = (
    "BENIGN",
    " BENIGN",
    "benign bot",
    "PortScan+DDoS",
    "DoS Hulk",
    "",
    "ssh-patator (slow)",
)
DETECTIONS = [
    *map(detection, (1, 1, 1, 2, 250, 1_234_567)),
    *(
        detection(10 + index, prediction=label)
        for index, label in enumerate(_PREDICTION_LABELS)
    ),
    detection(20, prediction="\xdcberlast \U0001f600", source_ip=None),
    detection(21, prediction="An attack with a rather long name", model_version=None),
    detection(22, prediction=None, confidence=None),
    *(
        detection(30 + index, confidence=value, detected_at=make_timestamp(3_600))
        for index, value in enumerate((None, NAN, 0.0, 0.125, 0.7, 0.9, 0.995, 1.0))
    ),
    detection(40, attributions=None, detected_at=make_timestamp(-SECONDS_PER_DAY)),
    detection(41, attributions=[], source_ip=""),
    detection(42, attributions=make_attributions(None, NAN, INF, 0.0, -1e-9, 0.0003)),
    detection(
        43,
        attributions=make_attributions(
            1.0, -1.0, 1.00001, 0.03125, 100.0, 0.12345, 1.0
        ),
    ),
    detection(
        44,
        attributions=[
            None,
            {"feature": None, "shap_value": 9.0},
            *make_attributions(2.0) * 2,
        ],
    ),
    detection(-45, attributions=make_attributions(0.03125, 0.00005, -2.67505)),
]

_STORED_FEATURES = [
    *(None, "", "[]", "{}", "null", '[{"feature": "a", "shap_value": 1}, {"fea'),
    '[{"feature": "a", "shap_value": 1}] []',
    '[ { "shap_value" : -2e-1, "note": [1], "feature" : "a\\"b" } ]',
    '[1, null, [], {"feature": 3, "shap_value": 1}, {"feature": "a", "shap_value": "1"},'
    ' {"feature": "a"}, {"feature": "b", "shap_value": 0}, {"feature": "b", "shap_value": 7}]',
    json.dumps(make_attributions(*range(12))),
]
AUDIT_LOG = [
    *(
        make_audit_row(n, prediction="BENIGN", technique_id=None, tactic=None)
        for n in range(100, 300)
    ),
    *(
        make_audit_row(index, top_features=text)
        for index, text in enumerate(_STORED_FEATURES)
    ),
    make_audit_row(
        20,
        ip_hash="192.0.2.1",
        model_version=None,
        logged_at=make_timestamp(-SECONDS_PER_DAY),
    ),
    make_audit_row(
        21, ip_hash=ip_hash("192.0.2.1").upper(), model_version="", confidence=0.9
    ),
    make_audit_row(
        22, ip_hash=ip_hash("192.0.2.1") + "\n", tactic=None, confidence=0.7
    ),
    make_audit_row(
        23,
        ip_hash=ip_hash("0.0.0.0"),
        prediction="BENIGN",
        logged_at=make_timestamp(-2 * SECONDS_PER_DAY),
    ),
    make_audit_row(24, prediction="benign", logged_at=make_timestamp(250)),
    make_audit_row(25, prediction="PortScan", logged_at=make_timestamp(400.03125)),
    make_audit_row(
        26,
        prediction="Bot",
        logged_at=make_timestamp(400.03125),
        technique_id="",
        confidence=0.03125,
    ),
]

_NARRATOR_CALLS = [
    *((1, "First.", None), (1, " Second. ", None)),
    *((2, "Early.", None), (2, None, "timed out")),
    *((13, "", None), (14, None, None), (15, " ", None), (999, None, "unknown id")),
]
NARRATOR_REPLIES = [
    {
        "reply_id": 3 * call_index + offset,
        id_column: record_id,
        "reply": reply,
        "failure": failure,
    }
    for offset, id_column in enumerate(("request_id", "body_id", "detection_id"))
    for call_index, (record_id, reply, failure) in reversed(
        list(enumerate(_NARRATOR_CALLS))
    )
]

TRAINING_RUNS = [
    {
        "run_id": run_id,
        "run_name": "trees",
        "data_version": version,
        "started_at": make_timestamp(run_id),
    }
    for run_id, version in enumerate(("a", "a", "a", "a", "b", None, None), 1)
]
_PREDICTIONS = [
    *[(1, 1, "BENIGN", "BENIGN", 0.99)] * 3,
    (1, 2, "DDoS", "BENIGN", 0.6),
    (1, 3, "DDoS", "Bot", 0.9),
    (1, 4, None, "Bot", 0.95),
    (1, 5, "Bot", None, None),
    (2, 1, "BENIGN", "Unseen", NAN),
    (2, 2, "DDoS", "DDoS", 0.7),
    (2, 3, "Bot", "Bot", None),
    (3, 2, "DDoS", "benign", 0.91),
    (5, 1, "BENIGN", "BENIGN", 1.0),
    *(
        (6, sample_id, "DDoS", "DDoS" if sample_id else "BENIGN", 0.8)
        for sample_id in range(50)
    ),
    (7, 1, "DDoS", "DDoS", 0.8),
    (99, 1, "DDoS", "DDoS", 0.8),
]
TEST_PREDICTIONS = [
    dict(zip(("run_id", "sample_id", "true_label", "prediction", "confidence"), values))
    for values in _PREDICTIONS
]

TABLES = MODEL_TABLES | {
    "flows": FLOWS,
    "capture_lines": to_capture_lines(EXPORTS),
    "wide_capture_lines": to_capture_lines(WIDE_EXPORTS),
    "score_requests": SCORE_REQUESTS,
    "request_bodies": REQUEST_BODIES,
    "detections": DETECTIONS,
    "audit_log": AUDIT_LOG,
    "training_runs": TRAINING_RUNS,
    "test_predictions": TEST_PREDICTIONS,
    "narrator_replies": NARRATOR_REPLIES,
}
