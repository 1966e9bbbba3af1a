"""Column names and declared schemas of the input tables. All timestamps are UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Flow identifiers, endpoints and timestamp. As features, they would cause overfitting to the network.
_IDENTITY_TYPES = {
    "flow_id": StringType(),
    "source_ip": StringType(),
    "source_port": IntegerType(),
    "destination_ip": StringType(),
    "destination_port": IntegerType(),
    "protocol": IntegerType(),
    "flow_ts": TimestampNTZType(),
}
IDENTITY_COLUMNS = tuple(_IDENTITY_TYPES)

MEASURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "fwd_packet_length_max",
    "bwd_packet_length_max",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_max",
    "fwd_header_length",
    "packet_length_mean",
    "syn_flag_count",
    "urg_flag_count",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "fwd_header_length_1",
)

FLOWS_SCHEMA = build_schema(
    **_IDENTITY_TYPES, **dict.fromkeys(MEASURES, DoubleType()), label=StringType()
)
FLOW_COLUMNS = tuple(FLOWS_SCHEMA.names)

# Fallback for models and decisions that do not specify a version.
DEFAULT_MODEL_VERSION = "1.0.0"

ATTRIBUTIONS_TYPE = ArrayType(
    build_schema(feature=StringType(), shap_value=DoubleType())
)

CAPTURE_LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line=BinaryType()
)

MODEL_FEATURES_SCHEMA = build_schema(feature=StringType(), feature_pos=IntegerType())

SCORE_REQUESTS_SCHEMA = build_schema(
    request_id=LongType(),
    received_at=TimestampNTZType(),
    source_ip=StringType(),
    features=MapType(StringType(), DoubleType()),
)

REQUEST_BODIES_SCHEMA = build_schema(
    body_id=LongType(), received_at=TimestampNTZType(), body=StringType()
)

DETECTIONS_SCHEMA = build_schema(
    detection_id=LongType(),
    detected_at=TimestampNTZType(),
    source_ip=StringType(),
    prediction=StringType(),
    confidence=DoubleType(),
    attributions=ATTRIBUTIONS_TYPE,
    model_version=StringType(),
)

AUDIT_LOG_SCHEMA = build_schema(
    audit_id=LongType(),
    logged_at=TimestampNTZType(),
    ip_hash=StringType(),
    prediction=StringType(),
    confidence=DoubleType(),
    technique_id=StringType(),
    tactic=StringType(),
    top_features=StringType(),
    model_version=StringType(),
)

TRAINING_RUNS_SCHEMA = build_schema(
    run_id=LongType(),
    run_name=StringType(),
    data_version=StringType(),
    started_at=TimestampNTZType(),
    params=MapType(StringType(), StringType()),
)

TEST_PREDICTIONS_SCHEMA = build_schema(
    run_id=LongType(),
    sample_id=LongType(),
    true_label=StringType(),
    prediction=StringType(),
    confidence=DoubleType(),
)

# Recorded LLM calls. Each references its subject by one of request_id, body_id or detection_id.
NARRATOR_REPLIES_SCHEMA = build_schema(
    reply_id=LongType(),
    request_id=LongType(),
    body_id=LongType(),
    detection_id=LongType(),
    reply=StringType(),
    failure=StringType(),
)

INPUT_SCHEMAS = {
    "flows": FLOWS_SCHEMA,
    "capture_lines": CAPTURE_LINES_SCHEMA,
    "wide_capture_lines": CAPTURE_LINES_SCHEMA,
    "model_features": MODEL_FEATURES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "request_bodies": REQUEST_BODIES_SCHEMA,
    "detections": DETECTIONS_SCHEMA,
    "audit_log": AUDIT_LOG_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "test_predictions": TEST_PREDICTIONS_SCHEMA,
    "narrator_replies": NARRATOR_REPLIES_SCHEMA,
}
