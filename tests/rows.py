"""Factories for individual test rows. All traffic and addresses are synthetic."""

from datetime import datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flowsentry.schema import INPUT_SCHEMAS, MEASURES
from flowsentry.sources.model_store import MODEL_TREES_SCHEMA

NAN, INF = float("nan"), float("inf")
FEATURES = (*MEASURES, "fwd_bwd_ratio", "fwd_bytes_ratio", "pkt_rate")
# This hour falls in New York's daylight saving time gap.
START = datetime(2026, 3, 8, 2, 0)

_SCHEMAS = INPUT_SCHEMAS | {"model_trees": MODEL_TREES_SCHEMA}


def make_timestamp(offset_seconds: float) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def ip_hash(address: str) -> str:
    return sha256(address.encode()).hexdigest()[:16]


def make_attributions(*shap_values: float | None) -> list[dict]:
    return [
        {"feature": name, "shap_value": value}
        for name, value in zip(FEATURES, shap_values)
    ]


def flow(number: int, **changes) -> dict:
    return {
        "flow_id": f"flow-{number}",
        "source_ip": f"192.0.2.{number % 3}",
        "source_port": 1024 + number % 1000,
        "destination_ip": "198.51.100.7",
        "destination_port": 80,
        "protocol": 6,
        "flow_ts": make_timestamp(number),
        **dict.fromkeys(MEASURES, float(number)),
        "label": "BENIGN",
    } | changes


def request(number: int, **changes) -> dict:
    return {
        "request_id": number,
        "received_at": make_timestamp(number),
        "source_ip": "192.0.2.1",
        "features": dict.fromkeys(FEATURES, float(number)),
    } | changes


def detection(number: int, **changes) -> dict:
    return {
        "detection_id": number,
        "detected_at": make_timestamp(number),
        "source_ip": "192.0.2.1",
        "prediction": "DDoS",
        "confidence": 0.95,
        "attributions": make_attributions(0.5, -1.25),
        "model_version": "2.1.0",
    } | changes


def make_audit_row(number: int, **changes) -> dict:
    return {
        "audit_id": number,
        "logged_at": make_timestamp(number),
        "ip_hash": ip_hash("192.0.2.1"),
        "prediction": "DDoS",
        "confidence": 0.95,
        "technique_id": "T1498",
        "tactic": "Impact",
        "top_features": '[{"feature": "pkt_rate", "shap_value": 1.25}]',
        "model_version": "1.0.0",
    } | changes


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), _SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def write_exports(output_dir: Path, exports: dict[str, list[str]]) -> str:
    """Write each export's lines as a Latin-1 CSV file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for file_name, lines in exports.items():
        (output_dir / file_name).write_bytes("\n".join(lines).encode("latin-1"))
    return str(output_dir)
