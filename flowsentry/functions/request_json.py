"""Reading the JSON body of a scoring request: ``{"features": {...}, "source_ip": "..."}``."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    btrim,
    coalesce,
    from_json,
    lit,
    map_keys,
    size,
    struct,
    transform_values,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, MapType, StringType

from flowsentry.functions import strict_json
from flowsentry.functions.strict_json import (
    NUMBER,
    UNESCAPED_STRING,
    comma_separated_pattern,
    sequence_pattern,
    bind_once,
)
from flowsentry.functions.unbounded_json import load_top_levels
from flowsentry.schema import build_schema

_FEATURES_PATTERN = sequence_pattern(
    '"features"',
    ":",
    r"\{",
    comma_separated_pattern(sequence_pattern(UNESCAPED_STRING, ":", NUMBER)),
    r"\}",
)
_SOURCE_IP_PATTERN = sequence_pattern(",", '"source_ip"', ":", UNESCAPED_STRING)
_FAST_PATH_BODY_PATTERN = sequence_pattern(
    r"\A", r"\{", _FEATURES_PATTERN, f"(?:{_SOURCE_IP_PATTERN})?+", r"\}", r"\z"
)

_REQUEST_SCHEMA = build_schema(
    features=MapType(StringType(), DoubleType()),
    source_ip=StringType(),
    fault=StringType(),
)


def parse_request(body: Column) -> Column:
    """Parse a request body into a struct of ``features``, ``source_ip`` and ``fault``.

    Feature values that are not JSON numbers become null. ``fault`` is ``malformed``,
    ``bad_features``, ``bad_source_ip`` or null.
    """
    fast_path = when(
        body.rlike(_FAST_PATH_BODY_PATTERN), from_json(body, _REQUEST_SCHEMA)
    )
    members = strict_json.as_object(strict_json.parse(body))
    return coalesce(
        bind_once(fast_path, _null_if_duplicate_keys),
        bind_once(members, _request_from_members),
    )


def reparse_malformed(body: Column, request: Column) -> Column:
    """Reparse bodies that `parse_request` rejected only because of Spark's parser limits.

    The Python UDF only receives bodies that were flagged as malformed but end in a closing brace.
    """
    needs_reparse = (request["fault"] == "malformed") & btrim(
        body, lit(" \t\n\r")
    ).endswith("}")
    return coalesce(
        arrow_udf(_parse_batch, _REQUEST_SCHEMA)(when(needs_reparse, body)), request
    )


def _parse_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [body and _parse(body) for body in bodies.to_pylist()],
        to_arrow_type(_REQUEST_SCHEMA),
    )


def _parse(body: str) -> dict | None:
    try:
        members = load_top_levels(body, 2)
    except ValueError:
        return None
    if not isinstance(members.get("features"), dict):
        return {"fault": "bad_features"}
    if not isinstance(members.get("source_ip", ""), str):
        return {"fault": "bad_source_ip"}
    features = {
        _replace_lone_surrogates(name): value if isinstance(value, float) else None
        for name, value in members["features"].items()
    }
    source_ip = members.get("source_ip")
    return {
        "features": list(features.items()),
        "source_ip": source_ip and _replace_lone_surrogates(source_ip),
    }


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, matching JVM behaviour."""
    return text.encode(errors="replace").decode()


def _null_if_duplicate_keys(request: Column) -> Column:
    keys = map_keys(request["features"])
    return when(size(array_distinct(keys)) == size(keys), request)


def _request_from_members(members: Column) -> Column:
    features = strict_json.as_object(members["features"])
    source_ip = strict_json.as_string(members["source_ip"])
    fault = (
        when(members.isNull(), "malformed")
        .when(features.isNull(), "bad_features")
        .when(members["source_ip"].isNotNull() & source_ip.isNull(), "bad_source_ip")
    )
    numeric_features = transform_values(
        features, lambda _, value: strict_json.as_number(value)
    )
    return struct(
        numeric_features.alias("features"),
        source_ip.alias("source_ip"),
        fault.alias("fault"),
    )
