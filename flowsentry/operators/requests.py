"""Validation, feature alignment and inference for scoring requests.

Parsed requests and raw JSON bodies are normalised to a common *validated* schema that excludes the
source IP: an ID, ``received_at``, ``ip_hash``, ``status`` and one column per model feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    forall,
    get,
    inline,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from flowsentry.functions.attributions import SHAP_PLACES, top_features
from flowsentry.functions.numbers import is_finite, round_half_even
from flowsentry.functions.pseudonyms import pseudonym
from flowsentry.functions.ratios import RATIOS
from flowsentry.functions.request_json import parse_request, reparse_malformed
from flowsentry.models.trees import TreeEnsemble
from flowsentry.operators.relational import select_without_pushdown
from flowsentry.operators.scoring import classify, explain, named_attributions
from flowsentry.session import ship_package

OK = "ok"


def _aligned_values(features: Sequence[str], absent: float | None = 0.0) -> Column:
    """Return the values of the ``features`` map in model order, or null if the map is null."""
    feature_map = col("features")

    def get_value(name: Column, position: Column) -> Column:
        # Map lookups are linear scans, so first try the position that most clients use.
        return (
            when(
                get(map_keys(feature_map), position) == name,
                get(map_values(feature_map), position),
            )
            .when(
                map_contains_key(feature_map, name), try_element_at(feature_map, name)
            )
            .otherwise(absent)
        )

    return when(feature_map.isNotNull(), transform(lit(list(features)), get_value))


def _as_columns(features: Sequence[str]) -> list[Column]:
    return [
        expr(f"get(feature_values, {position}) AS `{name}`")
        for position, name in enumerate(features)
    ]


def _known_count(features: Sequence[str]) -> Column:
    return array_size(F.filter(map_keys("features"), lambda name: name.isin(*features)))


def _all_finite(values: Column) -> Column:
    return coalesce(forall(values, is_finite), lit(False))


def has_all_features(features: Sequence[str]) -> Column:
    """Return whether a request has a finite value for every feature in ``features``."""
    return _all_finite(_aligned_values(features, absent=None))


def align_features(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deduplicate requests, align values to model order, and count missing and dropped keys."""
    aligned = requests.select(
        "request_id",
        _aligned_values(features).alias("feature_values"),
        _known_count(features).alias("known"),
        array_size(map_keys("features")).alias("sent"),
    )
    return aligned.dropDuplicates(["request_id"]).selectExpr(
        "request_id",
        "feature_values",
        f"{len(features)} - known AS absent_count",
        "sent - known AS dropped_count",
    )


def derive_omitted_ratios(requests: DataFrame) -> DataFrame:
    """Derive the ratios missing from each feature map so that they are not scored as 0."""
    inputs = sorted(set().union(*(ratio.inputs for ratio in RATIOS.values())))
    ratios = map_from_arrays(
        lit(list(RATIOS)), array(*(ratio.column() for ratio in RATIOS.values()))
    )
    missing_ratios = map_filter(
        ratios, lambda name, _: ~map_contains_key("features", name)
    )
    return (
        requests.withColumn("feature_values", _aligned_values(inputs))
        .select("*", *_as_columns(inputs))
        .withColumn("features", map_concat("features", missing_ratios))
        .select(*requests.columns)
    )


def feature_coverage(requests: DataFrame, model_features: DataFrame) -> DataFrame:
    """Count how often each expected or received feature is sent, missing, null or non-finite."""
    with_features = requests.filter(col("features").isNotNull())
    request_count = with_features.agg(count_distinct("request_id")).scalar()
    entries = (
        with_features.select("request_id", "features")
        .dropDuplicates(["request_id"])
        .select(
            explode("features").alias("feature", "value"), lit(True).alias("was_sent")
        )
    )
    expected = model_features.select("feature", lit(False).alias("was_sent"))
    was_sent = col("was_sent")
    value = col("value")
    return (
        entries.unionByName(expected, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            bool_or(~was_sent).alias("known"),
            count_if(was_sent).alias("sent"),
            count_if(was_sent & value.isNull()).alias("null_values"),
            count_if(~is_finite(value)).alias("non_finite_values"),
        )
        .withColumn("absent", request_count - col("sent"))
        .select(
            "feature", "known", "sent", "absent", "null_values", "non_finite_values"
        )
    )


def validate_requests(
    requests: DataFrame, features: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Return each distinct request's ID, ``passthrough_cols``, ``status`` and aligned features.

    The status is ``ok``, ``no_features``, ``null_value`` or ``infinite_value``. NaN is valid.
    """
    values = col("feature_values")
    status = (
        when(values.isNull(), "no_features")
        .when(forall(values, lambda value: F.abs(value) != float("inf")), OK)
        .when(exists(values, isnull), "null_value")
        .otherwise("infinite_value")
    )
    return (
        requests.select(
            "request_id",
            *passthrough_cols,
            _aligned_values(features).alias("feature_values"),
        )
        .dropDuplicates(["request_id"])
        .select("*", status.alias("status"), *_as_columns(features))
        .drop("feature_values")
    )


def to_validated_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert parsed requests to the validated schema."""
    ip_hash = pseudonym(col("source_ip")).alias("ip_hash")
    return validate_requests(requests, features, "received_at", ip_hash)


def checked_bodies(bodies: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse raw JSON request bodies into the validated schema.

    The status is ``ok``, ``malformed``, ``bad_features``, ``bad_source_ip`` or ``bad_value``.
    ``known_features``, ``unknown_features`` and ``default_ip`` are set only for valid bodies.
    """
    ship_package(bodies.sparkSession)
    id_cols = ["body_id", "received_at"]
    parsed = select_without_pushdown(
        bodies, [*id_cols, "body"], parse_request(col("body")).alias("request")
    )
    parsed = parsed.select(
        *id_cols, inline(array(reparse_malformed(col("body"), col("request"))))
    )
    aligned = select_without_pushdown(
        parsed, parsed.columns, _aligned_values(features).alias("feature_values")
    )
    value_status = when(_all_finite(col("feature_values")), OK).otherwise("bad_value")
    validated = aligned.withColumns(
        {"status": coalesce("fault", value_status), "known": _known_count(features)}
    )
    diagnostics = {
        "known_features": col("known"),
        "unknown_features": size("features") - col("known"),
        "default_ip": col("source_ip").isNull(),
    }
    return validated.select(
        *id_cols,
        pseudonym(col("source_ip")).alias("ip_hash"),
        "status",
        *(
            when(col("status") == OK, value).alias(name)
            for name, value in diagnostics.items()
        ),
        *_as_columns(features),
    )


def with_json_body(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``body`` column with each flow serialised as a JSON scoring request."""
    ip_cols = [name for name in flows.columns if name == "source_ip"]
    request = struct(struct(*features).alias("features"), *ip_cols)
    return flows.withColumn("body", to_json(request))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("status") == OK)


def rejected_requests(validated: DataFrame, id_column: str) -> DataFrame:
    """Return only the ID, timestamp and ``reason`` of the rows that failed validation."""
    return validated.filter(col("status") != OK).select(
        id_column, "received_at", col("status").alias("reason")
    )


def score_and_explain(
    validated: DataFrame, model: TreeEnsemble, id_column: str
) -> DataFrame:
    """Classify and explain the valid rows; see `flowsentry.operators.decisions`."""
    explained = explain(
        filter_valid(validated), model, [id_column, "received_at", "ip_hash"]
    )
    return explained.select(
        id_column,
        col("received_at").alias("logged_at"),
        "ip_hash",
        "prediction",
        "confidence",
        top_features(named_attributions(model)).alias("top_features"),
        lit(model.version).alias("model_version"),
    )


def predict(requests: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the predicted and runner-up classes for each distinct, valid request."""
    return classify(
        filter_valid(validate_requests(requests, model.features)), model, ["request_id"]
    )


def compute_attributions(requests: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return one row per distinct, valid request and feature, with its rounded SHAP value."""
    explained = explain(
        filter_valid(validate_requests(requests, model.features)), model, ["request_id"]
    )
    return explained.select(
        "request_id",
        "prediction",
        round_half_even(col("base_value"), SHAP_PLACES).alias("base_value"),
        posexplode("shap_values").alias("position", "shap_value"),
    ).select(
        "request_id",
        lit(list(model.features))[col("position")].alias("feature"),
        "prediction",
        round_half_even(col("shap_value"), SHAP_PLACES).alias("shap_value"),
        "base_value",
    )


def train_serve_skew(requests: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Measure how predictions change when missing ratios are derived instead of defaulting to 0."""
    missing_ratios = array_except(lit(list(RATIOS)), map_keys("features")).alias(
        "omitted"
    )
    incomplete = filter_valid(
        validate_requests(requests, model.features, missing_ratios)
    ).filter("size(omitted) > 0")
    served = classify(
        incomplete, model, ["omitted", *model.features]
    ).withColumnsRenamed(
        {"prediction": "served_prediction", "confidence": "served_confidence"}
    )
    with_ratios = served.withColumns(
        {
            name: when(array_contains("omitted", name), ratio.column()).otherwise(
                col(name)
            )
            for name, ratio in RATIOS.items()
        }
    )
    return (
        classify(with_ratios, model, ["served_prediction", "served_confidence"])
        .groupBy("served_prediction", col("prediction").alias("derived_prediction"))
        .agg(
            count("*").alias("requests"),
            avg("served_confidence").alias("served_confidence"),
            avg("confidence").alias("derived_confidence"),
        )
    )
