"""Build responses, prompts and feed lines from decisions.

A *decision* is the model output for one request, without the source IP address: an ID column,
``logged_at``, ``ip_hash``, ``prediction``, ``confidence``, ``top_features`` and ``model_version``.
Internal scoring (`flowsentry.operators.requests`) and detections from other services
(`flowsentry.operators.detections`) are both normalized to this schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, nanvl, when

from flowsentry.functions.attributions import format_feature_lines
from flowsentry.functions.labels import is_threat, needs_narrative
from flowsentry.functions.numbers import format_fixed, is_number
from flowsentry.functions.techniques import lookup_technique
from flowsentry.functions.text import pad_right

UNKNOWN = "Unknown"

# Placeholders, in order: prediction, confidence, technique, tactic and feature lines.
BRIEFING_PROMPT = """\
A classifier flagged a network flow as "%s" with confidence %s.
ATT&CK technique: %s
ATT&CK tactic: %s
The flow features that weighed most (positive values speak for this class):
%s

Brief the analyst on duty in three sentences of plain language. The first explains the meaning of \
this attack. The second names the most suspicious feature and says why it stands out. The third \
recommends one mitigation to apply now."""


def has_verdict() -> Column:
    """Check whether a row has both a prediction and a confidence."""
    return col("prediction").isNotNull() & is_number(col("confidence"))


def verdict_error() -> Column:
    """Return ``no_prediction`` or ``no_confidence`` if that value is missing, otherwise null."""
    return when(col("prediction").isNull(), "no_prediction").when(
        ~is_number(col("confidence")), "no_confidence"
    )


def with_technique(df: DataFrame) -> DataFrame:
    """Add the ATT&CK ``technique`` struct for each ``prediction``."""
    return df.withColumn("technique", lookup_technique(col("prediction")))


def responses(
    decisions_df: DataFrame, id_column: str, *extra_cols: Column | str
) -> DataFrame:
    """Build the nested response for each decision, or only an ``error`` if `has_verdict` fails."""
    response_fields = {
        "prediction": col("prediction"),
        "confidence": col("confidence"),
        "top_features": col("top_features"),
        "technique": col("technique"),
        "wants_narrative": is_threat(col("prediction")),
    }
    is_valid = has_verdict()
    return with_technique(decisions_df).select(
        id_column,
        *(when(is_valid, value).alias(name) for name, value in response_fields.items()),
        verdict_error().alias("error"),
        *extra_cols,
    )


def build_analyst_prompts(
    decisions_df: DataFrame, id_column: str, *extra_cols: Column | str
) -> DataFrame:
    """Return the analyst briefing prompt and its formatted inputs for each threat."""
    prediction = col("prediction")
    confidence = col("confidence")
    technique_text = expr(
        "technique.technique_name || ' (' || technique.technique_id || ')'"
    )
    inputs_df = with_technique(
        decisions_df.filter(has_verdict() & is_threat(prediction))
    ).select(
        id_column,
        prediction.alias("predicted"),
        coalesce(technique_text, lit(UNKNOWN)).alias("technique_text"),
        coalesce("technique.tactic", lit(UNKNOWN)).alias("tactic_text"),
        format_fixed(confidence, 2).alias("confidence_text"),
        format_feature_lines(col("top_features")).alias("feature_lines"),
        needs_narrative(confidence).alias("narrative_required"),
        *extra_cols,
    )
    fields = (
        "predicted",
        "confidence_text",
        "technique_text",
        "tactic_text",
        "feature_lines",
    )
    return inputs_df.withColumn("prompt", format_string(BRIEFING_PROMPT, *fields)).drop(
        "predicted"
    )


def with_feed_line(df: DataFrame, id_column: str) -> DataFrame:
    """Add a column-aligned ``feed_line``: ID, status, prediction, confidence, technique, tactic."""
    prediction = coalesce("prediction", lit("?"))
    confidence = coalesce(nanvl("confidence", lit(0.0)), lit(0.0))
    line = format_string(
        "[%05d] %s | %s | conf=%s | %s | %s",
        id_column,
        pad_right(when(is_threat(prediction), "THREAT").otherwise("ok"), 6),
        pad_right(prediction, 20),
        format_fixed(confidence, 2),
        pad_right(coalesce("technique.technique_id", lit("")), 10),
        coalesce("technique.tactic", lit("")),
    )
    return with_technique(df).withColumn("feed_line", line).drop("technique")
