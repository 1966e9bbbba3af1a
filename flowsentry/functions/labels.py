"""Traffic label normalisation, threat classification and severity rules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_element_at, when

from flowsentry.functions.text import strip_white_space

BENIGN = "BENIGN"

# Exclusive thresholds: a threat's confidence must be strictly greater.
NARRATIVE_CONFIDENCE_THRESHOLD = 0.7
HIGH_SEVERITY_THRESHOLD = 0.9

# Raw labels that map to the same class. The three escaped characters are the Unicode replacement
# character decoded as Latin-1; the exports contain it in place of a dash.
CLASS_ALIASES = {
    "Web Attack": (
        "Web Attack \xef\xbf\xbd Brute Force",
        "Web Attack \xef\xbf\xbd XSS",
        "Web Attack \xef\xbf\xbd Sql Injection",
    ),
    "DDoS": ("DoS Hulk", "DoS GoldenEye", "DoS slowloris", "DoS Slowhttptest"),
}


def class_of(label: Column) -> Column:
    """Map a raw label to its class. Labels without an alias are trimmed and passed through."""
    stripped = strip_white_space(label)
    map_args = ", ".join(
        f"'{alias}', '{class_name}'"
        for class_name, aliases in CLASS_ALIASES.items()
        for alias in aliases
    )
    return coalesce(try_element_at(expr(f"map({map_args})"), stripped), stripped)


def is_threat(class_name: Column) -> Column:
    """Check whether a class or prediction is not exactly ``BENIGN``. Null input returns null."""
    return class_name != BENIGN


def is_high_severity(confidence: Column) -> Column:
    """Check whether a threat's confidence exceeds the high-severity threshold."""
    return confidence > HIGH_SEVERITY_THRESHOLD


def needs_narrative(confidence: Column) -> Column:
    """Check whether a threat's confidence is high enough to require a narrative for analysts."""
    return confidence > NARRATIVE_CONFIDENCE_THRESHOLD


def severity(prediction: Column, confidence: Column) -> Column:
    """Return ``none`` for benign traffic, otherwise ``high`` or ``medium`` based on confidence."""
    return (
        when(~is_threat(prediction), "none")
        .when(is_high_severity(confidence), "high")
        .otherwise("medium")
    )
