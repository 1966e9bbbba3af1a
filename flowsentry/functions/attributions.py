"""Ranking, parsing and formatting for arrays of ``(feature, shap_value)`` attributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    format_string,
    from_json,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from flowsentry.functions import strict_json
from flowsentry.functions.numbers import (
    is_finite,
    round_half_even,
    format_short_decimal,
)
from flowsentry.functions.strict_json import (
    NUMBER,
    UNESCAPED_STRING,
    comma_separated_pattern,
    sequence_pattern,
)
from flowsentry.schema import ATTRIBUTIONS_TYPE

TOP_FEATURE_COUNT = 5
SHAP_PLACES = 4

_FAST_PATH_ENTRY_PATTERN = sequence_pattern(
    r"\{", '"feature"', ":", UNESCAPED_STRING, ",", '"shap_value"', ":", NUMBER, r"\}"
)
_FAST_PATH_LIST_PATTERN = sequence_pattern(
    r"\A", r"\[", comma_separated_pattern(_FAST_PATH_ENTRY_PATTERN), r"\]", r"\z"
)


def entry(feature: Column, shap_value: Column) -> Column:
    """Build a ``(feature, shap_value)`` struct."""
    return struct(feature.alias("feature"), shap_value.alias("shap_value"))


def is_usable(item: Column) -> Column:
    """Check whether an entry has a non-null feature and a finite SHAP value."""
    return item["feature"].isNotNull() & is_finite(item["shap_value"])


def top_features(entries: Column, count: int = TOP_FEATURE_COUNT) -> Column:
    """Return the top ``count`` valid entries by descending absolute SHAP value.

    Values are rounded after ranking, and ties keep input order. Null input returns an empty array.
    """
    with_sort_keys = transform(
        F.filter(entries, is_usable),
        lambda item, position: struct(
            (-F.abs(item["shap_value"])).alias("size"),
            position.alias("position"),
            item.alias("item"),
        ),
    )
    top_entries = F.slice(sort_array(with_sort_keys), 1, count)["item"]
    rounded = transform(
        top_entries,
        lambda item: entry(
            item["feature"], round_half_even(item["shap_value"], SHAP_PLACES)
        ),
    )
    return coalesce(rounded, array())


def entries_from_json(text: Column) -> Column:
    """Parse a JSON array, keeping elements with a string ``feature`` and a numeric ``shap_value``.

    Returns an empty array if the input is not a valid JSON array.
    """
    candidates = transform(
        strict_json.as_array(strict_json.parse(text)),
        lambda element: entry(
            strict_json.as_string(strict_json.get_member(element, "feature")),
            strict_json.as_number(strict_json.get_member(element, "shap_value")),
        ),
    )
    entries = F.filter(
        candidates,
        lambda item: item["feature"].isNotNull() & item["shap_value"].isNotNull(),
    )
    fast_path = when(
        text.rlike(_FAST_PATH_LIST_PATTERN), from_json(text, ATTRIBUTIONS_TYPE)
    )
    return coalesce(fast_path, entries, array())


def json_has_entries(text: Column) -> Column:
    """Check whether `entries_from_json` finds any entries. The fast path skips parsing."""
    return when(text.rlike(_FAST_PATH_LIST_PATTERN), text.contains("{")).otherwise(
        size(entries_from_json(text)) > 0
    )


def format_feature_lines(entries: Column) -> Column:
    """Format each entry as a bullet line, such as ``  - pkt_rate: SHAP value 2.31``."""
    lines = transform(
        entries,
        lambda item: format_string(
            "  - %s: SHAP value %s",
            item["feature"],
            format_short_decimal(item["shap_value"], SHAP_PLACES),
        ),
    )
    return array_join(lines, "\n")
