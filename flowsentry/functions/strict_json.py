"""Strict, standards-compliant JSON parsing.

``from_json`` coerces numbers to strings and ignores content after the first value. Validation
must detect both cases, so it uses Spark's ``VARIANT`` type. That is several times slower, so
callers use ``from_json`` as a fast path for input that matches a regex for the expected format.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Regular expressions for JSON tokens. They never backtrack, so input can be of any length.
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
_SPACE = r"[ \t\n\r]*+"


def sequence_pattern(*patterns: str) -> str:
    """Build a regex matching consecutive tokens separated by optional whitespace."""
    return _SPACE.join(patterns)


def comma_separated_pattern(pattern: str) -> str:
    """Build a regex matching zero or more comma-separated items."""
    return f"(?:{pattern}(?:{sequence_pattern('', ',', pattern)})*+)?+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def parse(text: Column) -> Column:
    """Parse a string as a ``VARIANT``, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first complete value. To detect trailing content, the input is
    wrapped in an array with its own digest as a sentinel, which the input cannot contain itself.
    The digest parses as the second element only if nothing follows the first value.

    The parser also rejects extreme nesting, oversized numbers and keys, and, unless the session
    sets ``spark.sql.variant.allowDuplicateKeys``, objects with duplicate keys.
    """
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    return bind_once(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == digest,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def get_member(value: Column, key: str) -> Column:
    """Return an object member, or SQL null if the key is missing. JSON ``null`` is a value."""
    return try_variant_get(value, f"$.{key}", "variant")


def as_object(value: Column) -> Column:
    """Convert a JSON object to a map; return null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """Convert a JSON array to a Spark array; return null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """Convert a JSON string to a Spark string; return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Convert a JSON number to a double; return null for other types, including numeric strings."""
    is_string_or_bool = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_string_or_bool, try_variant_get(value, "$", "double"))
