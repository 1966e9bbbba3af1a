"""Numeric validation, rounding and formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    isnan,
    lit,
    regexp_replace,
    rint,
    signum,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")  # Spark sorts NaN above infinity.


def is_number(value: Column) -> Column:
    """Check whether a value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_floating(field: StructField) -> bool:
    """Check whether a field is floating-point and can therefore hold NaN or infinity."""
    return isinstance(field.dataType, DoubleType | FloatType)


def is_complete(fields: Iterable[StructField]) -> Column:
    """Check that none of the given columns is null, NaN or infinite. Never returns null."""
    conditions = ["true"]
    for field in fields:
        conditions.append(f"`{field.name}` IS NOT NULL")
        if is_floating(field):
            conditions.append(f"abs(`{field.name}`) < double('inf')")
    return expr(" AND ".join(conditions))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double half to even using its exact binary value. Never returns -0.0.

    ``bround`` uses the shortest decimal representation instead, so it treats 2.675, which is
    stored as 2.67499..., as a tie.
    """
    scale = 10.0**decimals
    scaled = value * scale
    # Scaling adds rounding error. The high and low parts each scale exactly, which gives its sign.
    high_part = value.cast("float").cast("double")
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    is_halfway = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(
        when(is_halfway, scaled + signum(rounding_error) / 2).otherwise(scaled)
    )
    return when(F.abs(scaled) < 2.0**53, rounded / scale + 0.0).otherwise(value)


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding half to even."""
    return format_string(f"%.{decimals}f", round_half_even(value, decimals))


def format_percent(percent: Column, decimals: int) -> Column:
    """Format a percentage, such as ``41.5%``."""
    return concat(format_fixed(percent, decimals), lit("%"))


def format_short_decimal(value: Column, decimals: int) -> Column:
    """Format with one to ``decimals`` places and no exponent: ``2.31``, ``-1.0``, ``0.0003``."""
    return regexp_replace(format_fixed(value, decimals), r"(?<=\d)0+$", "")
