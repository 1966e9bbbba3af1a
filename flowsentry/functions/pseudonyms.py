"""Pseudonymisation of source IP addresses in stored decisions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, sha2, substring

# Used when a request has no source IP.
DEFAULT_SOURCE_IP = "0.0.0.0"
PSEUDONYM_DIGITS = 16


def pseudonym(source_ip: Column) -> Column:
    """Return the first 16 hex digits of the SHA-256 hash of the raw, unnormalised address."""
    digest = sha2(coalesce(source_ip, lit(DEFAULT_SOURCE_IP)), 256)
    return substring(digest, 1, PSEUDONYM_DIGITS)


def is_pseudonym(text: Column) -> Column:
    """Check whether a string matches the pseudonym format."""
    return text.rlike(rf"\A[0-9a-f]{{{PSEUDONYM_DIGITS}}}\z")
