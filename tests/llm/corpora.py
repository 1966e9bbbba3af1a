"""Synthetic text and edge-case data for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names and table aliases that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc document finding start length count content core digest removed kept fingerprint first row
    ids offset rank salt score predicted toxic item_id words size host path rule verdict signal
    n_words formatted part payload payload_digest refers_to component_id a.b
""".split()
_SYLLABLES = "ba ko mi ne ru sa ti vo lä qué ßen zhi dor ing ent ul".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        parts.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null and duplicate IDs, null, empty and long texts, and a duplicate row."""
    duplicate_row = (9_003, generate_text(120, 903))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\n"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(130, 904)),
        (None, None),
        (9_005, generate_text(140, 905)),
        (9_005, generate_text(150, 906)),
        (-9_007, generate_text(30_000, 907)),
        (9_008, "日本語 😀 é İ x\x00y"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit("other").alias(name) for name in names))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents from ``(doc_id, text)`` rows, with null metadata and conflicting columns."""
    padded_rows = [(doc_id, text, None, None, None) for doc_id, text in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with ``sort_rows``."""
    rows = df.select(*columns).toArrow().to_pylist()
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Sort rows by ``repr`` for a null-safe ordering."""
    return sorted(rows, key=repr)
