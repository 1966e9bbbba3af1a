"""Queries over ``capture_lines``, which stores a directory of raw CSV exports as one row per line."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import preparation
from flowsentry.operators import captures
from flowsentry.sources.exports import Exports, exports_from_lines
from flowsentry.sources.inputs import read_input
from flowsentry.sources.scratch import create_scratch_folder


def _read_exports(spark: SparkSession, data_dir: str) -> Exports:
    return exports_from_lines(read_input(spark, data_dir, "capture_lines"))


def capture_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports into one typed flow table, mapping columns by each file's header."""
    return preparation.load_exports(
        _read_exports(spark, data_dir), create_scratch_folder(spark, "load")
    )


def capture_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing columns. Cleaning drops the whole file if any are missing."""
    return captures.header_check(_read_exports(spark, data_dir))


def capture_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by their first validation error and quarantine the invalid ones."""
    return preparation.validate_exports(
        _read_exports(spark, data_dir), create_scratch_folder(spark, "lines")
    )
