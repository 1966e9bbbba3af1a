"""Jobs that transform raw CSV exports into feature tables for model training."""

import logging
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowsentry.functions.numbers import is_complete
from flowsentry.functions.ratios import RATIOS
from flowsentry.operators import (
    captures,
    classes,
    cleaning,
    features,
    further_measures,
    sampling,
)
from flowsentry.schema import MEASURES
from flowsentry.sources.exports import Exports, read_export_folder
from flowsentry.sources.model_store import create_feature_list_df
from flowsentry.sources.scratch import staged
from flowsentry.sources.tables import Table

log = logging.getLogger(__name__)


def split_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of cleaned flows, partitioned by train/test split."""
    return Table(spark, f"{base_dir}/flows", "split", kept_generations=1)


def feature_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of flow features and labels, partitioned by train/test split."""
    return Table(spark, f"{base_dir}/features", "split", kept_generations=1)


def feature_list_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table that records the feature order of `feature_table`."""
    return Table(spark, f"{base_dir}/feature_list")


def extra_column_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table that maps each non-standard ``feature`` to its CSV ``header_name``."""
    return Table(spark, f"{base_dir}/further_columns")


def line_quarantine_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of invalid export lines: location, ``text`` and rejection ``status``."""
    return Table(spark, f"{base_dir}/quarantined_lines")


def load_exports(exports: Exports, output_dir: str) -> DataFrame:
    """Set aside the lines with too many cells and return the others as typed flows."""
    quarantine = line_quarantine_table(exports.lines.sparkSession, output_dir)
    quarantine.replace(captures.lines_with_extra_cells(exports))
    log.info("Set aside %d lines with too many cells", quarantine.read().count())
    return captures.load_flows(exports)


def validate_exports(exports: Exports, output_dir: str) -> DataFrame:
    """Quarantine invalid lines and return line counts by file and status.

    To parse cells only once, the ``ok`` count is computed as total lines minus quarantined lines.
    """
    quarantine = line_quarantine_table(exports.lines.sparkSession, output_dir)
    quarantine.replace(
        captures.validate_lines(exports).filter(col("status") != captures.OK)
    )
    count_deltas = f"stack(2, status, 1, '{captures.OK}', -1) AS (status, change)"
    return (
        exports.lines.selectExpr(
            "file_name", f"'{captures.OK}' AS status", "1 AS change"
        )
        .union(quarantine.read().selectExpr("file_name", count_deltas))
        .groupBy("file_name", "status")
        .agg(F.sum("change").alias("line_count"))
        .filter("line_count > 0")
    )


def clean_and_split(
    flows: DataFrame, output_dir: str, all_web_attacks: bool = False
) -> dict[str, int]:
    """Clean and split parsed flows, write `split_table` and return row counts per stage."""
    counts = Observation()
    count_exprs = cleaning.stage_counts(is_complete(flows.schema))
    deduped_df = (
        cleaning.deduplicate_with_counts(flows)
        .observe(counts, *count_exprs)
        .drop("copies")
    )
    clean_df = cleaning.consolidate_labels(cleaning.drop_incomplete(deduped_df))
    if all_web_attacks:
        clean_df = cleaning.consolidate_web_attacks(clean_df)
    with staged(sampling.with_sampling_hashes(clean_df)) as hashed_df:
        split_table(flows.sparkSession, output_dir).replace(
            sampling.split_hashed_rows(hashed_df)
        )
    log.info(
        "Loaded %(input_rows)d rows, dropped %(duplicate_rows)d duplicates"
        " and %(incomplete_rows)d incomplete rows, kept %(clean_rows)d",
        counts.get,
    )
    return counts.get


def preprocess_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    all_columns: bool = False,
    all_web_attacks: bool = False,
) -> DataFrame:
    """Build `split_table` from a directory of CSV exports; return row counts by class and split.

    Columns missing from every file are dropped, since they would make every row incomplete.
    ``all_columns`` also keeps each extra column that contains a finite number as a feature.
    ``all_web_attacks`` merges all labels starting with "Web Attack" into that class.
    """
    exports = read_export_folder(spark, input_dir, all_columns)
    parsed_df = load_exports(exports, output_dir)
    # Extra columns are scanned before use, and staging is cheaper than parsing twice.
    with (
        staged(parsed_df) if exports.further_columns else nullcontext(parsed_df)
    ) as flows:
        extra_columns = further_measures.columns_with_finite_values(
            flows, exports.further_columns
        )
        columns = dict.fromkeys(
            [*captures.supplied_columns(exports), "label", *extra_columns]
        )
        ignored = [
            name for column, name in exports.columns.items() if column not in columns
        ]
        log.info("Ignored %d columns: %s", len(ignored), ", ".join(ignored))
        clean_and_split(flows.select(*columns), output_dir, all_web_attacks)
    mapping = {
        "feature": list(extra_columns),
        "header_name": list(extra_columns.values()),
    }
    mapping = pa.table(mapping, pa.schema(dict.fromkeys(mapping, pa.string())))
    extra_column_table(spark, output_dir).replace(
        spark.createDataFrame(mapping).coalesce(1)
    )
    class_counts = sampling.split_sizes(split_table(spark, output_dir).read())
    report = Table(spark, f"{output_dir}/class_distribution")
    report.replace(class_counts)
    return report.read()


def build_features(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write `feature_table` and its feature list from `split_table`; return the feature rows."""
    df = features.feature_table(split_table(spark, input_dir).read())
    table = feature_table(spark, output_dir)
    table.replace(df)
    feature_list_table(spark, output_dir).replace(
        create_feature_list_df(spark, features.feature_names(df))
    )
    return table.read()


def exports_to_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build `feature_table` from all numeric columns in a directory of exports.

    The returned schema is independent of the CSV headers. Standard measures and ratios are null
    if missing from every file, and all other features are packed into ``further_measures``.
    """
    preprocess_exports(spark, input_dir, output_dir, all_columns=True)
    features_df = build_features(spark, output_dir, output_dir)
    extra_columns = (
        extra_column_table(spark, output_dir).read().orderBy("header_name").collect()
    )
    missing = {*MEASURES, *RATIOS} - set(features_df.columns)
    return features_df.withColumns(
        dict.fromkeys(missing, lit(None).cast("double"))
    ).select(
        *MEASURES,
        further_measures.pack_measures(dict(extra_columns)),
        *RATIOS,
        "label",
        "split",
    )


def build_class_dictionary(flows: DataFrame, output_dir: str) -> DataFrame:
    """Index the classes of cleaned flows, write the ``classes`` table and return its rows."""
    table = Table(flows.sparkSession, f"{output_dir}/classes")
    table.replace(classes.index_classes(flows))
    return table.read()
