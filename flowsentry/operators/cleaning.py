"""Clean flow records and report on the rows that cleaning drops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_replace,
    row_number,
)

from flowsentry.functions.labels import class_of
from flowsentry.functions.numbers import is_complete, is_floating
from flowsentry.operators.relational import create_literal_df, fingerprint
from flowsentry.operators.sampling import held_out_size


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with null, NaN or infinity in any column."""
    return df.filter(is_complete(df.schema))


def consolidate_labels(df: DataFrame) -> DataFrame:
    """Replace each raw ``label`` with its class name."""
    return df.withColumn("label", class_of(col("label")))


def consolidate_web_attacks(df: DataFrame) -> DataFrame:
    """Merge web attack labels that `consolidate_labels` leaves separate, such as dash variants."""
    return df.withColumn(
        "label", regexp_replace("label", r"(?s)\A(Web Attack) .+", "$1")
    )


def clean_flows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop incomplete records, deduplicate and consolidate labels.

    Labels are consolidated last, so records that differ only in label spelling are both kept.
    Given ``columns``, only these and ``label`` are shuffled and returned; all are still compared.
    """
    complete_df = drop_incomplete(df)
    if columns is None:
        return consolidate_labels(complete_df.distinct())
    output_cols = [*columns, "label"]
    return consolidate_labels(
        complete_df.select(*fingerprint(df), *output_cols)
        .distinct()
        .select(*output_cols)
    )


def stage_counts(complete_flag: Column) -> list[Column]:
    """Build row count aggregates per cleaning stage from distinct records and their ``copies``."""
    input_rows = coalesce(F.sum("copies"), lit(0))
    return [
        input_rows.alias("input_rows"),
        (input_rows - count("*")).alias("duplicate_rows"),
        (count("*") - count_if(complete_flag)).alias("incomplete_rows"),
        count_if(complete_flag).alias("clean_rows"),
    ]


def _summarize_distinct_records(df: DataFrame) -> DataFrame:
    """Reduce each distinct record to its fingerprint, ``label``, ``complete`` and ``copies``."""
    complete_flag = is_complete(df.schema).alias("complete")
    return deduplicate_with_counts(df.select(*fingerprint(df), "label", complete_flag))


def cleaning_counts(df: DataFrame) -> DataFrame:
    """Return one row with the number of rows dropped per stage and the train/test split sizes."""
    test_rows = held_out_size(col("clean_rows"))
    return (
        _summarize_distinct_records(df)
        .agg(*stage_counts(col("complete")))
        .withColumns(
            {"train_rows": col("clean_rows") - test_rows, "test_rows": test_rows}
        )
    )


def label_consolidation_report(df: DataFrame) -> DataFrame:
    """Report each raw label's class and its row counts per cleaning stage."""
    raw_label = col("label")
    return (
        _summarize_distinct_records(df)
        .groupBy(raw_label.alias("raw_label"))
        .agg(class_of(raw_label).alias("class_name"), *stage_counts(col("complete")))
    )


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Count distinct rows where each column is null, NaN, infinite or the only invalid value."""
    checks = []
    for field in df.schema:
        cases = f"WHEN `{field.name}` IS NULL THEN 'null'"
        if is_floating(field):
            cases += f" WHEN isnan(`{field.name}`) THEN 'nan'"
            cases += f" WHEN abs(`{field.name}`) = double('inf') THEN 'infinite'"
        checks.append(
            f"struct('{field.name}' AS column_name, CASE {cases} END AS fault)"
        )
    failures_df = (
        df.filter(~is_complete(df.schema))  # Shuffle only the few incomplete rows.
        .distinct()
        .selectExpr(
            f"filter(array({', '.join(checks)}), v -> v.fault IS NOT NULL) AS faults"
        )
        .selectExpr("inline(faults)", "size(faults) = 1 AS sole")
    )
    all_columns_df = create_literal_df(
        df.sparkSession, explode(lit(df.columns)).alias("column_name")
    )
    failure_kinds = ("null", "nan", "infinite")
    return (
        failures_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("fault") == kind).alias(f"{kind}_rows")
                for kind in failure_kinds
            ),
            count_if("sole").alias("sole_cause_rows"),
        )
    )


def count_by_class(df: DataFrame) -> DataFrame:
    """Return the ``flow_count`` for each ``label``."""
    return df.groupBy("label").agg(count("*").alias("flow_count"))


def label_distribution(df: DataFrame) -> DataFrame:
    """Return each class's flow count, share and rank, with the largest class ranked first."""
    rank_window = Window.orderBy(desc("flow_count"), "label")  # Only one row per class.
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_by_class(df).withColumns(
        {
            "share": col("flow_count") / F.sum("flow_count").over(total_window),
            "place": row_number().over(rank_window),
        }
    )
