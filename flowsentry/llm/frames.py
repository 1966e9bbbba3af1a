"""DataFrame helpers for joining findings to documents and partitioning text inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from flowsentry.session import ship_package

DOCUMENT_KEY = "doc struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_ROWS = 2_000_000


def coalesce_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key(prefix: str = "") -> Column:
    """Build a document join key that handles null or reused ids. Duplicate rows share a key."""
    return struct(
        col(f"{prefix}doc_id").cast("long").alias("doc_id"),
        xxhash64(coalesce_empty(f"{prefix}text")).alias("text_hash"),
    )


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    how: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Join documents to findings on ``doc``, aliasing the sides as ``document`` and ``finding``.

    If ``columns`` is given, documents are projected to those columns plus ``doc``. Otherwise a
    shuffle join moves every text to compute the join key, even if the text is unused downstream.
    """
    key = document_key("document.")
    if columns is not None:
        documents = documents.select(*columns, document_key().alias("doc"))
        key = col("document.doc")
    join_condition = key == col("finding.doc")
    return documents.alias("document").join(
        findings.alias("finding"), join_condition, how
    )


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to rows that are skewed on that key.

    Spark splits skewed partitions only if it shuffles both sides for the join. Returning the key
    as an aggregate hides the existing partitioning from the optimizer and forces that shuffle.
    """
    grouped = rows.groupBy(col(key).alias("_key"))
    return grouped.agg(F.max(key).alias(key), *aggregations).drop("_key")


def fits_broadcast(max_rows: int) -> bool:
    """Return whether ``broadcast_if_small`` would broadcast a table with ``max_rows`` rows."""
    return max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow numeric table unless ``max_rows`` exceeds ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if fits_broadcast(max_rows) else df


def hash_sample(
    rows: DataFrame, hash_col: Column, size: int, row_count: int
) -> DataFrame:
    """Sample the ``size`` rows with the lowest 64-bit ``hash_col`` from about ``row_count`` rows.

    High hashes are filtered out first; otherwise every task would send ``size`` rows.
    """
    fraction = (2 * size + 100) / max(row_count, 1)
    return (
        rows.filter(hash_col <= (fraction - 0.5) * 2.0**64)
        .orderBy(hash_col)
        .limit(size)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split. Larger inputs are not shuffled."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return rows.repartition(cores) if estimated_bytes < cores * split_bytes else rows


def prepare_udf_input(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Ship this package for its UDFs and select ``doc_id``, non-null ``text`` and ``extra_cols``."""
    ship_package(documents.sparkSession)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return repartition_if_small(
        documents.select(doc_id, coalesce_empty("text").alias("text"), *extra_cols)
    )
