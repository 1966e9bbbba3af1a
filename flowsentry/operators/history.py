"""Point-in-time audit history for the source of each new threat.

Joining threats to audit rows would pair every threat from a high-volume source with its entire
history, and a running total per source would sort that history in one task. Time is therefore
bucketed into slots. One window accumulates totals across slots, and another across the distinct
timestamps within a slot. Neither window's partition size grows with the row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from flowsentry.functions.labels import is_threat
from flowsentry.functions.times import time_bucket
from flowsentry.operators.detections import ID_COLUMN, filter_threats, threat_events
from flowsentry.operators.relational import NUM_SALTS

SLOT_SECONDS = 10


def _totals(window: WindowSpec | None = None) -> list[Column]:
    """Build aggregates for the counts and latest threat, per group or over ``window`` if given."""
    aggregates = {
        "events": F.sum("events"),
        "threats": F.sum("threats"),
        "last": F.max("last"),
    }
    return [
        (aggregate if window is None else aggregate.over(window)).alias(name)
        for name, aggregate in aggregates.items()
    ]


def _cumulative_totals_before(
    history: DataFrame, targets: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Aggregate strictly earlier ``history`` for each ``order_col`` and ``salt`` in ``targets``."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.unionByName(
            targets.select(*keys, order_col, "salt"), allowMissingColumns=True
        )
        .groupBy(*keys, order_col)
        .agg(*_totals(), collect_set("salt").alias("salts"))
        .select(*keys, order_col, *_totals(preceding), "salts")
        .withColumn("salt", explode("salts"))
        .drop("salts")
    )


def source_history(
    detections: DataFrame, audit: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Return each distinct threat with its source's strictly earlier counts and latest threat."""
    slot = time_bucket(col("at"), slot_seconds).alias("slot")
    threats = threat_events(detections).withColumnRenamed("detected_at", "at")
    # Salt the join key to avoid skew when many threats share a source and timestamp.
    threats = threats.select(
        ID_COLUMN,
        "ip_hash",
        "at",
        slot,
        pmod(xxhash64(ID_COLUMN), NUM_SALTS).alias("salt"),
    )
    min_detected_at = filter_threats(detections).agg(F.min("detected_at")).scalar()

    is_logged_threat = is_threat(col("prediction"))
    timestamp_totals = (
        audit.select(
            "ip_hash",
            # Most of the log predates all threats and is aggregated into one row per source.
            when(col("logged_at") >= min_detected_at, col("logged_at")).alias("at"),
            lit(1).alias("events"),
            is_logged_threat.cast("int").alias("threats"),
            when(is_logged_threat, struct("logged_at", "audit_id", "prediction")).alias(
                "last"
            ),
        )
        .groupBy("ip_hash", "at")
        .agg(*_totals(), slot)
    )

    # Null timestamps sort first: the pre-aggregated history and each slot's opening totals.
    opening_totals = _cumulative_totals_before(
        timestamp_totals, threats.withColumn("salt", lit(0)), ["ip_hash"], "slot"
    )
    slot_history = timestamp_totals.unionByName(
        opening_totals.drop("salt"), allowMissingColumns=True
    )
    prior_totals = _cumulative_totals_before(
        slot_history, threats, ["ip_hash", "slot"], "at"
    )
    # Join null-safely: plain equality pushes null filters into some branches, preventing scan reuse.
    join_conditions = [
        expr(f"threat.{key} <=> prior.{key}") for key in ("ip_hash", "at", "salt")
    ]
    joined = threats.alias("threat").join(prior_totals.alias("prior"), join_conditions)
    return joined.select(
        ID_COLUMN,
        "threat.ip_hash",
        coalesce("events", lit(0)).alias("prior_events"),
        coalesce("threats", lit(0)).alias("prior_threats"),
        col("last.logged_at").alias("last_threat_at"),
        col("last.prediction").alias("last_threat"),
    )
