"""Summaries of clean, labelled traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from flowsentry.functions.labels import is_threat
from flowsentry.functions.pseudonyms import pseudonym
from flowsentry.functions.techniques import lookup_technique


def _time_range_aggs() -> list[Column]:
    return [F.min("flow_ts").alias("first_seen"), F.max("flow_ts").alias("last_seen")]


def summarize_by_technique(flows: DataFrame) -> DataFrame:
    """Return each class's ATT&CK technique, tactic, flow count, distinct sources and time range."""
    technique = lookup_technique(col("label"))
    return flows.groupBy("label").agg(
        technique["technique_id"].alias("technique_id"),
        technique["tactic"].alias("tactic"),
        count("*").alias("flow_count"),
        count_distinct("source_ip").alias("source_count"),
        *_time_range_aggs(),
    )


def summarize_by_pseudonym(flows: DataFrame) -> DataFrame:
    """Return the flow count, threat count and time range for each pseudonymised source IP."""
    return flows.groupBy(pseudonym(col("source_ip")).alias("ip_hash")).agg(
        count("*").alias("flow_count"),
        count_if(is_threat(col("label"))).alias("threat_count"),
        *_time_range_aggs(),
    )
