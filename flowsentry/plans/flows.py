"""Queries over ``flows``: cleaning, splitting, sampling and profiling labelled traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import preparation
from flowsentry.operators import cleaning, features, sampling, traffic
from flowsentry.schema import MEASURES
from flowsentry.sources.inputs import read_input
from flowsentry.sources.scratch import create_scratch_folder


def _load_clean_flows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    return cleaning.clean_flows(read_input(spark, data_dir, "flows"), columns)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(_load_clean_flows(spark, data_dir, MEASURES))


def flows_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flow records and count the occurrences of each."""
    return cleaning.deduplicate_with_counts(read_input(spark, data_dir, "flows"))


def flows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and incomplete flows, and normalise raw labels to class names."""
    return cleaning.clean_flows(read_input(spark, data_dir, "flows"))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each cleaning stage and compute the train/test split sizes."""
    return cleaning.cleaning_counts(read_input(spark, data_dir, "flows"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, NaN and infinite values per column that cause rows to be dropped."""
    return cleaning.missing_value_profile(read_input(spark, data_dir, "flows"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the clean flows."""
    return cleaning.label_distribution(_load_clean_flows(spark, data_dir))


def label_consolidation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class each raw label maps to and how many of its rows cleaning drops."""
    return cleaning.label_consolidation_report(read_input(spark, data_dir, "flows"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an 80/20 train/test split of the clean flows with exact per-class counts."""
    scratch_dir = create_scratch_folder(spark, "split")
    preparation.clean_and_split(read_input(spark, data_dir, "flows"), scratch_dir)
    return preparation.split_table(spark, scratch_dir).read()


def stratified_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean flows roughly 80/20, keeping assignments stable as new data is added."""
    return sampling.stable_split(flows_clean(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and shuffle equal numbers of benign and attack flows to test a scoring service."""
    return sampling.balanced_sample(flows_clean(spark, data_dir))


def class_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label-to-index mapping and return it with the flow count per class."""
    scratch_dir = create_scratch_folder(spark, "classes")
    return preparation.build_class_dictionary(
        _load_clean_flows(spark, data_dir), scratch_dir
    )


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return train and test features: measures and ratios, without identity columns."""
    scratch_dir = create_scratch_folder(spark, "features")
    preparation.clean_and_split(read_input(spark, data_dir, "flows"), scratch_dir)
    return preparation.build_features(spark, scratch_dir, scratch_dir)


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per feature and class to compare attacks with benign traffic."""
    return features.profile_by_class(_load_features(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per feature to check ranges and outliers before training."""
    return features.estimate_quantiles(_load_features(spark, data_dir))


def flow_technique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean flows by class, ATT&CK technique and tactic."""
    return traffic.summarize_by_technique(
        _load_clean_flows(spark, data_dir, ["source_ip", "flow_ts"])
    )


def source_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean flows by source IP, pseudonymised so that the summary can be shared."""
    return traffic.summarize_by_pseudonym(
        _load_clean_flows(spark, data_dir, ["source_ip", "flow_ts"])
    )
