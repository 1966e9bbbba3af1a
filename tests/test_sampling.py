"""Splits, samples and the class dictionary."""

import math
from collections import Counter
from pathlib import Path
from statistics import correlation

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql.functions import col, count, expr, lit, row_number

from flowsentry.jobs import preparation
from flowsentry.operators import sampling
from flowsentry.operators.classes import ClassDictionary
from flowsentry.plans import flows, flows_sql
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.rows import flow, create_input_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Imbalanced, mostly benign flows in which a third of the rows duplicate a single flow."""
    rows = [flow(n, label="BENIGN" if n % 5 else "Bot") for n in range(1, 400)]
    return create_input_df(
        spark, "flows", [*rows, *[flow(1)] * 200, flow(0, label="Heartbleed")]
    )


def test_stratified_split_preserves_clean_flows_and_meets_quotas(spark, data_dir):
    split_df = flows.stratified_split(spark, data_dir)
    assert_matches_sql(split_df.drop("split"), flows_sql.FLOWS_CLEAN, data_dir)
    assert_matches_sql(sampling.split_sizes(split_df), flows_sql.SPLIT_SIZES, data_dir)


def test_feature_tables_include_ratios_and_match_split_sizes(spark, data_dir):
    features_df = flows.build_feature_tables(spark, data_dir)
    assert_matches_sql(features_df.drop("split"), flows_sql.CLEAN_FEATURES, data_dir)
    assert_matches_sql(
        sampling.split_sizes(features_df), flows_sql.SPLIT_SIZES, data_dir
    )


@pytest.mark.parametrize(
    "operator", [sampling.stratified_split, sampling.balanced_sample]
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(skewed, operator):
    baseline = operator(skewed).collect()
    assert Counter(operator(skewed.repartition(7, "flow_id")).collect()) == Counter(
        baseline
    )
    assert Counter(operator(skewed, seed=7).collect()) != Counter(baseline)


@pytest.mark.parametrize("bucket_bits", [1, 4])
def test_bucketed_sampling_matches_full_group_sort(skewed, bucket_bits):
    def add_one_third_quota(sizes_df):
        return sizes_df.withColumn("quota", expr("size div 3"))

    label_window = Window.partitionBy("label")
    rank = row_number().over(label_window.orderBy(sampling.row_hash(skewed, 5)))
    expected_df = skewed.withColumn("chosen", rank <= count("*").over(label_window) / 3)
    hashed_df = sampling.with_sampling_hashes(skewed, 5)
    actual_df = sampling.sample_exact(
        hashed_df, col("label"), add_one_third_quota, bucket_bits
    )
    assert_same_rows(
        collect_rows(actual_df.select(expected_df.columns)), collect_rows(expected_df)
    )


@pytest.mark.parametrize("quota", [0, 1, 130, 200])
def test_sample_exact_meets_quota_with_duplicate_rows(spark, quota):
    def add_fixed_quota(sizes_df):
        return sizes_df.withColumn("quota", lit(quota))

    hashed_df = sampling.with_sampling_hashes(
        create_input_df(spark, "flows", [flow(1)] * 200)
    )
    rows = sampling.sample_exact(hashed_df, col("label"), add_fixed_quota).collect()
    assert (len(rows), sum(row.chosen for row in rows)) == (200, quota)


def test_split_job_cleans_up_staged_data(spark, skewed, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    preparation.clean_and_split(skewed, str(tmp_path))
    assert set(checkpoint_dir.glob("staged-*")) == staged_before


def test_stable_split_holds_out_about_20_percent_and_preserves_assignments(
    spark, sample_dir
):
    split_df = flows.stratified_split_approx(spark, sample_dir)
    for _, train_rows, test_rows in sampling.split_sizes(split_df).collect():
        size = train_rows + test_rows
        assert abs(test_rows - size / 5) <= 2 * math.sqrt(size) + 1
    subset_df = sampling.stable_split(
        flows.flows_clean(spark, sample_dir).filter("protocol = 6")
    )
    assert subset_df.exceptAll(split_df).isEmpty()


def test_balanced_sample_keeps_all_minority_class_rows(spark, data_dir):
    clean_counts = Counter(
        tuple(r.values()) for r in run_sql(flows_sql.FLOWS_CLEAN, data_dir).to_pylist()
    )
    benign_count = sum(row[-1] == "BENIGN" for row in clean_counts.elements())
    minority_count = min(benign_count, clean_counts.total() - benign_count)
    sample = flows.balanced_sample(spark, data_dir).collect()
    assert sorted(row.place for row in sample) == list(range(2 * minority_count))
    assert sum(row.label == "BENIGN" for row in sample) == minority_count
    assert Counter(row[1:] for row in sample) <= clean_counts


def test_balanced_sample_order_is_uncorrelated_with_class_and_time(spark, sample_dir):
    sample = flows.balanced_sample(spark, sample_dir).collect()
    positions = [row.place for row in sample]
    assert abs(correlation(positions, [row.label == "BENIGN" for row in sample])) < 0.06
    assert (
        abs(correlation(positions, [row.flow_ts.timestamp() for row in sample])) < 0.06
    )


def test_balanced_sample_is_empty_for_single_class_input(skewed):
    assert sampling.balanced_sample(skewed.filter("label = 'BENIGN'")).isEmpty()


def test_class_dictionary_round_trips_known_labels_and_rejects_unknown(
    spark, skewed, tmp_path
):
    stored_df = preparation.build_class_dictionary(skewed, str(tmp_path))
    dictionary = ClassDictionary.of(stored_df)
    assert dictionary.names == ("BENIGN", "Bot", "Heartbleed")
    class_index = dictionary.encode(col("label"))
    round_trip_df = stored_df.select(dictionary.decode(class_index), class_index)
    assert round_trip_df.collect() == stored_df.select("label", "class_index").collect()
    with pytest.raises(
        PySparkException, match="'benign' is not in the class dictionary"
    ):
        spark.range(1).select(dictionary.encode(lit("benign"))).collect()
