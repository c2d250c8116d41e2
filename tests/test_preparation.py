"""Tests for validation, feature selection, scaling and the data preparation jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_arrays
from tests.comparing import assert_same_rows, get_physical_plan
from tillwatch.columns import FEATURES, VECTOR_COLUMN
from tillwatch.errors import MissingColumnsError
from tillwatch.operators.imbalance import ClassCounts
from tillwatch.operators.scaling import Scaler
from tillwatch.plans.preparation import (
    PreparedHistory,
    quarantine_history,
    write_splits,
)
from tillwatch.queries.history import sample_rows, temporal_split
from tillwatch.runtime import create_local_dataframe


def test_error_lists_all_missing_columns(history, out):
    with pytest.raises(MissingColumnsError, match="txn_id, v3, v7, is_fraud"):
        quarantine_history(history.drop("v7", "is_fraud", "v3", "txn_id"), out)


def test_union_of_valid_and_quarantined_rows_equals_input(spark, history, out):
    quarantined_df = quarantine_history(history, out)
    combined_df = spark.read.parquet(f"{out}/usable").union(
        quarantined_df.select(history.columns)
    )
    assert_same_rows(combined_df, history, tolerance=0)
    reasons = dict(quarantined_df.select("txn_id", "reason").collect())
    assert len(reasons) == 8
    assert reasons[1051] == "time_sec: not_finite; v28: missing"
    assert reasons[1055] == "amount: not_finite; is_fraud: out_of_range"


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(spark):
    df = create_local_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a double, b double"
    )
    scaler = Scaler.fit(df, ["b", "a"])
    assert (scaler.features, scaler.means) == (("b", "a"), (0.1, 2.0))
    assert scaler.scales == pytest.approx((1.0, 0.816497))


def test_training_rows_have_zero_mean_and_unit_variance(training):
    (vectors,) = collect_arrays(training.rows, VECTOR_COLUMN)
    np.testing.assert_allclose(vectors.mean(axis=0), 0, atol=1e-12)
    np.testing.assert_allclose(vectors.var(axis=0), 1)


def test_holdout_rows_do_not_leak_into_scaler(history, prepared):
    validation_start, _ = prepared.splits.periods.starts[0]
    perturbed_v1 = F.when(F.col("time_sec") > validation_start, 1e6).otherwise(
        F.col("v1")
    )
    scaler = PreparedHistory.of(history.withColumn("v1", perturbed_v1)).scaler
    assert scaler.means + scaler.scales == pytest.approx(
        prepared.scaler.means + prepared.scaler.scales, 1e-12
    )


def test_extra_numeric_column_becomes_a_feature(history):
    extended_df = history.withColumns(
        {"Fee, net.x": F.col("txn_id") % 7, "memo": F.lit("text")}
    )
    train_df = PreparedHistory.of(extended_df).table("train")
    assert train_df.columns[3:] == [*FEATURES[:28], "Fee, net.x", *FEATURES[28:]]
    assert train_df.agg(F.stddev_pop("`Fee, net.x`")).first()[0] == pytest.approx(1)


def test_split_job_writes_tables_and_overwrites_on_rerun(spark, history, prepared, out):
    write_splits(history.limit(100), out)
    assert_same_rows(write_splits(history, out), prepared.table())
    assert Scaler.from_table(spark.read.parquet(f"{out}/scaler")).features == FEATURES
    assert spark.read.parquet(f"{out}/set_aside").where("reason != ''").count() == 8


def test_reading_one_split_pushes_down_time_filter(spark, small_dir):
    prepared = PreparedHistory.of(spark.read.parquet(f"{small_dir}/card_txns.parquet"))
    plan = get_physical_plan(prepared.vectors("train"))
    assert "LessThan(time_sec" in plan
    assert "Exchange" not in plan


def test_class_imbalance_metrics():
    counts = ClassCounts(8, 2)
    assert (counts.fraud_weight, counts.contamination, counts.nu) == (4, 0.2, 0.1)
    assert counts.balanced_weights == (0.625, 2.5)
    assert (ClassCounts(5, 0).fraud_weight, ClassCounts(5, 0).balanced_weights[0]) == (
        None,
        0.5,
    )
    assert ClassCounts(0, 0).nu is None


def test_sampled_rows_are_test_rows_numbered_in_time_order(spark, medium_dir):
    test_rows = (
        temporal_split(spark, medium_dir)
        .where("split = 'test'")
        .orderBy("row_pos")
        .collect()
    )
    sample = sample_rows(spark, medium_dir).orderBy("test_pos").collect()
    assert [row.sample_no for row in sample] == list(range(1, 501))
    assert [row.txn_id for row in sample] == [
        test_rows[row.test_pos].txn_id for row in sample
    ]
