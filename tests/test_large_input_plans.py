"""Tests for result equivalence on large-input code paths and for physical plan shape."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import builders
from tests.comparing import assert_same_rows, get_physical_plan, override_conf
from tillwatch.operators.copies import deduplicate_and_repartition, deduplicate_stream
from tillwatch.operators.lookup import LookupTable, salted_join
from tillwatch.queries import blending, evaluation, scoring
from tillwatch.sources.tables import stream_files


@pytest.mark.parametrize(
    "query",
    [
        blending.scored_table,
        blending.normalize_scores_fitted,
        evaluation.approx_curve_areas,
        evaluation.validation_tuned_metrics,
        scoring.score_csv_files,
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, query
):
    expected = query(spark, awkward_dir).toArrow()

    def attach_with_salted_join(lookup, df, spread_by):
        return salted_join(df, lookup._values, lookup._keys, spread_by, rows_per_salt=5)

    monkeypatch.setattr(LookupTable, "attach", attach_with_salted_join)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        blending.blend_mean,
        blending.review_queue,
        evaluation.roc_curve,
        evaluation.metrics_by_batch,
        evaluation.threshold_sweep,
    ],
)
def test_row_level_plans_have_no_bottleneck(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )
    assert plan.count(") ArrowEvalPython") <= 1


def test_review_queue_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        blending.review_queue(spark, small_dir)
    )


def test_scans_push_down_model_filter_and_prune_columns(spark, small_dir):
    plan = get_physical_plan(blending.ensemble_verdict_changes(spark, small_dir))
    assert "EqualTo(model,boost_leafwise)" in plan
    assert "struct<txn_id:bigint,is_fraud:int>" in plan
    assert "memo" not in get_physical_plan(
        scoring.stored_classifier_scores(spark, small_dir)
    )


def test_multi_file_input_skips_extra_repartition(spark, out):
    cores = spark.sparkContext.defaultParallelism
    spark.range(10 * cores, numPartitions=cores).write.parquet(out)
    assert (
        get_physical_plan(
            deduplicate_and_repartition(spark.read.parquet(out), "id")
        ).count(") Exchange")
        == 1
    )


def test_hot_key_duplicates_are_reduced_before_state_store(spark, tmp_path):
    ids = np.where(np.arange(30_000) % 3 == 0, 1, np.arange(30_000))
    log = builders.make_table("classifier_log", [{"txn_id": txn_id} for txn_id in ids])
    pq.write_table(log, tmp_path / "log.parquet")
    deduplicated_df = deduplicate_stream(
        stream_files(spark, str(tmp_path), "classifier_log"), "txn_id"
    )
    query = (
        deduplicated_df.writeStream.format("noop").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 20_000
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
