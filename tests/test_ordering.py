"""Tests for row numbering, rank selection, sampling, running sums and size-aware joins."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, override_conf
from tillwatch.operators import ordering
from tillwatch.operators.lookup import LookupTable
from tillwatch.operators.splits import estimate_split_cutoffs, split_by_time

N_ROWS = 120_000


@pytest.fixture(scope="module")
def keys() -> pa.Table:
    """Return sort keys where a third of the rows tie on time and IDs exceed double precision."""
    rng = np.random.default_rng(0)
    times = np.where(rng.random(N_ROWS) < 1 / 3, 75.0, rng.integers(-5, 100, N_ROWS))
    return pa.table({"time_sec": times, "txn_id": rng.permutation(N_ROWS) + 2**60})


@pytest.fixture(scope="module")
def rows(spark, keys):
    return spark.createDataFrame(keys).repartition(5).cache()


@pytest.fixture(scope="module")
def in_order(keys) -> list[tuple]:
    return sorted(zip(*keys.to_pydict().values()))


def test_row_positions_are_exact_across_partitions(spark, rows, in_order):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = (
            ordering.with_row_position(rows, ["time_sec", "txn_id"])
            .toArrow()
            .sort_by("row_pos")
        )
    assert numbered["row_pos"].to_pylist() == list(range(N_ROWS))
    assert numbered["txn_id"].to_pylist() == [txn_id for _, txn_id in in_order]


def test_select_keys_at_ranks_matches_sort_order(rows, in_order):
    ranks = [0, 1, 84_000, N_ROWS - 1]
    assert ordering.select_keys_at_ranks(rows, N_ROWS, ranks) == [
        in_order[rank] for rank in ranks
    ]


def test_select_first_n_rows_breaks_time_ties_by_id(rows, in_order):
    first_n_df = ordering.select_first_n_rows(rows, ["time_sec", "txn_id"], 10_000)
    assert sorted(map(tuple, first_n_df.collect())) == in_order[:10_000]


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [
        (1, {"test": 1}),
        (10, dict(train=7, validation=1, test=2)),
        (90, dict(train=62, validation=14, test=14)),
    ],
)
def test_split_sizes_use_double_precision_arithmetic(spark, n_rows, sizes):
    splits = split_by_time(
        spark.range(n_rows).selectExpr(
            "id AS txn_id", "0D AS time_sec", "1D AS amount", "0 AS is_fraud"
        )
    )
    assert dict(splits.rows().groupBy("split").count().collect()) == sizes
    assert {split: splits.rows(split).count() for split in sizes} == sizes


def test_approximate_cutoffs_report_exact_row_counts(rows, keys):
    times = keys["time_sec"].to_numpy()
    cutoffs = estimate_split_cutoffs(rows).collect()
    assert [(cutoff.cut_name, cutoff.share) for cutoff in cutoffs] == [
        ("train_end", 0.7),
        ("validation_end", 0.85),
    ]
    for cutoff in cutoffs:
        assert (
            cutoff.rows_before
            == (times < cutoff.cut_time).sum()
            <= (cutoff.share + 0.001) * N_ROWS
        )
        assert (
            cutoff.rows_through
            == (times <= cutoff.cut_time).sum()
            >= (cutoff.share - 0.001) * N_ROWS
        )
    assert estimate_split_cutoffs(rows.limit(0)).isEmpty()


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(rows):
    def sample_ids(df, seed):
        return sorted(
            row.txn_id - 2**60
            for row in ordering.sample_exact_size(df, N_ROWS, 500, seed).collect()
        )

    sample = sample_ids(rows, 42)
    assert len(set(sample)) == 500
    assert all(
        60 <= count <= 140 for count in np.bincount(np.array(sample) * 5 // N_ROWS)
    )
    assert (
        sample
        == sample_ids(rows.repartition(3, "time_sec"), 42)
        != sample_ids(rows, 43)
    )


def test_chunked_running_sums_match_single_window(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 3 AS g", "id div 70 AS chunk", "id % 7 AS x"
    )
    group_window = Window.partitionBy("g")
    expected_df = df.select(
        "id",
        F.sum("x").over(group_window.orderBy("id")).alias("s"),
        F.sum("x").over(group_window).alias("total_x"),
    )
    actual_df = ordering.with_running_sums(df, ["g"], "chunk", "id", {"s": "x"})
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_lookup_too_large_to_broadcast_salts_hot_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "id * id AS value")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, shuffle_conf):
        assert "BroadcastHashJoin" in get_physical_plan(
            LookupTable(lookup_df, ["key"]).attach(skewed_df, "id")
        )
        salted_df = LookupTable(lookup_df, ["key"], broadcast_rows=10).attach(
            skewed_df, "id", rows_per_salt=200
        )
        assert_same_rows(salted_df, skewed_df.join(lookup_df, "key"))
        partition_counts_df = (
            salted_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert max(row["count"] for row in partition_counts_df.collect()) < 6000
