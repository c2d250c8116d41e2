"""Tests that training partition sizes are independent of the file layout and core count."""

import numpy as np
from pyspark.sql import functions as F

from tests.builders import make_vector_df
from tillwatch.models.base import TrainingSet
from tillwatch.operators import vectors
from tillwatch.plans.preparation import PreparedHistory
from tillwatch.runtime import get_target_parallelism


def test_training_rows_from_skewed_files_are_evenly_partitioned(spark, out):
    n_files = spark.sparkContext.defaultParallelism
    history = make_vector_df(spark, np.arange(12_000 * n_files))
    history.repartitionByRange(n_files, "txn_id").write.parquet(out)
    training = TrainingSet.of(spark.read.parquet(out).where("txn_id < 12000"))
    partition_counts = training.rows.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 4000


def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_ROWS_PER_PASS_TASK", 100)
    n_partitions = 3 * get_target_parallelism(spark)
    df = make_vector_df(spark, np.ones(100 * n_partitions))
    partitioned_df = df.repartitionById(n_partitions, F.col("txn_id").cast("int"))
    with vectors.CachedVectors(partitioned_df, 100 * n_partitions) as cached:
        assert cached.sum(np.sum) == 100 * n_partitions
        assert cached._matrices.map(len).glom().map(sum).max() == 100


def test_holdout_rows_from_last_files_are_evenly_partitioned(spark, history, out):
    n_cores = spark.sparkContext.defaultParallelism
    history.repartitionByRange(n_cores, "time_sec", "txn_id").write.parquet(out)
    holdout_df = PreparedHistory.of(spark.read.parquet(out)).held_out(
        "validation", "test"
    )
    sizes = [
        row["count"]
        for row in holdout_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 2 * sum(sizes) / n_cores
