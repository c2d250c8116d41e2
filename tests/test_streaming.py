"""Tests that streaming jobs match batch results regardless of order, batching and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import builders
from tests.comparing import assert_same_rows, run_sql, override_conf
from tillwatch.errors import TillwatchError
from tillwatch.queries import streams_sql
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources.tables import read_table, stream_files
from tillwatch.streaming import files, monitors, verdicts
from tillwatch.streaming.keyed_table import KeyedTable


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that runs a streaming job once per input table, each as a micro-batch.

    The checkpoint commit of every run but the last is deleted to simulate a crash between
    writing the output and committing it, so the next run replays that micro-batch.
    """

    def run_batches(table_name: str, batches, start_query) -> None:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            for commit_file in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
                Path(out, "progress", "commits", commit_file).unlink(
                    missing_ok=not batch_id
                )
            pq.write_table(batch, input_dir / f"{batch_id}.parquet")
            with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
                start_query(
                    stream_files(spark, str(input_dir), table_name)
                ).awaitTermination()

    return run_batches


def make_shuffled_batches(data_dir: str, table_name: str, n_batches: int = 3):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    return table_name, [
        table.take(indices) for indices in np.array_split(permutation, n_batches)
    ]


def test_every_request_gets_exactly_one_verdict(
    spark, deliver, awkward_dir, stored_bundle, out
):
    deliver(
        *make_shuffled_batches(awkward_dir, "score_requests"),
        lambda s: verdicts.start_verdicts(s, stored_bundle, out),
    )
    assert_same_rows(
        verdicts.read_verdicts(spark, out),
        run_sql(streams_sql.SCORE_STREAM, awkward_dir),
    )


def test_late_request_does_not_overwrite_newer_one(
    spark, deliver, awkward_dir, stored_bundle, out
):
    deliver(
        *make_shuffled_batches(awkward_dir, "score_requests"),
        lambda s: verdicts.start_session_verdicts(s, stored_bundle, out),
    )
    assert_same_rows(
        verdicts.session_table(out).read(spark),
        run_sql(streams_sql.STREAM_LATEST_VERDICT, awkward_dir),
    )


def test_hourly_counts_are_unaffected_by_dst_in_session_time_zone(
    spark, deliver, awkward_dir, out
):
    with override_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        deliver(
            *make_shuffled_batches(awkward_dir, "classifier_log"),
            lambda s: monitors.start_risk_counts(s, out),
        )
    counts_df = monitors.risk_table(out).read(spark)
    assert not counts_df.where(
        "hour_start = timestamp_ntz '2024-03-10 02:00:00'"
    ).isEmpty()
    assert_same_rows(counts_df, run_sql(streams_sql.STREAM_RISK_COUNTS, awkward_dir))


def test_running_costs_count_each_score_once(spark, deliver, awkward_dir, out):
    history_df = read_table(spark, awkward_dir, "card_txns")
    deliver(
        *make_shuffled_batches(awkward_dir, "classifier_log"),
        lambda s: monitors.start_outcomes(s, history_df, out),
    )
    assert_same_rows(
        monitors.outcome_table(out).read(spark),
        run_sql(streams_sql.STREAM_CONFUSION_COST, awkward_dir),
    )


def test_only_newer_accepted_file_replaces_rows_with_same_file_name(
    spark, deliver, stored_bundle, out
):
    def make_batch(*uploads):
        rows = [
            dict(
                file_id=file_id,
                file_name=name,
                uploaded_at=builders.START,
                csv_text=text,
            )
            for file_id, name, text in uploads
        ]
        return builders.make_table("csv_files", rows)

    empty_csv, two_row_csv, five_row_csv = (
        builders.csv_text(builders.make_payments(count)) for count in (0, 2, 5)
    )
    names = ("shorter", "emptied", "refused", "late")
    batches = [
        make_batch(*zip((10, 11, 12, 13), names, [five_row_csv] * 4)),
        make_batch(
            *zip(
                (20, 21, 22, 3),
                names,
                (two_row_csv, empty_csv, two_row_csv.replace("V9", "W9"), two_row_csv),
            )
        ),
    ]
    deliver(
        "csv_files",
        batches,
        lambda s: files.start_file_predictions(s, stored_bundle, out),
    )
    row_counts_df = (
        files.prediction_table(out).read(spark).groupBy("file_name", "file_id").count()
    )
    assert sorted(row_counts_df.collect()) == [
        ("late", 13, 5),
        ("refused", 12, 5),
        ("shorter", 20, 2),
    ]
    assert files.rejected_file_table(out).read(spark).collect() == [
        (22, "refused", "V9", 2)
    ]


def test_keyed_table_is_consistent_across_compaction(spark, out):
    table = KeyedTable(out, "key string, value int", ("key",), compact_every=2)
    batches = [
        ([("a", 1), ("a", 2), ("b", 3), ("c", 4)], []),
        ([("a", 5)], ["b"]),
        ([("b", 6)], ["c"]),
        ([], []),
    ]
    expected = []
    assert table.read(spark).collect() == []
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        changed_keys = {*deleted_keys, *(key for key, _ in rows)}
        previous, expected = (
            expected,
            sorted([row for row in expected if row[0] not in changed_keys] + rows),
        )
        for _ in range(2):
            table.upsert(
                create_local_dataframe(spark, rows, table.schema),
                batch_id,
                create_local_dataframe(spark, zip(deleted_keys), "key string"),
            )
        assert sorted(table.read(spark).collect()) == expected
        assert sorted(table.read(spark, before_batch=batch_id).collect()) == previous
    assert sorted(spark.read.parquet(f"{out}/snapshots/3").collect()) == expected


def test_read_ignores_uncommitted_changes(spark, out):
    table = KeyedTable(out, "key string, value int", ("key",))
    for batch_id in (0, 1):
        table.upsert(
            create_local_dataframe(spark, [("a", batch_id)], table.schema), batch_id
        )
    Path(out, "changes", "1", "_SUCCESS").unlink()
    assert table.read(spark).collect() == [("a", 0)]


def test_upsert_into_existing_table_raises_after_checkpoint_loss(spark, out):
    table = KeyedTable(out, "key string, value int", ("key",))
    df = create_local_dataframe(spark, [("a", 1)], table.schema)
    table.upsert(df, 7)
    with pytest.raises(TillwatchError, match="ahead of micro-batch 0"):
        table.upsert(df, 0)


def test_keyed_table_works_with_success_markers_disabled(spark, out):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = KeyedTable(out, "id bigint", ("id",))
    table.upsert(session.range(1), 0)
    assert table.read(session).collect() == [(0,)]


def test_outlier_id_does_not_widen_label_scan_ranges(spark):
    ids_df = spark.range(500_000, 501_000).union(spark.range(3, 4)).toDF("txn_id")
    assert monitors.compute_id_ranges(ids_df) == [(3, 3), (500_000, 500_999)]
    assert monitors.compute_id_ranges(ids_df.limit(0)) == []
    assert (
        len(monitors.compute_id_ranges(spark.range(0, 10_000, 7).toDF("txn_id"))) == 32
    )
