"""Tests for CSV ingestion from tables and folders, JSON request parsing and CSV exports."""

import csv
import io

import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from tests import builders
from tests.comparing import assert_same_rows, get_physical_plan, override_conf
from tillwatch.columns import FEATURES, RAW_FEATURES
from tillwatch.errors import MissingColumnsError
from tillwatch.operators.validation import filter_valid_rows
from tillwatch.plans.intake import load_training_files
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources import exports
from tillwatch.sources.csv_files.headers import validate_file_headers
from tillwatch.sources.csv_files.pieces import (
    HIDDEN_FILE_MESSAGE,
    UNCLOSED_QUOTE_MESSAGE,
    read_chunks_from_folder,
    read_chunks_from_table,
)
from tillwatch.sources.csv_files.records import parse_typed_records
from tillwatch.sources.requests import parse_requests
from tillwatch.sources.tables import read_table

COLUMNS = [*RAW_FEATURES, "is_fraud"]


def make_files_df(spark, texts):
    rows = [
        (file_id, f"{file_id:02} café+%41.csv", None, text)
        for file_id, text in enumerate(texts, 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "file_id bigint, file_name string, threshold double, csv_text string",
    )


def make_pieces_df(spark, texts):
    return read_chunks_from_table(make_files_df(spark, texts))


def test_only_finite_decimal_numbers_are_parsed(spark):
    chunks_df = make_pieces_df(spark, [builders.make_edge_case_csv_texts()[4]])
    records = parse_typed_records(chunks_df, ["amount"]).orderBy("row_no").collect()
    assert [row.amount for row in records] == [
        1.5,
        2,
        0.5,
        5,
        -100,
        *[None] * 11,
        -1,
        None,
    ]
    assert all(row.well_formed for row in records)


@hypothesis.settings(max_examples=8, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    strategies.lists(strategies.text('",\r\n a\\'), min_size=40, max_size=60)
)
def test_parses_records_with_arbitrary_quoted_fields(spark, memos):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ("a", "Amount", "b"),
            *((memo, row_no, memo) for row_no, memo in enumerate(memos, 1)),
        ]
    )
    records_df = parse_typed_records(
        make_pieces_df(spark, [buffer.getvalue()]), ["amount"]
    )
    row_numbers = range(1, len(memos) + 1)
    assert sorted(records_df.select("row_no", "amount").collect()) == list(
        zip(row_numbers, row_numbers)
    )


def test_parses_long_quoted_field_and_unescaped_quote(spark):
    text = 'Memo,Amount\n"' + 'a""\n,' * 200_000 + '",1\n5" pipe,2\nx,3\n'
    records_df = parse_typed_records(make_pieces_df(spark, [text]), ["amount"])
    assert sorted(records_df.select("row_no", "amount").collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_folder_read_in_small_splits_matches_table_read(spark, tmp_path):
    texts = [text or "" for text in builders.make_edge_case_csv_texts()]
    texts.append("\n" * 9 + 'Memo,Amount\n5" pipe,2\n' + '"a\n""b""\nc",1\n' * 150)
    table_chunks_df = make_pieces_df(spark, texts)
    for file, text in zip(table_chunks_df.orderBy("file_id").collect(), texts):
        (tmp_path / file.file_name).write_bytes(text.encode())
    with override_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        folder_chunks_df = read_chunks_from_folder(
            spark, str(tmp_path), records_per_piece=3
        )
    for parse, columns in (
        (parse_typed_records, COLUMNS),
        (validate_file_headers, FEATURES),
    ):
        expected_df = parse(table_chunks_df, columns).drop("supplied")
        assert_same_rows(
            parse(folder_chunks_df, columns).select(expected_df.columns), expected_df
        )


def test_same_file_name_in_different_folders_gets_distinct_file_ids(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day {day}").mkdir()
        (tmp_path / f"day {day}" / "payments.csv").write_text(f"Amount\n{day}\n")
    records_df = parse_typed_records(
        read_chunks_from_folder(spark, f"{tmp_path}/day*"), ["amount"]
    )
    assert sorted(records_df.select("file_id", "row_no", "amount").collect()) == [
        (1, 1, 1),
        (2, 1, 2),
    ]


def test_every_file_in_folder_is_loaded_or_reported_as_rejected(spark, tmp_path, out):
    text = builders.csv_text(builders.make_payments(3))
    names = ("a.csv", "_b.csv", "day2/c.csv", "day2/.d.csv", "_staging/e.csv")
    # The corrupt file is synthetic test data.
    corrupt_text = text + '"' + "1\n" * 40_000
    files = {**dict.fromkeys(names, text), "broken.csv": corrupt_text, "_SUCCESS": ""}
    for name, content in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_text(content)
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        assert load_training_files(spark, str(tmp_path / "inbox"), out).count() == 6
    rejected_df = spark.read.parquet(f"{out}/refused_files")
    assert dict(rejected_df.select("file_name", "reason").collect()) == {
        "_b.csv": HIDDEN_FILE_MESSAGE,
        ".d.csv": HIDDEN_FILE_MESSAGE,
        "_staging": HIDDEN_FILE_MESSAGE,
        "broken.csv": UNCLOSED_QUOTE_MESSAGE,
    }


def test_chunked_read_of_large_files_matches_unchunked_read(spark, monkeypatch):
    files_df = make_files_df(spark, builders.make_edge_case_csv_texts())
    unchunked_df = read_chunks_from_table(files_df)
    monkeypatch.setattr("tillwatch.sources.csv_files.pieces.LONG_FILE_BYTES", 100)
    chunked_df = read_chunks_from_table(files_df, records_per_piece=2)
    assert chunked_df.count() > 2 * unchunked_df.count()
    for parse, columns in (
        (parse_typed_records, COLUMNS),
        (validate_file_headers, FEATURES),
    ):
        assert_same_rows(
            *(parse(df, columns).drop("supplied") for df in (chunked_df, unchunked_df))
        )


def test_filters_do_not_duplicate_parsing_expressions(spark, small_dir):
    records_df = parse_typed_records(
        read_chunks_from_table(read_table(spark, small_dir, "csv_files")), COLUMNS
    )
    assert (
        get_physical_plan(filter_valid_rows(records_df)).count("RLIKE")
        == get_physical_plan(records_df).count("RLIKE")
        == 2
    )


def test_load_training_files_accounts_for_every_record(spark, out):
    files_df = make_files_df(spark, builders.make_edge_case_csv_texts())
    load_training_files(spark, files_df, out)
    n_valid = load_training_files(spark, files_df, out).count()
    rejected_files = {
        row.file_id: row for row in spark.read.parquet(f"{out}/refused_files").collect()
    }
    bad_records = {
        row[:2]: row.reason
        for row in spark.read.parquet(f"{out}/bad_records").collect()
    }
    assert rejected_files[12].missing == "V3,V17,Amount"
    assert bad_records[6, 3] == "wrong number of fields"
    assert (bad_records[5, 17], bad_records[10, 2]) == (
        "amount: out_of_range",
        "is_fraud: out_of_range",
    )
    n_rejected_records = sum(file.n_records for file in rejected_files.values())
    (n_records,) = read_chunks_from_table(files_df).agg(F.sum("n_records")).first()
    assert n_valid + len(bad_records) + n_rejected_records == n_records


def test_extra_csv_column_can_be_loaded_as_a_feature(spark, out):
    rows = [{**row, "Fee, net": 2.5} for row in builders.make_payments(3)]
    files_df = make_files_df(
        spark, [builders.csv_text(rows, [*builders.HEADER, '"Fee, net"'])]
    )
    loaded_df = load_training_files(spark, files_df, out, extra_features=["Fee, net"])
    assert [row["Fee, net"] for row in loaded_df.collect()] == [2.5] * 3


def test_request_statuses_and_defaults(spark):
    # The invalid payloads are synthetic test data.
    cases = {
        "{}": ("valid", 0),
        ' {"V1": null, "Amount": 1.25e2} \n': ("valid", 125),
        '{"Amount": 0.12345678901234567891}': ("valid", 0.12345678901234568),
        '{"Amount": 123456789012345678901234567890}': ("valid", 1.2345678901234568e29),
        '{"amount": -1, "note": {"Amount": "x"}}': ("valid", 0),
        '{"Amount": -0.01}': ("negative_amount", None),
        '{"Amount": -1, "V2": "3"}': ("not_a_number", None),
        '{"Time": 1e999}': ("not_a_number", None),
        '{"V28": [1]}': ("not_a_number", None),
        '{"V28": false}': ("not_a_number", None),
    }
    malformed = [
        None,
        "",
        "null",
        '"{}"',
        "[{}]",
        '{"V1": 1',
        "{} {}",
        "{},{}",
        "{}]",
        "{'V1': 1}",
        '{"V1": NaN}',
    ]
    cases |= dict.fromkeys(malformed, ("malformed", None))
    requests_df = create_local_dataframe(
        spark,
        [(payload, None) for payload in cases],
        "payload string, threshold double",
    )
    parsed = parse_requests(requests_df).collect()
    assert {row.payload: (row.status, row.amount) for row in parsed} == cases
    assert {row.threshold for row in parsed} == {0.5}


def test_csv_export_round_trips_and_overwrites_on_rerun(spark, out):
    memos = [
        *builders.EDGE_CASE_MEMOS,
        " ",
        "\r",
        "\r\n",
        "\x00",
        "a\x00b",
        "\ufeff",
        "null",
        '",',
        "\\N",
    ]
    doubles = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        builders.NAN,
        -builders.INF,
        None,
    ]
    rows = [
        (i, memo, doubles[i % len(doubles)], builders.START, memo)
        for i, memo in enumerate(memos)
    ]
    df = create_local_dataframe(
        spark, rows, "id bigint, memo string, x double, at timestamp_ntz, last string"
    )
    exports.write_csv(df.union(df), out)
    exports.write_csv(df, out)
    assert_same_rows(
        exports.read_csv(spark, out, df.schema), df.replace("", None), tolerance=0
    )


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"txn_id": [1], "model": ["m"]}), tmp_path / "classifier_log.parquet"
    )
    with pytest.raises(MissingColumnsError, match="batch_id, score, scored_at"):
        read_table(spark, str(tmp_path), "classifier_log")
