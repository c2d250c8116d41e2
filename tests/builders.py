"""Builders for small test inputs. All payments, memos and malformed texts are synthetic."""

import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.columns import COMPONENTS, RAW_FEATURES, VECTOR_COLUMN, external_name
from tillwatch.operators.vectors import to_arrow_array, to_matrix
from tillwatch.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 9, 22, 30, 0, 123456)
HEADER = [*map(external_name, RAW_FEATURES), "Class"]
EDGE_CASE_MEMOS = [
    None,
    "",
    "NA",
    "  padded  ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\ninside",
    "lone\rreturn",
    "ends with return\r",
    "\n",
    "#hash",
    "tab\there",
    "café 瓦 \U0001f600",
    "long, " * 4000,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema; missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_payments(count: int, seed: int = 1) -> list[dict]:
    """Generate valid payments; one in twelve is fraudulent, with eight components shifted."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        is_fraud = int(i % 12 == 5)
        components = rng.normal(size=len(COMPONENTS))
        components[:8] += is_fraud * rng.uniform(0.5, 3.5)
        rows.append(
            {
                "txn_id": 1000 + i,
                "batch_id": 0 if i % 3 == 0 else i // 20,
                "time_sec": float(rng.integers(-2, 200) * 1800),
                **dict(zip(COMPONENTS, components.round(3).tolist())),
                "amount": round(float(rng.exponential(150)), 2),
                "is_fraud": is_fraud,
            }
        )
    return rows


def make_history(count: int, seed: int = 1) -> pa.Table:
    """Build a history with tied timestamps, a payment retried 25 times and eight invalid rows."""
    rows = make_payments(count, seed)
    for row in rows[20:45]:
        row.update(
            {name: rows[0][name] for name in (*RAW_FEATURES, "is_fraud")},
            time_sec=3600.0,
        )
    invalid_overrides = [
        {"time_sec": None},
        {"time_sec": NAN, "v28": None},
        {"time_sec": -INF},
        {"v3": INF},
        {"amount": -1.0},
        {"amount": -INF, "is_fraud": 9},
        {"is_fraud": None},
        {"is_fraud": -1},
    ]
    for row, override in zip(
        rows[50:], [*invalid_overrides, {"amount": -0.5}, {"time_sec": -0.25}]
    ):
        row.update(override)
    return make_table("card_txns", rows)


def make_uploads() -> pa.Table:
    """Build uploads with edge-case memos, duplicate rows and precomputed features.

    One upload has a single row, and another has two rows that differ only in ``txn_id``.
    """
    rows = make_payments(60, seed=2)
    for i, row in enumerate(rows):
        row.update(
            upload_id=i % 3,
            received_at=START + timedelta(minutes=7 * i, microseconds=i),
            memo=EDGE_CASE_MEMOS[i % len(EDGE_CASE_MEMOS)],
        )
    overrides = [
        {"upload_id": 7},
        {"log_amount": 7.0, "amount": NAN},
        {"time_hour": 30.0, "time_sec": None},
        {"log_amount": 1e-300, "amount": -INF, "v1": 0.1 + 0.2},
        {"log_amount": NAN},
        {"amount": -1.0},
        {"v7": None, "v9": INF},
        {"is_fraud": None},
        {"v2": 4000.0},
    ]
    for row, override in zip(rows[40:], overrides):
        row.update(override)
    same_feature_rows = [
        {**rows[1], "txn_id": txn_id, "upload_id": 8} for txn_id in (5001, 5002)
    ]
    return make_table("upload_txns", [*rows, *same_feature_rows, *rows[38:46]])


def csv_text(rows: list[dict], header: list[str] = HEADER, line_end: str = "\n") -> str:
    """Serialize payments as CSV. Header names and string values are written verbatim, unquoted."""
    renamed_rows = [
        {external_name(key): value for key, value in row.items()} for row in rows
    ]
    lines = [
        header,
        *([row.get(name.strip('"'), "") for name in header] for row in renamed_rows),
    ]
    return "".join(",".join(map(str, line)) + line_end for line in lines)


def make_edge_case_csv_texts() -> list[str | None]:
    """Build CSV texts covering the header, record and number formats that a reader must handle."""
    rows = make_payments(80, seed=3)
    amounts = [
        '"1.5"',
        " 2 ",
        "+.5",
        "5.",
        "-1E+2",
        "1e999",
        "NaN",
        "inf",
        "$12.50",
        '"1,204.75"',
    ]
    amounts += ["1.5d", "0x10", "", "\t1", '"1\n"', "1 2", "-1", "١٢"]
    memos = ['"a, b"', '"line\n\nbreak"', '"say ""hi"""', '""', "plain", '"crlf\r\n"']
    return [
        csv_text(rows[:14]),
        "\ufeff" + csv_text(rows[14:20], line_end="\r\n").rstrip(),
        csv_text(rows[20:26], [f'"{name}"' for name in reversed(HEADER)]),
        csv_text(
            [{**row, "Memo": memo} for row, memo in zip(rows[26:], memos)],
            ["Memo", *HEADER],
        ),
        csv_text([{**row, "amount": text} for row, text in zip(rows[32:], amounts)]),
        "\n\r\n"
        + csv_text(rows[50:52])
        + "\n1,2\n \n"
        + csv_text(rows[50:51]).rstrip()
        + ",9\n",
        csv_text(
            [{**rows[53], "log_amount": 3}, rows[54]],
            ["log_amount", *HEADER, '"Fee, net"'],
        ),
        csv_text([{**rows[55], "time_hour": 3}], ["time_hour", *HEADER[1:-1]]),
        csv_text([{**rows[56], "again": 99}], [*HEADER, "again"]).replace(
            "again", "V1"
        ),
        csv_text([{**rows[57], "is_fraud": "1.0"}, {**rows[58], "is_fraud": "0.5"}]),
        csv_text([rows[59]] * 3),
        csv_text(
            rows[60:62],
            [name for name in HEADER if name not in ("V3", "V17", "Amount")],
        ),
        csv_text(rows[62:64]).lower(),
        csv_text(rows[64:66]).replace(",", ";"),
        csv_text(rows[66:68]).replace(",V2,", ", V2,"),
        csv_text([]),
        "",
        None,
    ]


def make_csv_files() -> pa.Table:
    """Build edge-case CSV files with duplicate names and tied, out-of-order upload times."""
    file_names = ["a.csv", "A.csv", "café (2).csv", "b.csv", "c.csv", "d.csv", "e.csv"]
    return make_table(
        "csv_files",
        [
            {
                "file_id": 100 - i,
                "file_name": file_names[i % len(file_names)],
                "uploaded_at": START + timedelta(hours=i * 5 % 4),
                "threshold": (None, 0.1, 0.9)[i % 3],
                "csv_text": text,
            }
            for i, text in enumerate(make_edge_case_csv_texts())
        ],
    )


def make_requests() -> pa.Table:
    """Build valid and malformed requests in a few sessions, with tied timestamps and duplicates."""
    payloads = [
        json.dumps({external_name(n): row[n] for n in RAW_FEATURES})
        for row in make_payments(30, 4)
    ]
    payloads += [
        "{}",
        '{"V1": null}',
        '{"amount": -3, "note": {"Amount": -1}}',
        '{"Amount": "12"}',
    ]
    payloads += [
        '{"Amount": -0.5}',
        '{"V2": true}',
        '{"Time": 1',
        "[1, 2]",
        "{} x",
        "7",
        "",
        None,
    ]
    rows = [
        {
            "request_id": i,
            "session_id": i % 5 if i < 40 else 9,
            "sent_at": START + timedelta(hours=i * 7 % 3),
            "threshold": (None, 0.1, 0.9)[i % 3],
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return make_table("score_requests", rows + rows[::4])


def make_model_log(name: str, models: tuple[str, ...], history: pa.Table) -> pa.Table:
    """Build a model log with tied, missing and non-finite scores.

    It also contains duplicate rows, a transaction not in ``history`` and a wrongly cased model name.
    """
    rng = np.random.default_rng(len(models))
    score_column, scale = (
        ("score", 1) if name == "classifier_log" else ("raw_score", -3)
    )
    rows = []
    for txn in [*history.to_pylist(), {"txn_id": 1, "batch_id": 999, "is_fraud": 1}]:
        for model in (*models, models[0].upper()):
            base_score = round(0.7 * rng.random() + 0.3 * (txn["is_fraud"] == 1), 2)
            rows.append(
                {
                    **txn,
                    "model": model,
                    score_column: rng.choice(
                        [scale * base_score, None, NAN, INF], p=[0.94, 0.02, 0.02, 0.02]
                    ),
                    "scored_at": (
                        START + timedelta(minutes=txn["txn_id"] % 1000 * 2)
                        if base_score
                        else None
                    ),
                }
            )
    del rows[::37]
    return make_table(name, rows + rows[::11])


def write_data_dir(data_dir: Path, tables: dict[str, pa.Table], bundle_dir: str) -> str:
    """Write the given tables, empty versions of the rest and a copy of a bundle to ``data_dir``."""
    for name in SCHEMAS:
        pq.write_table(
            tables.get(name, make_table(name, [])), data_dir / f"{name}.parquet"
        )
    for table_path in Path(bundle_dir).glob("bundle_*.parquet"):
        shutil.copyfile(table_path, data_dir / table_path.name)
    return str(data_dir)


def make_vector_df(
    spark: SparkSession, vectors, is_fraud=None, first_id: int = 0
) -> DataFrame:
    """Build a DataFrame for training or scoring, with ids and times in the order of ``vectors``."""
    vectors = np.asarray(vectors, float).reshape(len(vectors), -1)
    ids = np.arange(len(vectors)) + first_id
    labels = np.zeros(len(ids)) if is_fraud is None else np.asarray(is_fraud)
    columns = {
        "txn_id": ids,
        "time_sec": ids * 1.0,
        "is_fraud": labels.astype(np.int32),
    }
    return spark.createDataFrame(
        pa.table({**columns, VECTOR_COLUMN: to_arrow_array(vectors)})
    )


def collect_arrays(df: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect columns as NumPy arrays sorted by ``txn_id``; an array column becomes a matrix."""
    table = df.toArrow().sort_by("txn_id")
    return [
        (
            to_matrix(table[name])
            if pa.types.is_list(table[name].type)
            else table[name].to_numpy()
        )
        for name in columns
    ]
