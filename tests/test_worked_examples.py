"""Tests for monitoring and blending queries against hand-computed results.

There are ten transactions in time order: 1 to 7 are train, 8 is validation, and 9 and 10 are test.
The frauds are 2, 8 and 9. Transaction 11 has no valid label. Raw detector scores range from -4 to 0
in batch 1, so each anomaly score is ``abs(raw) / 4``; batch 2 has one logged row.

    txn_id     1     2     8     9     10    11 (batch 2)
    main       0.6   0.9   0.8   0.4   0.45  1.0
    anomaly    0     1     0.5   1     0     0
    ensemble   0.42  0.93  0.71  0.58  0.315 0.7
"""

import pytest

from tests import builders
from tillwatch.queries import blending, evaluation

LOGGED_SCORES = {
    1: (0.6, 0),
    2: (0.9, -4),
    8: (0.8, -2),
    9: (0.4, -4),
    10: (0.45, 0),
    11: (1.0, -9),
}


def test_capacity_thresholds(spark, small_dir, tmp_path):
    # 100 rows scored 0.01 to 1. Ranked by descending score, the first, third and last are frauds.
    rows = [
        {
            "txn_id": i,
            "model": "m",
            "score": i / 100,
            "is_fraud": int(i in (100, 98, 1)),
        }
        for i in range(1, 101)
    ]
    tables = {
        name: builders.make_table(name, rows)
        for name in ("card_txns", "classifier_log")
    }
    data_dir = builders.write_data_dir(tmp_path, tables, small_dir)
    assert sorted(
        row[1:6] for row in evaluation.capacity_thresholds(spark, data_dir).collect()
    ) == [
        (1, None, 0, 0, 3),
        (5, None, 0, 0, 3),
        (10, 1.0, 1, 0, 2),
        (20, 0.99, 1, 1, 2),
        (50, 0.96, 2, 3, 1),
    ]
